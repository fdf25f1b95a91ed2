"""Backfills and incremental updates for stored results, totals and standings."""

from collections.abc import Container, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.feed import SEND_ORDER, WITHDRAWN, get_latest_messages
from velotally.operators.joins import attach, build_race_filter
from velotally.operators.standings import individual_standings
from velotally.operators.times import penalize_missing_time
from velotally.parallel import run_concurrently
from velotally.race_data import RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import (
    RACE_KEYS,
    RESULT_KEYS,
    RIDER_KEYS,
    STAGE_KEYS,
    conform_with_nulls,
)
from velotally.sources.scratch import create_scratch_folder, scratch_scope
from velotally.sources.store import Commit, Store


def list_seasons(races: DataFrame) -> list[int]:
    """Return the distinct seasons in ``races`` in ascending order."""
    return sorted(row.season for row in races.select("season").distinct().collect())


def backfill_standings(
    data: RaceData,
    races: DataFrame,
    store: Store,
    seasons: Container[int] | None = None,
) -> list[int]:
    """Backfill the general classification into ``season_standings``, one season at a time.

    A season's rows and its completion marker are committed atomically, so an interrupted run leaves
    no partial season and the next run skips completed ones. Returns the seasons processed.

    The inputs are scanned at most twice, regardless of how many seasons are pending.
    """
    completed = store.snapshot().marks.get("complete_seasons", {})
    run_no = max(completed.values(), default=0) + 1
    requested = [
        season for season in list_seasons(races) if seasons is None or season in seasons
    ]
    pending = [season for season in requested if str(season) not in completed]
    with scratch_scope():
        for season, season_data in _iter_season_data(data, races, pending):
            standings = individual_standings(season_data)
            with store.commit() as commit:
                commit.append(
                    "season_standings", standings.withColumn("season", F.lit(season))
                )
                commit.marks.setdefault("complete_seasons", {})[str(season)] = run_no
    return pending


def _iter_season_data(
    data: RaceData, races: DataFrame, seasons: list[int]
) -> Iterator[tuple[int, RaceData]]:
    """Yield each season's data, reading the first in place so short runs progress without a copy."""
    season_col = F.col("season")
    for first_season in seasons[:1]:
        yield first_season, data.narrowed(
            build_race_filter(races.filter(season_col == first_season))
        )
    if remaining := seasons[1:]:
        remaining_races = races.filter(season_col.isin(remaining))
        tables = data.by_table_name().values()
        partition_tasks = (
            partial(_partition_by_season, table, remaining_races) for table in tables
        )
        partitioned = run_concurrently(races.sparkSession, *partition_tasks)
        for season in remaining:
            season_tables = (
                table.filter(season_col == season).drop("season")
                for table in partitioned
            )
            yield season, RaceData(*season_tables, rules=data.rules)


def _partition_by_season(table: DataFrame, races: DataFrame) -> DataFrame:
    """Write the rows for ``races`` to scratch, partitioned by ``season``, and read them back."""
    with_season = attach(table, races.select(*RACE_KEYS, "season"), RACE_KEYS)
    path = f"{create_scratch_folder(table.sparkSession, 'seasons')}/rows"
    with_season.write.partitionBy("season").parquet(path)
    return table.sparkSession.read.schema(with_season.schema).parquet(path)


def backfill_summary(store: Store) -> DataFrame:
    """Return the race count, rider count, total time and run number of each completed season."""
    snapshot = store.snapshot()
    runs = [
        (int(season), run)
        for season, run in snapshot.marks.get("complete_seasons", {}).items()
    ]
    completed = store.spark.createDataFrame(runs, "season int, finished_in_run int")
    schema_df = store.spark.createDataFrame(
        [], "season int, race_id long, time_us long"
    )
    totals = (
        snapshot.read("season_standings", like=schema_df)
        .groupBy("season")
        .agg(
            F.count_distinct("race_id").alias("races"),
            F.count("*").alias("riders"),
            F.sum("time_us").alias("time_us"),
        )
    )
    return (
        completed.join(totals, "season", "left")
        .select(*totals.columns, "finished_in_run")
        .fillna(0)
    )


def get_latest_stages(race_stages: DataFrame) -> DataFrame:
    """Return the latest stage of each race, ignoring stages without a date."""
    dated = race_stages.filter(F.col("stage_date").isNotNull())
    return dated.groupBy(*RACE_KEYS).agg(
        F.max(F.struct("stage_date", "stage"))["stage"].alias("stage")
    )


def add_stages_to_totals(
    results: DataFrame, store: Store, rules: Rules = DEFAULT_RULES
) -> None:
    """Incrementally add complete stages to ``rider_totals`` without rereading earlier results.

    ``counted_stages`` tracks the stages already included, so a resubmitted stage counts only once.
    """
    filter_races = build_race_filter(results)
    stage_totals = (
        penalize_missing_time(results, rules)
        .groupBy(*RESULT_KEYS)
        .agg(F.count("*").alias("results"), F.sum("time_us").alias("total_us"))
    )
    with store.commit() as commit:
        stages = results.select(*STAGE_KEYS).distinct()
        counted = filter_races(commit.read("counted_stages", like=stages))
        new_stages = commit.append(
            "counted_stages", stages.join(counted, STAGE_KEYS, "left_anti")
        )
        increments = (
            attach(stage_totals, new_stages, STAGE_KEYS, "left_semi")
            .groupBy(*RIDER_KEYS)
            .agg(F.sum("results").alias("results"), F.sum("total_us").alias("total_us"))
        )
        previous_totals = filter_races(
            commit.read("rider_totals", like=increments)
        ).select(
            *RIDER_KEYS,
            F.col("results").alias("previous_results"),
            F.col("total_us").alias("previous_us"),
        )
        totals = increments.join(previous_totals, RIDER_KEYS, "left").select(
            *RIDER_KEYS,
            (F.col("results") + F.coalesce("previous_results", F.lit(0))).alias(
                "results"
            ),
            (F.col("total_us") + F.coalesce("previous_us", F.lit(0))).alias("total_us"),
            "previous_us",
            F.lit(commit.version).alias("changed_in"),
        )
        commit.upsert("rider_totals", totals, RIDER_KEYS)


def read_totals_with_changes(store: Store, since_version: int) -> DataFrame:
    """Read the stored totals with each row's most recent change after ``since_version``."""
    is_unchanged = F.col("changed_in") <= since_version
    change_type = (
        F.when(is_unchanged, "kept")
        .when(F.col("previous_us").isNull(), "inserted")
        .otherwise("updated")
    )
    return store.read("rider_totals").select(
        *RIDER_KEYS,
        "results",
        "total_us",
        F.when(is_unchanged, F.col("total_us"))
        .otherwise(F.col("previous_us"))
        .alias("previous_us"),
        change_type.alias("change"),
    )


def merge_corrections(feed: DataFrame, store: Store) -> None:
    """Apply the timing feed's inserts, updates and deletes to ``stage_results``.

    ``corrections`` stores the last message applied to each result, so older messages that arrive
    late are ignored. A replayed message is applied again, which is idempotent and restores a
    correction that was overwritten by reloading the race.
    """
    with store.commit() as commit:
        apply_feed(feed, commit)


def apply_feed(feed: DataFrame, commit: Commit) -> None:
    """Apply the feed within an existing commit. See :func:`merge_corrections`."""
    filter_races = build_race_filter(feed)
    incoming = get_latest_messages(feed)
    name_cols = ["last_name", "first_name"]
    stored = commit.read("stage_results")
    schema_df = incoming.withColumn("origin", F.lit(""))
    applied = filter_races(commit.read("corrections", like=schema_df)).select(
        *RESULT_KEYS, F.struct(*SEND_ORDER).alias("applied"), "origin"
    )
    stored_names = (
        filter_races(stored)
        .groupBy(*RESULT_KEYS)
        .agg(F.min(F.struct(*name_cols)).alias("rider"))
    )
    origin = F.when(F.col("rider").isNull(), "inserted").otherwise("updated")
    updates = (
        incoming.join(applied, RESULT_KEYS, "left")
        .filter(F.col("applied").isNull() | (F.struct(*SEND_ORDER) >= F.col("applied")))
        .join(stored_names, RESULT_KEYS, "left")
        .select(
            *incoming.columns, "rider.*", F.coalesce("origin", origin).alias("origin")
        )
    )
    changes = commit.upsert("corrections", updates, RESULT_KEYS)
    corrected = conform_with_nulls(
        changes.filter(F.col("msg_type") != WITHDRAWN), stored.schema
    )
    commit.replace("stage_results", corrected, changes.select(*RESULT_KEYS))


def read_corrected_results(store: Store) -> DataFrame:
    """Read the stored results with their ``origin``: kept, or updated or inserted by the feed."""
    snapshot = store.snapshot()
    origins = snapshot.read("corrections").select(*RESULT_KEYS, "origin")
    return (
        snapshot.read("stage_results")
        .join(origins, RESULT_KEYS, "left")
        .fillna({"origin": "kept"})
    )


def refresh_standings(data: RaceData, races: DataFrame, store: Store) -> DataFrame:
    """Recompute standings for ``races`` only, and return the riders whose standing changed."""
    filter_races = build_race_filter(races)
    with store.commit() as commit:
        old = filter_races(commit.read("individual_standings"))
        ranked = individual_standings(data.narrowed(filter_races))
        new = commit.replace("individual_standings", ranked, races.select(*RACE_KEYS))
    return diff_standings(old, new)


def diff_standings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the riders added, removed or changed between two classifications."""
    compare_cols = ["category", "pos", "time_us"]
    before = old.select(*RIDER_KEYS, F.struct(*compare_cols).alias("old"))
    after = new.select(*RIDER_KEYS, F.struct(*compare_cols).alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in compare_cols
    )
    return (
        before.join(after, RIDER_KEYS, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*RIDER_KEYS, change_type.alias("change"), *diff_cols)
    )
