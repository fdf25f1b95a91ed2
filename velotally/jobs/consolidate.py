"""Consolidate races from all sources into a single archive.

A race's roster, results, schedule and placings always come from the same source, because bibs and
stage labels may differ between sources. Uploaded workbooks take precedence over exported cells,
and exported cells over stored tables. The timing feed is applied last and can override any result.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.jobs import load, rosters, upkeep
from velotally.jobs.run import RaceSetup
from velotally.operators.columns import union_sources
from velotally.operators.joins import attach
from velotally.operators.roster import flag_registered
from velotally.operators.times import penalize_missing_time
from velotally.parallel import run_concurrently
from velotally.race_data import SCORED_TABLES, RaceData
from velotally.schemas import (
    FILE_KEYS,
    RACE_KEYS,
    RESULT_KEYS,
    STAGE_KEYS,
    conform_with_nulls,
)
from velotally.sources.inbox import MISPLACED_FILES, Inbox
from velotally.sources.roster_exports import scan_exports
from velotally.sources.scratch import materialize, scratch_scope
from velotally.sources.store import Store
from velotally.sources.workbook_scan import read_workbooks

# Source names, highest precedence first.
WORKBOOKS, CELLS, STORED = PRECEDENCE = ["workbooks", "cells", "stored"]
CHOSEN = "race_sources"
REJECTED = "rejected_sources"


@dataclass(frozen=True)
class Sources:
    """The inputs to consolidate. Exported ``cells`` use the roster in ``stored``."""

    inbox: Inbox
    cells: DataFrame
    stored: RaceData
    feed: DataFrame


@dataclass(frozen=True)
class _SourceData:
    """A source's four tables, its races, and the validation errors that exclude some races."""

    tables: dict[str, DataFrame]
    races: DataFrame
    problems: DataFrame


def consolidate(setup: RaceSetup, sources: Sources, store: Store) -> None:
    """Overwrite the store's four scored tables with the data of all races in a single commit.

    ``race_sources`` lists the races loaded from workbooks or cells. ``rejected_sources`` records
    every reason a race's workbooks or cells were rejected.
    """
    with scratch_scope():
        source_data = run_concurrently(
            store.spark,
            lambda: _read_workbook_source(setup, sources.inbox),
            lambda: _cells(setup, sources),
        )
        candidates = dict(zip(PRECEDENCE, source_data))
        tables = {name: candidate.tables for name, candidate in candidates.items()}
        tables[STORED] = sources.stored.by_table_name()
        with store.commit() as commit:
            problems = {
                name: candidate.problems for name, candidate in candidates.items()
            }
            rejected = commit.overwrite(REJECTED, _union_with_source(problems))
            races = _union_with_source(
                {
                    name: candidate.races.distinct()
                    for name, candidate in candidates.items()
                }
            )
            source_rank = F.array_position(F.lit(PRECEDENCE), F.col("source"))
            valid_by_race = races.join(
                rejected, [*RACE_KEYS, "source"], "left_anti"
            ).groupBy(*RACE_KEYS)
            race_sources = commit.overwrite(
                CHOSEN,
                valid_by_race.agg(F.min_by("source", source_rank).alias("source")),
            )

            def write_table(table: str) -> None:
                schema = tables[WORKBOOKS][table].schema
                source_dfs = (
                    _filter_to_source(tables[name][table], name, race_sources, schema)
                    for name in PRECEDENCE
                )
                commit.overwrite(table, union_sources(*source_dfs))

            run_concurrently(
                store.spark, *(partial(write_table, table) for table in SCORED_TABLES)
            )
            commit.overwrite(MISPLACED_FILES, sources.inbox.misplaced)
            if "corrections" in commit:
                commit.overwrite("corrections", commit.read("corrections").limit(0))
            upkeep.apply_feed(sources.feed, commit)


def stage_inventory(setup: RaceSetup, store: Store) -> DataFrame:
    """Return the ``source``, row counts and total time of each stage in the calendar or archive.

    ``feed_rows`` counts results set by the timing feed, and ``unregistered_rows`` counts results
    whose bib is not on the roster. A stage with zero ``result_rows`` has no results yet.
    """
    snapshot = store.snapshot()
    corrections = snapshot.read("corrections").select(*RESULT_KEYS, "msg_id")
    results = (
        snapshot.read("stage_results")
        .select(*RESULT_KEYS, "time_us")
        .join(corrections, RESULT_KEYS, "left")
    )
    flagged_results = flag_registered(
        penalize_missing_time(results, setup.rules), snapshot.read("riders")
    )
    metric_rows = union_sources(
        flagged_results.select(
            *STAGE_KEYS,
            F.lit(1).alias("result_rows"),
            F.col("msg_id").isNotNull().cast("int").alias("feed_rows"),
            (~F.col("registered")).cast("int").alias("unregistered_rows"),
            "time_us",
        ),
        snapshot.read("award_schedule").select(
            *STAGE_KEYS, F.lit(1).alias("schedule_rows")
        ),
        snapshot.read("award_placings").select(
            *STAGE_KEYS, F.lit(1).alias("placing_rows")
        ),
        setup.race_stages.select(*STAGE_KEYS),
    )
    count_cols = [
        f"{kind}_rows"
        for kind in ("result", "schedule", "placing", "feed", "unregistered")
    ]
    metric_cols = [*count_cols, "time_us"]
    stage_metrics = metric_rows.groupBy(*STAGE_KEYS).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    with_source = attach(
        stage_metrics, snapshot.read(CHOSEN), RACE_KEYS, "left"
    ).fillna({"source": STORED})
    return with_source.select(*STAGE_KEYS, "source", *metric_cols).fillna(
        0, metric_cols
    )


def _read_workbook_source(setup: RaceSetup, inbox: Inbox) -> _SourceData:
    exports = inbox.exports.filter(F.col("file_format").isin(*setup.roster_formats))
    export_rows = scan_exports(
        rosters.get_latest_files(exports, RACE_KEYS, rosters.EXPORT_ORDER)
    )
    riders = materialize(rosters.build_roster_rows(export_rows, setup.category_maps))
    cells, unreadable = read_workbooks(
        rosters.get_latest_files(inbox.uploads, FILE_KEYS, load.UPLOAD_ORDER)
    )
    validation = load.validate_workbooks(
        cells, unreadable, riders, setup.race_stages, setup.category_maps, setup.rules
    )
    races = validation.files.select(*RACE_KEYS)
    return _SourceData(
        {**validation.tables, "riders": riders}, races, validation.problems
    )


def _cells(setup: RaceSetup, sources: Sources) -> _SourceData:
    """Validate exported cells. A race may be incomplete but needs results and no invalid sheets."""
    riders = sources.stored.roster
    empty_unreadable = sources.cells.withColumn("error", F.lit("")).limit(0)
    validation = load.validate_workbooks(
        sources.cells,
        empty_unreadable,
        riders,
        setup.race_stages,
        setup.category_maps,
        setup.rules,
    )
    return _SourceData(
        {**validation.tables, "riders": riders},
        validation.tables["stage_results"].select(*RACE_KEYS),
        validation.problems.filter(F.col("outcome") == "invalid"),
    )


def _union_with_source(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    return union_sources(
        *(df.withColumn("source", F.lit(name)) for name, df in dfs_by_source.items())
    )


def _filter_to_source(
    df: DataFrame, source: str, race_sources: DataFrame, schema: StructType
) -> DataFrame:
    """Filter to the races assigned to this source. Unassigned races fall back to stored tables."""
    if source == STORED:
        return conform_with_nulls(
            attach(df, race_sources.select(*RACE_KEYS), RACE_KEYS, "left_anti"), schema
        )
    assigned_races = race_sources.filter(F.col("source") == source).select(*RACE_KEYS)
    return conform_with_nulls(
        attach(df, assigned_races, RACE_KEYS, "left_semi"), schema
    )
