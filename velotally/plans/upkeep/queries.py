"""Reloads, backfills and corrections, each applied to a scratch copy of the archive's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.jobs import consolidate, load, run, upkeep
from velotally.operators import feed
from velotally.operators.joins import attach
from velotally.operators.standings import individual_standings
from velotally.operators.times import penalize_missing_time
from velotally.schemas import STAGE_CATEGORY_KEYS, RACE_KEYS, RESULT_KEYS, STAGE_KEYS
from velotally.sources.archive import (
    read_race_data,
    read_table,
    read_tables,
    restore_inbox,
)
from velotally.sources.store import Store, create_scratch_store


def _create_results_store(spark: SparkSession, archive: str) -> Store:
    store = create_scratch_store(spark)
    store.replace_table("stage_results", read_table(spark, archive, "stage_results"))
    return store


def reload_races(spark: SparkSession, archive: str) -> DataFrame:
    """Reload races with valid timing sheets and summarize all results per stage and category."""
    store = _create_results_store(spark, archive)
    input_tables = read_tables(
        spark, archive, "sheet_cells", "race_stages", "category_maps"
    )
    reloaded_df = load.reload_races(*input_tables, store).withColumn(
        "origin", F.lit("reloaded")
    )
    summary_df = (
        penalize_missing_time(store.read("stage_results"))
        .groupBy(*STAGE_CATEGORY_KEYS)
        .agg(
            F.count("*").alias("result_rows"),
            F.count_distinct("bib").alias("bibs"),
            F.sum("time_us").alias("time_us"),
        )
    )
    with_origin_df = attach(summary_df, reloaded_df, RACE_KEYS, "left").fillna(
        {"origin": "kept"}
    )
    return with_origin_df.select(
        *STAGE_CATEGORY_KEYS, "origin", "result_rows", "bibs", "time_us"
    )


def consolidate_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Load each race from its preferred source into one store and return a per-stage inventory."""
    sources = consolidate.Sources(
        restore_inbox(spark, archive, "roster_files", "workbook_files"),
        read_table(spark, archive, "sheet_cells"),
        read_race_data(spark, archive),
        read_table(spark, archive, "result_feed"),
    )
    setup = run.RaceSetup(*read_tables(spark, archive, "race_stages", "category_maps"))
    store = create_scratch_store(spark)
    consolidate.consolidate(setup, sources, store)
    return consolidate.stage_inventory(setup, store)


def backfill_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the earlier half of the seasons, then all of them, and summarize per season."""
    data = read_race_data(spark, archive)
    races = read_table(spark, archive, "races")
    store = create_scratch_store(spark)
    seasons = upkeep.list_seasons(races)
    upkeep.backfill_standings(data, races, store, seasons[: len(seasons) // 2])
    upkeep.backfill_standings(data, races, store)
    return upkeep.backfill_summary(store)


def add_stage_to_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return rider totals after merging each race's latest stage twice to exercise idempotency."""
    results, race_stages = read_tables(spark, archive, "stage_results", "race_stages")
    latest_stages = upkeep.get_latest_stages(race_stages)
    store = create_scratch_store(spark)
    upkeep.add_stages_to_totals(
        attach(results, latest_stages, STAGE_KEYS, "left_anti"), store
    )
    base_version = store.version
    for _ in range(2):
        upkeep.add_stages_to_totals(
            attach(results, latest_stages, STAGE_KEYS, "left_semi"), store
        )
    return upkeep.read_totals_with_changes(store, base_version)


def merge_result_corrections(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the timing feed into the stored results and return the corrected results."""
    store = _create_results_store(spark, archive)
    upkeep.merge_corrections(read_table(spark, archive, "result_feed"), store)
    return upkeep.read_corrected_results(store).select(
        *RESULT_KEYS, "category", "place", "laps", "time_us", "status", "origin"
    )


def refresh_changed_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the feed, re-rank only the affected races and return the standings that changed."""
    data = read_race_data(spark, archive)
    messages = read_table(spark, archive, "result_feed")
    store = _create_results_store(spark, archive)
    store.replace_table("individual_standings", individual_standings(data))
    upkeep.merge_corrections(messages, store)
    return upkeep.refresh_standings(
        data.with_results(store.read("stage_results")), messages, store
    )


def results_as_of_stage_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return the results as of the end of each stage's day, flagging those that changed later."""
    return feed.results_as_of_stage_day(
        *read_tables(spark, archive, "result_feed", "race_stages")
    )


def result_history(spark: SparkSession, archive: str) -> DataFrame:
    """Store and return every version of each result with its validity period."""
    history_df = feed.result_history(read_table(spark, archive, "result_feed"))
    return create_scratch_store(spark).replace_table("result_history", history_df)
