"""Replay the archive through each streaming job and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.sources.archive import read_race_data, read_table, read_tables
from velotally.sources.store import create_scratch_store
from velotally.streaming import live_results, monitors, uploads
from velotally.streaming.replay import JobFactory, replay_table, replay_uploads


def _replay_feed_and_read(
    spark: SparkSession, archive: str, job: JobFactory, table: str
) -> DataFrame:
    store = create_scratch_store(spark)
    replay_table(
        read_table(spark, archive, "result_feed"),
        F.unix_seconds("received_at"),
        job,
        store,
    )
    return store.read(table)


def stream_current_results(spark: SparkSession, archive: str) -> DataFrame:
    """Return the current result for each rider and stage."""
    return _replay_feed_and_read(
        spark, archive, live_results.keep_current_results, "current_results"
    )


def stream_live_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the general classification of races in the feed, from stored stages and messages."""
    data = read_race_data(spark, archive)
    job = partial(live_results.keep_live_standings, data=data)
    return _replay_feed_and_read(spark, archive, job, "live_standings")


def stream_stage_team_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the team standings for each stage in the feed."""
    riders, quotas = read_tables(spark, archive, "riders", "team_quotas")
    job = partial(live_results.keep_stage_team_standings, roster=riders, quotas=quotas)
    return _replay_feed_and_read(spark, archive, job, "stage_team_standings")


def stream_points_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return points and bonus seconds, aggregated incrementally as each lap's placings arrive."""
    placings, schedule, riders = read_tables(
        spark, archive, "award_placings", "award_schedule", "riders"
    )
    store = create_scratch_store(spark)
    job = partial(live_results.keep_points_totals, schedule=schedule, roster=riders)
    replay_table(placings, F.coalesce("lap", F.lit(0)), job, store)
    return store.read("points_totals")


def stream_feed_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return the deduplicated feed messages, each with its date and delay."""
    return _replay_feed_and_read(
        spark, archive, monitors.keep_feed_archive, "feed_archive"
    )


def stream_feed_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Return the message count and maximum delay per finish line and ten-minute window."""
    return _replay_feed_and_read(
        spark, archive, monitors.keep_feed_activity, "feed_activity"
    )


def stream_timing_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Group each stage's messages into session windows."""
    return _replay_feed_and_read(
        spark, archive, monitors.keep_timing_sessions, "timing_sessions"
    )


def stream_roster_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the unregistered or unapproved bibs that crossed a finish line."""
    job = partial(
        monitors.keep_roster_alerts, roster=read_table(spark, archive, "riders")
    )
    return _replay_feed_and_read(spark, archive, job, "roster_alerts")


def stream_unconfirmed_results(spark: SparkSession, archive: str) -> DataFrame:
    """Return the provisional results that received no jury response within 30 minutes."""
    return _replay_feed_and_read(
        spark, archive, monitors.keep_unconfirmed_results, "unconfirmed_results"
    )


def stream_workbook_uploads(spark: SparkSession, archive: str) -> DataFrame:
    """Return each stage's current result workbook and a summary of the data loaded from it."""
    workbook_files, race_stages, category_maps = read_tables(
        spark, archive, "workbook_files", "race_stages", "category_maps"
    )
    store = create_scratch_store(spark)
    job = partial(
        uploads.keep_stage_results, race_stages=race_stages, category_maps=category_maps
    )
    replay_uploads(workbook_files, job, store)
    return uploads.summarize_uploads(store)
