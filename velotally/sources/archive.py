"""Read a folder of Parquet tables using explicit schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velotally import schemas
from velotally.parallel import run_concurrently
from velotally.race_data import SCORED_TABLES, RaceData
from velotally.rules import DEFAULT_RULES, Rules
from velotally.sources import inbox
from velotally.sources.scratch import create_scratch_folder

TABLE_SCHEMAS = {
    "races": schemas.RACES_SCHEMA,
    "race_stages": schemas.RACE_STAGES_SCHEMA,
    "stage_rules": schemas.STAGE_RULES_SCHEMA,
    "category_maps": schemas.CATEGORY_MAPS_SCHEMA,
    "team_quotas": schemas.TEAM_QUOTAS_SCHEMA,
    "roster_files": schemas.ROSTER_FILES_SCHEMA,
    "workbook_files": schemas.WORKBOOK_FILES_SCHEMA,
    "interim_uploads": schemas.WORKBOOK_FILES_SCHEMA,
    "sheet_cells": schemas.SHEET_CELLS_SCHEMA,
    "riders": schemas.RIDERS_SCHEMA,
    "stage_results": schemas.STAGE_RESULTS_SCHEMA,
    "award_schedule": schemas.AWARD_SCHEDULE_SCHEMA,
    "award_placings": schemas.AWARD_PLACINGS_SCHEMA,
    "result_feed": schemas.RESULT_FEED_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_race_data(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> RaceData:
    """Read the four input tables for scoring."""
    return RaceData(*read_tables(spark, folder, *SCORED_TABLES), rules=rules)


def restore_inbox(spark: SparkSession, folder: str, *names: str) -> inbox.Inbox:
    """Extract archived roster exports or workbooks into a new inbox, one subfolder per table."""
    location = create_scratch_folder(spark, "inbox")

    def restore_table(name: str) -> None:
        restore_fn = (
            inbox.restore_exports if name == "roster_files" else inbox.restore_uploads
        )
        restore_fn(read_table(spark, folder, name), f"{location}/{name}")

    run_concurrently(spark, *(partial(restore_table, name) for name in names))
    return inbox.Inbox(spark, location)
