"""Ingest registration exports into the roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.jobs import rosters
from velotally.operators import columns
from velotally.schemas import RIDERS_SCHEMA
from velotally.sources import inbox, roster_exports
from velotally.sources.archive import read_table, read_tables, restore_inbox
from velotally.sources.store import create_scratch_store

_RECORD_COLUMNS = [
    "race_id",
    "export_id",
    "record_no",
    *roster_exports.EXPORT_FIELDS.values(),
]


def _load(spark: SparkSession, archive: str, *formats: str) -> DataFrame:
    exports = restore_inbox(spark, archive, "roster_files").exports
    store = create_scratch_store(spark)
    category_maps = read_table(spark, archive, "category_maps")
    rosters.ingest_roster(
        exports.filter(F.col("file_format").isin(*formats)), category_maps, store
    )
    return store.read("riders").select(
        *dict.fromkeys(["race_id", *RIDERS_SCHEMA.names])
    )


def ingest_roster(spark: SparkSession, archive: str) -> DataFrame:
    """Load the roster from each race's latest export, in any supported format."""
    return _load(spark, archive, *inbox.ROSTER_FORMATS)


def ingest_roster_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Load the roster from each race's latest CSV export."""
    return _load(spark, archive, "csv")


def ingest_roster_json(spark: SparkSession, archive: str) -> DataFrame:
    """Load the roster from each race's latest JSON payload."""
    return _load(spark, archive, "json")


def roster_csv_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Return the valid records of all CSV exports, each with its position in the file."""
    scanned_df = roster_exports.roster_csv_scan(
        read_table(spark, archive, "roster_files")
    )
    return roster_exports.get_valid_records(scanned_df).select(*_RECORD_COLUMNS)


def roster_json_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Return the objects of all valid JSON payloads, each with its position in the file."""
    scanned_df = roster_exports.roster_json_scan(
        read_table(spark, archive, "roster_files")
    )
    return roster_exports.get_valid_records(scanned_df).select(*_RECORD_COLUMNS)


def recode_keep(spark: SparkSession, archive: str) -> DataFrame:
    """Map each stored registration to a category using the current roster category map."""
    riders, category_maps = read_tables(spark, archive, "riders", "category_maps")
    recoded_df = columns.recode_or_keep(
        riders, "rider_class", columns.get_category_map(category_maps, "roster")
    )
    return recoded_df.select("entry_id", "rider_class", "category")


def roster_snapshot_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the registrations added, removed or changed between consecutive CSV exports."""
    exports = read_table(spark, archive, "roster_files")
    return rosters.diff_snapshots(exports.filter(F.col("file_format") == "csv"))


def upsert_roster_exports(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the CSV exports, then the JSON exports, and return every registration ever seen."""
    exports = read_table(spark, archive, "roster_files")
    store = create_scratch_store(spark)
    for file_format in inbox.ROSTER_FORMATS:
        rosters.upsert_exports(
            exports.filter(F.col("file_format") == file_format), store
        )
    return rosters.roster_entries(store)
