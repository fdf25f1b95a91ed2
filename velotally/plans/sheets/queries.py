"""Queries that ingest workbooks into the results, schedule and placings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.jobs import load, run
from velotally.operators import grid, placing_sheets, result_sheets, schedule_sheets
from velotally.rules import ExtraColumn, Rules
from velotally.schemas import SHEET_KEYS, STAGE_KEYS
from velotally.sources.archive import read_table, read_tables, restore_inbox
from velotally.sources.inbox import MISPLACED_FILES, restore_uploads
from velotally.sources.scratch import create_scratch_folder
from velotally.sources.store import create_scratch_store
from velotally.sources.workbook_scan import split_unreadable
from velotally.sources.workbook_source import scan_inbox

_CELL_COLUMNS = [
    "sheet_idx",
    "sheet_name",
    "row_no",
    "col_no",
    "cell_text",
    "cell_kind",
]
_SHEET_INPUT_TABLES = ("sheet_cells", "race_stages", "category_maps")
# Aliases that some timekeepers use for the standard headers.
_HEADER_ALIASES = {"Platz": "Pos.", "Runden": "Anz.Rd."}
# Optional columns found in many timing sheets.
_EXTRA_COLUMNS = {
    "Verein": ExtraColumn("team"),
    "Bemerkung": ExtraColumn("remark"),
    "Ø Runde": ExtraColumn("mean_lap_s", "number"),
}


def ingest_race_workbooks(spark: SparkSession, archive: str) -> DataFrame:
    """Load each race's workbooks atomically and return a load summary with control totals."""
    inbox = restore_inbox(spark, archive, "roster_files", "workbook_files")
    store = create_scratch_store(spark)
    setup = run.RaceSetup(*read_tables(spark, archive, "race_stages", "category_maps"))
    run.run_races(setup, inbox, store, run.LOAD_STEPS, run_id="load")
    return load.load_summary(store)


def scan_workbook_cells(spark: SparkSession, archive: str) -> DataFrame:
    """Scan a folder of xlsx files and return the cells of every readable upload."""
    inbox = restore_inbox(spark, archive, "workbook_files")
    store = create_scratch_store(spark)
    store.replace_table(MISPLACED_FILES, inbox.misplaced)
    load.ingest_cells(inbox.uploads, store)
    return store.read("workbook_cells").select("upload_id", *_CELL_COLUMNS)


def ingest_results(spark: SparkSession, archive: str) -> DataFrame:
    """Load the stage results from all valid timing sheets."""
    store = create_scratch_store(spark)
    load.ingest_results(*read_tables(spark, archive, *_SHEET_INPUT_TABLES), store)
    return store.read("stage_results")


def ingest_mapped_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Load the stage results with the optional club, remark and mean lap time columns."""
    store = create_scratch_store(spark)
    rules = Rules(result_columns=_EXTRA_COLUMNS)
    load.ingest_results(
        *read_tables(spark, archive, *_SHEET_INPUT_TABLES), store, rules
    )
    return store.read("stage_results")


def award_sheet_titles(spark: SparkSession, archive: str) -> DataFrame:
    """Return the sheet titles of all uploaded award workbooks, without opening timing sheets."""
    folder = create_scratch_folder(spark, "inbox")
    restore_uploads(read_table(spark, archive, "workbook_files"), folder)
    scanned_df = scan_inbox(
        spark, folder, F.col("book_kind").isin("schedule", "placings")
    )
    return grid.get_sheet_titles(split_unreadable(scanned_df)[0])


def recover_rejected_sheets(spark: SparkSession, archive: str) -> DataFrame:
    """Retry quarantined timing sheets with two header aliases and return each sheet's outcome."""
    cells, race_stages, category_maps = read_tables(
        spark, archive, *_SHEET_INPUT_TABLES
    )
    store = create_scratch_store(spark)
    load.ingest_results(cells, race_stages, category_maps, store)
    before_df = store.read("result_quarantine").withColumnRenamed(
        "problem", "old_problem"
    )
    lenient_rules = Rules(result_headers=_HEADER_ALIASES)
    load.retry_quarantined_sheets(
        cells, race_stages, category_maps, store, lenient_rules
    )
    after_df = store.read("result_quarantine").withColumnRenamed(
        "problem", "new_problem"
    )
    sum_columns = {"place_sum": "place", "laps": "laps", "time_us": "time_us"}
    sheet_totals_df = (
        store.read("stage_results")
        .join(race_stages, STAGE_KEYS)
        .groupBy(*SHEET_KEYS)
        .agg(
            F.count("*").alias("result_rows"),
            *(F.sum(sum_columns[name]).alias(name) for name in sum_columns)
        )
    )
    return (
        before_df.join(after_df, SHEET_KEYS, "left")
        .join(sheet_totals_df, SHEET_KEYS, "left")
        .fillna(0)
    )


def ingest_schedule(spark: SparkSession, archive: str) -> DataFrame:
    """Load the award schedule from all valid award matrices."""
    store = create_scratch_store(spark)
    load.ingest_schedule(*read_tables(spark, archive, *_SHEET_INPUT_TABLES), store)
    return store.read("award_schedule")


def ingest_placings(spark: SparkSession, archive: str) -> DataFrame:
    """Load the placings from all valid award sheets."""
    store = create_scratch_store(spark)
    load.ingest_placings(*read_tables(spark, archive, "sheet_cells", "riders"), store)
    return store.read("award_placings")


def validate_result_sheets(spark: SparkSession, archive: str) -> DataFrame:
    """Return the timing sheets that fail validation, each with its first error."""
    cells, race_stages, category_maps = read_tables(
        spark, archive, *_SHEET_INPUT_TABLES
    )
    rows = result_sheets.read_result_sheets(cells, category_maps)
    return result_sheets.faulty_sheets(rows, race_stages)


def validate_award_sheets(spark: SparkSession, archive: str) -> DataFrame:
    """Return the award matrices and award sheets that fail validation, with error counts."""
    cells, race_stages, riders = read_tables(
        spark, archive, "sheet_cells", "race_stages", "riders"
    )
    invalid_placing_sheets = placing_sheets.find_invalid_sheets(
        placing_sheets.read_placing_sheets(cells, riders)
    )
    return schedule_sheets.faulty_sheets(cells, race_stages).unionByName(
        invalid_placing_sheets
    )
