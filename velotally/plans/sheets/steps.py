"""Intermediate ingestion steps, for tracing how cells were parsed into rows or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.jobs.load import UPLOAD_ORDER
from velotally.jobs.rosters import get_latest_files
from velotally.operators import (
    columns,
    grid,
    placing_sheets,
    result_sheets,
    roster,
    schedule_sheets,
)
from velotally.schemas import FILE_KEYS, SHEET_KEYS, SHEET_CELLS_SCHEMA
from velotally.sources.archive import read_table, read_tables, restore_inbox
from velotally.sources.workbook_scan import read_workbooks

_ROW_KEYS = [*SHEET_KEYS, "row_no"]
_ENTRY_COLUMNS = [
    *_ROW_KEYS,
    "stage",
    "category",
    "award_type",
    "lap",
    "place",
    "bib",
    "transponder",
]


def _read_result_rows(spark: SparkSession, archive: str) -> DataFrame:
    return result_sheets.result_rows(read_table(spark, archive, "sheet_cells"))


def _read_rows_with_markers(spark: SparkSession, archive: str) -> DataFrame:
    category_maps = read_table(spark, archive, "category_maps")
    return result_sheets.find_markers(_read_result_rows(spark, archive), category_maps)


def _filter_rider_rows(rows: DataFrame) -> DataFrame:
    return result_sheets.add_bib_column(rows).dropna(subset="bib")


def workbook_cell_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Read the cells of each file's latest upload. Superseded uploads are never opened."""
    uploads = restore_inbox(spark, archive, "workbook_files").uploads
    cells, _ = read_workbooks(get_latest_files(uploads, FILE_KEYS, UPLOAD_ORDER))
    return cells.select(*SHEET_CELLS_SCHEMA.names)


def normalize_clock_cells(spark: SparkSession, archive: str) -> DataFrame:
    """Return the time-formatted cells with fractional seconds removed, as during ingestion."""
    time_cells = read_table(spark, archive, "sheet_cells").filter(
        F.col("cell_kind") == "time"
    )
    return grid.normalize_clock_cells(time_cells).select(
        *_ROW_KEYS, "col_no", "cell_text"
    )


def find_markers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the category headings and status markers of all timing sheets."""
    return (
        _read_rows_with_markers(spark, archive)
        .dropna(subset="marker")
        .select(*_ROW_KEYS, "marker.*")
    )


def section_intervals(spark: SparkSession, archive: str) -> DataFrame:
    """Return the row range of each category section."""
    sections = result_sheets.compute_section_intervals(
        _read_rows_with_markers(spark, archive)
    )
    category_map = columns.get_category_map(
        read_table(spark, archive, "category_maps"), "results"
    )
    return sections.join(category_map, "label").select(
        *SHEET_KEYS, "category", "start_row", "end_row"
    )


def sheets_without_category(spark: SparkSession, archive: str) -> DataFrame:
    """Return timing sheets with no known heading, whether or not their file maps to a stage."""
    rows = result_sheets.read_result_sheets(
        *read_tables(spark, archive, "sheet_cells", "category_maps")
    )
    return rows.filter(F.col("top_row") & (F.col("problem") == "no_heading")).select(
        *SHEET_KEYS
    )


def data_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return the timing sheet rows that have a bib."""
    return _filter_rider_rows(_read_result_rows(spark, archive)).select(
        *_ROW_KEYS, "bib"
    )


def assign_sections(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a category to each rider row, dropping rows above the first heading."""
    rows = result_sheets.assign_sections(_read_rows_with_markers(spark, archive))
    return (
        _filter_rider_rows(rows)
        .dropna(subset="category")
        .select(*_ROW_KEYS, "bib", "category")
    )


def overlay_status(spark: SparkSession, archive: str) -> DataFrame:
    """Return the forward-filled status of each rider row."""
    rows = result_sheets.forward_fill_status(_read_rows_with_markers(spark, archive))
    return _filter_rider_rows(rows).select(*_ROW_KEYS, "bib", "status")


def promote_header(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the name and time from each rider row using its sheet's header row."""
    rows = _filter_rider_rows(
        result_sheets.add_header_columns(_read_result_rows(spark, archive))
    )
    column_mapping = {"Name": "last_name", "Gesamtzeit": "time_text"}
    return columns.select_rename(
        rows, column_mapping, keep=[*_ROW_KEYS, "header_row", "missing_columns"]
    )


def select_rename(spark: SparkSession, archive: str) -> DataFrame:
    """Select the six ingested columns of each rider row as strings, under their target names."""
    rows = _filter_rider_rows(
        result_sheets.add_header_columns(_read_result_rows(spark, archive))
    )
    return columns.select_rename(rows, result_sheets.RESULT_HEADERS, keep=_ROW_KEYS)


def parse_durations(spark: SparkSession, archive: str) -> DataFrame:
    """Return each rider's raw time string and its value in microseconds (null if malformed)."""
    return columns.parse_durations(
        select_rename(spark, archive).select(*_ROW_KEYS, "time_text")
    )


def tag_stage(spark: SparkSession, archive: str) -> DataFrame:
    """Look up the stage of each rider row by file name."""
    race_stages = read_table(spark, archive, "race_stages")
    return result_sheets.attach_stage(data_rows(spark, archive), race_stages)


def first_anchor(spark: SparkSession, archive: str) -> DataFrame:
    """Locate the anchor cell for each of a race's stages in each award matrix."""
    return schedule_sheets.find_stage_anchors(
        *read_tables(spark, archive, "sheet_cells", "race_stages")
    )


def header_run(spark: SparkSession, archive: str) -> DataFrame:
    """Return the award columns of each stage in each matrix, with type, unit and scale."""
    cells = read_table(spark, archive, "sheet_cells")
    return schedule_sheets.find_award_columns(cells, first_anchor(spark, archive))


def unpivot_marks(spark: SparkSession, archive: str) -> DataFrame:
    """Unpivot the award matrices to one row per award marked on a lap."""
    cells = read_table(spark, archive, "sheet_cells")
    marks = schedule_sheets.unpivot_marks(cells, header_run(spark, archive))
    return marks.select(
        *_ROW_KEYS, "col_no", "stage", "lap", "award_type", "unit", "scale"
    )


def explode_scale(spark: SparkSession, archive: str) -> DataFrame:
    """Explode each marked award's scale to one row per scoring place."""
    return schedule_sheets.explode_scale(unpivot_marks(spark, archive)).drop("scale")


def recode_or_null(spark: SparkSession, archive: str) -> DataFrame:
    """Map each award matrix title to its category, or null if it is not in the schedule map."""
    cells, category_maps = read_tables(spark, archive, "sheet_cells", "category_maps")
    titles = grid.get_sheet_titles(grid.filter_by_book_kind(cells, "schedule"))
    return columns.recode_or_null(
        titles, "title", columns.get_category_map(category_maps, "schedule")
    )


def entry_template(spark: SparkSession, archive: str) -> DataFrame:
    """Build the rows of the blank award sheets from the stored schedule."""
    schedule = read_table(spark, archive, "award_schedule")
    return placing_sheets.build_entry_template(schedule, ["lap", "award_type", "place"])


def sheet_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the stage and category from each award sheet's title."""
    cells = grid.filter_by_book_kind(
        read_table(spark, archive, "sheet_cells"), "placings"
    )
    return placing_sheets.parse_sheet_title(grid.get_sheet_titles(cells))


def drop_blank_placings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the rows of valid award sheets that have a bib or a transponder."""
    rows = placing_sheets.placing_rows(read_table(spark, archive, "sheet_cells"))
    return placing_sheets.drop_blank_placings(rows).select(*_ENTRY_COLUMNS)


def resolve_bib(spark: SparkSession, archive: str) -> DataFrame:
    """Return the non-blank placings, looking up the bib where only a transponder was entered."""
    riders = read_table(spark, archive, "riders")
    return roster.resolve_bib(drop_blank_placings(spark, archive), riders).select(
        *_ENTRY_COLUMNS, "resolved"
    )
