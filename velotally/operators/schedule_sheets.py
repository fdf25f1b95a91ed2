"""Parse award matrices: one sheet per category, with the stages side by side.

Each stage's block is positioned relative to its anchor, the cell containing the stage name::

    <stage>
              Sprint    Zeit      award types
              Pkt.      Sek.      units
              5-3-2-1   3-2-1     scales
    4         x                   lap number, and a mark for each award on that lap
    8         x         x
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.text import is_not_blank, whole_number
from velotally.operators import grid
from velotally.operators.columns import get_category_map, recode_or_null
from velotally.operators.joins import attach
from velotally.schemas import AWARD_SCHEDULE_SCHEMA, RACE_KEYS, SHEET_KEYS

ANCHOR_ROWS = 5
HEADER_DEPTH = 3
AWARD_MARKER = "x"
# Source location columns that sort schedule rows in reading order.
SOURCE_ORDER = ["file_name", "sheet_idx", "row_no", "col_no", "place"]


def find_stage_anchors(cells: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Find the topmost, then leftmost cell with the stage name, per sheet and stage of its race."""
    top_cells = grid.filter_by_book_kind(cells, "schedule").filter(
        F.col("row_no").between(1, ANCHOR_ROWS) & is_not_blank(F.col("cell_text"))
    )
    cell_position = F.struct(
        F.col("row_no").alias("anchor_row"), F.col("col_no").alias("anchor_col")
    )
    return (
        top_cells.withColumnRenamed("cell_text", "stage")
        .join(race_stages, [*RACE_KEYS, "stage"], "left_semi")
        .groupBy(*SHEET_KEYS, "stage")
        .agg(F.min(cell_position).alias("anchor"))
        .select(*SHEET_KEYS, "stage", "anchor.*")
    )


def summarize_schedule_sheets(
    cells: DataFrame, anchors: DataFrame, race_stages: DataFrame
) -> DataFrame:
    """Return one row per sheet with its ``title`` and the number of missing stages in ``lacking``."""
    sheets = grid.get_sheet_titles(grid.filter_by_book_kind(cells, "schedule"))
    actual_counts = anchors.groupBy(*SHEET_KEYS).agg(F.count("*").alias("found"))
    expected_counts = race_stages.groupBy(*RACE_KEYS).agg(
        F.count("*").alias("expected")
    )
    return (
        attach(
            sheets.join(actual_counts, SHEET_KEYS, "left"), expected_counts, RACE_KEYS
        )
        .fillna({"found": 0})
        .select(
            *SHEET_KEYS, "title", (F.col("expected") - F.col("found")).alias("lacking")
        )
    )


def faulty_sheets(cells: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Return the sheets that fail validation due to missing stages, with the count in ``faults``."""
    sheets = summarize_schedule_sheets(
        cells, find_stage_anchors(cells, race_stages), race_stages
    )
    return sheets.filter(F.col("lacking") > 0).select(
        *SHEET_KEYS,
        F.lit("missing_stage").alias("problem"),
        F.col("lacking").alias("faults"),
    )


def find_award_columns(cells: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return one row per award column, from right of each anchor up to the first blank award type."""
    top_cells = grid.filter_by_book_kind(cells, "schedule").filter(
        F.col("row_no") <= ANCHOR_ROWS + HEADER_DEPTH
    )
    sheet_window = Window.partitionBy(*SHEET_KEYS).orderBy("row_no")
    headers = grid.group_cells_by_row(top_cells).select(
        *SHEET_KEYS,
        (F.col("row_no") - 1).alias("anchor_row"),
        F.col("cells").alias("types"),
        F.first("cells").over(sheet_window.rangeBetween(1, 1)).alias("units"),
        F.first("cells").over(sheet_window.rangeBetween(2, 2)).alias("scales"),
    )
    # Non-blank column numbers are sorted, so they are contiguous while they equal start_col + index.
    start_col = F.col("anchor_col") + 1
    col_no = F.col("col_no")
    candidate_cols = F.filter(F.map_keys("types"), lambda column: column >= start_col)
    contiguous_cols = F.filter(
        candidate_cols, lambda column, index: column == start_col + index
    )
    return (
        anchors.join(headers, [*SHEET_KEYS, "anchor_row"])
        .withColumn("col_no", F.explode(contiguous_cols))
        .select(
            *anchors.columns,
            col_no,
            grid.cell(col_no, "types").alias("award_type"),
            grid.cell(col_no, "units").alias("unit"),
            grid.cell(col_no, "scales").alias("scale"),
        )
    )


def unpivot_marks(cells: DataFrame, award_columns: DataFrame) -> DataFrame:
    """Return one row per mark in an award column, with ``lap`` read from the anchor's column."""
    schedule_cells = grid.filter_by_book_kind(cells, "schedule")
    text = F.col("cell_text")
    marks = (
        schedule_cells.filter(text.startswith(AWARD_MARKER))
        .select(*SHEET_KEYS, "row_no", "col_no")
        .distinct()
    )
    laps = (
        schedule_cells.select(
            *SHEET_KEYS,
            "row_no",
            F.col("col_no").alias("anchor_col"),
            whole_number(text).alias("lap"),
        )
        .filter(F.col("lap").isNotNull())
        .distinct()
    )
    return (
        marks.join(award_columns, [*SHEET_KEYS, "col_no"])
        .filter(F.col("row_no") > F.col("anchor_row") + HEADER_DEPTH)
        .join(laps, [*SHEET_KEYS, "row_no", "anchor_col"], "left")
    )


def explode_scale(marks: DataFrame) -> DataFrame:
    """Explode a scale such as ``5-3-2-1`` into one row per ``place`` with its ``credit``."""
    scale_values = F.regexp_extract_all("scale", F.lit("[0-9]+"), 0)
    return marks.select(
        "*", F.posexplode(scale_values).alias("place", "credit")
    ).withColumns(
        {
            "place": F.col("place") + 1,
            "credit": whole_number(F.col("credit"), "long", 18),
        }
    )


def award_schedule(
    cells: DataFrame, race_stages: DataFrame, category_maps: DataFrame
) -> DataFrame:
    """Return one row per scoring place in the valid sheets, with its ``SOURCE_ORDER`` columns.

    ``category`` is null for sheets whose title is not in the schedule category map.
    """
    anchors = find_stage_anchors(cells, race_stages)
    valid_sheets = summarize_schedule_sheets(cells, anchors, race_stages).filter(
        F.col("lacking") == 0
    )
    categories = recode_or_null(
        valid_sheets, "title", get_category_map(category_maps, "schedule")
    )
    award_columns = find_award_columns(cells, anchors).join(
        categories.select(*SHEET_KEYS, "category"), SHEET_KEYS
    )
    places = explode_scale(unpivot_marks(cells, award_columns))
    return places.select(*dict.fromkeys([*AWARD_SCHEDULE_SCHEMA.names, *SOURCE_ORDER]))
