"""Parse timing sheets: a header row, then riders in sections under category headings.

Within a section, a ``DNF`` or ``DNS`` marker starts a subsection of riders with that status.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.durations import duration_us, is_duration
from velotally.functions.text import decimal_number, full_match, whole_number
from velotally.operators import grid
from velotally.operators.columns import (
    get_category_map,
    parse_durations,
    recode_or_null,
    select_rename,
)
from velotally.operators.joins import attach
from velotally.operators.times import penalize_missing_time
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import (
    FILE_KEYS,
    LOADED_RESULTS_SCHEMA,
    RACE_KEYS,
    conform_to_schema,
)

# Maps timing sheet headers to column names.
RESULT_HEADERS = {
    "Pos.": "place",
    "Nr.": "bib",
    "Name": "last_name",
    "Vorname": "first_name",
    "Anz.Rd.": "laps",
    "Gesamtzeit": "time_text",
}
# The header is the first row within the top HEADER_ROWS whose first cell is this text.
HEADER_MARKER = "Pos."
HEADER_ROWS = 10
STATUSES = ("DNF", "DNS")
BIB_COLUMN = 2
HEADING_LEVEL, STATUS_LEVEL = 1, 2
# Cell parsers for the optional columns, keyed by column type.
_CELL_PARSERS = {
    "text": lambda text: text,
    "integer": lambda text: whole_number(text, "long", 18),
    "number": decimal_number,
    "duration": duration_us,
}


def result_rows(cells: DataFrame) -> DataFrame:
    """Group the cells of all timing sheets into one record per row."""
    return grid.group_cells_by_row(
        grid.normalize_clock_cells(grid.filter_by_book_kind(cells, "results"))
    )


def find_markers(rows: DataFrame, category_maps: DataFrame) -> DataFrame:
    """Add a ``marker`` struct (level, label, category) where column A or B holds a heading or status.

    A row has at most one marker. Headings take precedence over statuses, then column A over B.
    """
    heading_map = get_category_map(category_maps, "results")
    category_cols = {"_a": "_a_category", "_b": "_b_category"}
    marked_df = rows.withColumns({"_a": grid.cell(1), "_b": grid.cell(2)})
    for text_col, category_col in category_cols.items():
        marked_df = recode_or_null(marked_df, text_col, heading_map, category_col)

    def build_marker(level: int, text_col: str) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            F.col(text_col).alias("label"),
            F.col(category_cols[text_col]).alias("category"),
        )

    candidates = [
        *(
            F.when(
                F.col(category_cols[name]).isNotNull(),
                build_marker(HEADING_LEVEL, name),
            )
            for name in category_cols
        ),
        *(
            F.when(F.col(name).isin(*STATUSES), build_marker(STATUS_LEVEL, name))
            for name in category_cols
        ),
    ]
    return marked_df.select(*rows.columns, F.coalesce(*candidates).alias("marker"))


def compute_section_intervals(marked_df: DataFrame) -> DataFrame:
    """Return one row per marker with its half-open interval ``[start_row, end_row)``.

    An interval ends at the next marker of the same or an outer level, or after the sheet's last row.
    """
    sheet_keys = grid.get_sheet_key(marked_df)
    row_no = F.col("row_no")
    level = F.col("marker.level")
    desc_window = Window.partitionBy(*sheet_keys).orderBy(row_no.desc())
    rows_below = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_heading = F.min(F.when(level == HEADING_LEVEL, row_no)).over(rows_below)
    next_marker = F.min(F.when(level.isNotNull(), row_no)).over(rows_below)
    end_row = F.coalesce(
        F.when(level == HEADING_LEVEL, next_heading).otherwise(next_marker),
        F.first(row_no).over(desc_window) + 1,
    )
    return marked_df.select(
        *sheet_keys,
        row_no.alias("start_row"),
        end_row.alias("end_row"),
        "marker.level",
        "marker.label",
    ).filter(F.col("level").isNotNull())


def assign_sections(marked_df: DataFrame) -> DataFrame:
    """Forward-fill ``category`` from the latest heading. It is null above the first heading."""
    current_category = F.last("marker.category", True).over(
        grid.cumulative_window(marked_df)
    )
    return marked_df.withColumn("category", current_category)


def forward_fill_status(marked_df: DataFrame) -> DataFrame:
    """Forward-fill ``status`` from each status marker until the next status or heading."""
    latest_marker = F.last("marker", True).over(grid.cumulative_window(marked_df))
    status = F.when(F.col("_latest.level") == STATUS_LEVEL, F.col("_latest.label"))
    return (
        marked_df.withColumn("_latest", latest_marker)
        .withColumn("status", status)
        .drop("_latest")
    )


def add_bib_column(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse ``bib`` from column B. It is null where the cell does not match the bib pattern."""
    text = grid.cell(BIB_COLUMN)
    return rows.withColumn(
        "bib", F.when(full_match(text, rules.bib_pattern), text.try_cast("long"))
    )


def add_header_columns(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add one column per entry of ``RESULT_HEADERS``, named after the source header.

    Cells of any optional columns in ``rules.result_columns`` are collected in ``optional``.
    """
    aliases = rules.result_headers
    if unknown := set(aliases.values()) - set(RESULT_HEADERS):
        raise ValueError(
            f"result_headers must stand for {list(RESULT_HEADERS)}, not {unknown}"
        )
    header_markers = [
        HEADER_MARKER,
        *(alias for alias, canonical in aliases.items() if canonical == HEADER_MARKER),
    ]
    is_header = grid.cell(1).isin(header_markers) & F.col("row_no").between(
        1, HEADER_ROWS
    )
    if rules.result_columns:
        rows = grid.add_optional_cells(rows, is_header, list(rules.result_columns))
    return grid.promote_header(rows, is_header, list(RESULT_HEADERS), aliases)


def read_result_sheets(
    cells: DataFrame, category_maps: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all timing sheet rows with their category, status and raw text columns.

    This is the expensive part of a load: one scan and two shuffles. The result is the input to
    both :func:`faulty_sheets` and :func:`stage_results`.
    """
    marked_df = find_markers(result_rows(cells), category_maps)
    rows = add_header_columns(forward_fill_status(assign_sections(marked_df)), rules)
    passthrough_columns = [
        "row_no",
        "cells",
        "category",
        "status",
        "header_row",
        "missing_columns",
    ]
    if rules.result_columns:
        passthrough_columns.append("optional")
    renamed_df = select_rename(
        rows, RESULT_HEADERS, keep=[*grid.get_sheet_key(rows), *passthrough_columns]
    )
    return _flag_sheet_errors(add_bib_column(renamed_df, rules).drop("cells"))


def _is_rider_row() -> Column:
    return F.col("category").isNotNull() & F.col("bib").isNotNull()


def _flag_sheet_errors(rows: DataFrame) -> DataFrame:
    """Add the sheet's first validation error as ``problem``, and flag its first row as ``top_row``."""
    sheet_window = grid.whole_sheet_window(rows)
    has_invalid_time = _is_rider_row() & ~is_duration(F.col("time_text"))
    problem = (
        F.when(F.count("category").over(sheet_window) == 0, "no_heading")
        .when(F.col("header_row").isNull(), "no_header")
        .when(F.col("missing_columns") > 0, "missing_column")
        .when(F.bool_or(has_invalid_time).over(sheet_window), "bad_time")
    )
    is_top_row = F.col("row_no") == F.min("row_no").over(sheet_window)
    return rows.withColumns({"problem": problem, "top_row": is_top_row})


def faulty_sheets(rows: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Return the sheets that fail validation with their ``problem``, ignoring files with no stage."""
    invalid_df = rows.filter(F.col("top_row") & F.col("problem").isNotNull())
    return invalid_df.select(*grid.get_sheet_key(rows), "problem").join(
        race_stages, FILE_KEYS, "left_semi"
    )


def attach_stage(rows: DataFrame, race_stages: DataFrame) -> DataFrame:
    """Join each row to its ``stage`` on the file keys, dropping rows from unmatched files."""
    return attach(rows, race_stages.select(*FILE_KEYS, "stage"), FILE_KEYS)


def stage_results(
    rows: DataFrame, race_stages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the rider rows of valid sheets to typed results, applying the missing-time penalty."""
    riders = rows.filter(_is_rider_row() & F.col("problem").isNull()).withColumns(
        {name: whole_number(F.col(name)) for name in ("place", "laps")}
    )
    with_times = penalize_missing_time(parse_durations(riders), rules)
    optional_columns = (
        _CELL_PARSERS[column.type](F.col("optional")[index]["text"]).alias(column.name)
        for index, column in enumerate(rules.result_columns.values())
    )
    return conform_to_schema(
        attach_stage(with_times, race_stages), LOADED_RESULTS_SCHEMA, *optional_columns
    )


def absent_headers(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per race and optional ``header`` that is missing from all of the race's sheets."""
    if not rules.result_columns:
        return rows.select(*RACE_KEYS, F.lit("").alias("header")).limit(0)
    missing_headers = (
        F.when(~F.bool_or(F.col("optional")[index]["has"]), header)
        for index, header in enumerate(rules.result_columns)
    )
    per_race = rows.groupBy(*RACE_KEYS).agg(
        F.array_compact(F.array(*missing_headers)).alias("headers")
    )
    return per_race.select(*RACE_KEYS, F.explode("headers").alias("header"))
