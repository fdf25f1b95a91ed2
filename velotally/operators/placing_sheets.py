"""Build and parse award sheets, in which officials record the rider for each scoring place.

There is one sheet per stage and category, titled ``<stage>_<category>`` in A1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.text import whole_number
from velotally.operators import grid
from velotally.operators.columns import add_group_title, select_rename
from velotally.operators.ordered import Order, add_materialized_row_numbers
from velotally.operators.roster import resolve_bib
from velotally.schemas import (
    STAGE_CATEGORY_KEYS,
    LOADED_PLACINGS_SCHEMA,
    SHEET_KEYS,
    conform_to_schema,
)

# Maps award sheet headers to column names.
PLACING_HEADERS = {
    "rundenanzahl": "lap",
    "wertungstyp": "award_type",
    "position": "place",
    "startnummer": "bib",
    "transpondernummer": "transponder",
}
HEADER_ROW = 3


def build_entry_template(schedule: DataFrame, order: Order) -> DataFrame:
    """Build blank award sheets: one ``line`` per scheduled place, with null bib and transponder."""
    lines = add_materialized_row_numbers(
        schedule.dropna(subset=STAGE_CATEGORY_KEYS), STAGE_CATEGORY_KEYS, order, "line"
    )
    null_long = F.lit(None).cast("long")
    return add_group_title(lines, ["stage", "category"]).select(
        *STAGE_CATEGORY_KEYS,
        "title",
        "line",
        "lap",
        "award_type",
        "place",
        null_long.alias("bib"),
        null_long.alias("transponder"),
    )


def parse_sheet_title(rows: DataFrame) -> DataFrame:
    """Parse ``stage`` and ``category`` from the title. Both are null unless it has exactly one underscore."""
    parts = F.split("title", "_")
    valid_parts = F.when(F.size(parts) == 2, parts)
    return rows.withColumns({"stage": valid_parts[0], "category": valid_parts[1]})


def placing_rows(cells: DataFrame) -> DataFrame:
    """Return all award sheet rows with their sheet keys and typed columns."""
    rows = parse_sheet_title(
        grid.with_title(
            grid.group_cells_by_row(grid.filter_by_book_kind(cells, "placings"))
        )
    )
    with_headers = grid.promote_header(
        rows, F.col("row_no") == HEADER_ROW, list(PLACING_HEADERS)
    )
    passthrough_columns = [
        *SHEET_KEYS,
        "row_no",
        "stage",
        "category",
        "missing_columns",
    ]
    return select_rename(
        with_headers, PLACING_HEADERS, keep=passthrough_columns
    ).withColumns(
        {name: whole_number(F.col(name)) for name in ("lap", "place")}
        | {name: whole_number(F.col(name), "long") for name in ("bib", "transponder")}
    )


def read_placing_sheets(cells: DataFrame, roster: DataFrame) -> DataFrame:
    """Return :func:`placing_rows` with bibs resolved from the roster, as input to the functions below."""
    return resolve_bib(placing_rows(cells), roster)


def _is_entry() -> Column:
    """Build a predicate for rows below the header of a valid sheet that have a bib or transponder."""
    is_valid_sheet = F.col("stage").isNotNull() & (F.col("missing_columns") == 0)
    has_rider_id = F.col("bib").isNotNull() | F.col("transponder").isNotNull()
    return is_valid_sheet & (F.col("row_no") > HEADER_ROW) & has_rider_id


def drop_blank_placings(rows: DataFrame) -> DataFrame:
    """Keep the entries of valid sheets that have a bib or a transponder."""
    return rows.filter(_is_entry())


def award_placings(rows: DataFrame) -> DataFrame:
    """Return the entries whose rider was resolved by bib or by transponder."""
    return conform_to_schema(
        drop_blank_placings(rows).filter(F.col("resolved")), LOADED_PLACINGS_SCHEMA
    )


def unknown_transponders(rows: DataFrame) -> DataFrame:
    """Return the entries with no bib and a transponder that matches no rider in the race."""
    unresolved = drop_blank_placings(rows).filter(~F.col("resolved"))
    return unresolved.select(*SHEET_KEYS, "row_no", "transponder")


def find_invalid_sheets(rows: DataFrame) -> DataFrame:
    """Return one row per invalid sheet and ``problem``, with the error count in ``faults``."""
    error_counts = {
        "bad_title": F.max(F.col("stage").isNull().cast("long")),
        "missing_column": F.max("missing_columns"),
        "unknown_transponder": F.count_if(_is_entry() & ~F.col("resolved")),
    }
    return (
        rows.groupBy(*SHEET_KEYS)
        .agg(*(count.alias(problem) for problem, count in error_counts.items()))
        .unpivot(SHEET_KEYS, list(error_counts), "problem", "faults")
        .filter(F.col("faults") > 0)
    )
