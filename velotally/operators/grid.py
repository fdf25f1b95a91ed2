"""Reshaping transformations shared by all sheet layouts.

Cells are first grouped into one record per sheet row, which also deduplicates them. Per-sheet
windows run only over those records, and a worksheet has at most 1,048,576 rows, so window
partitions stay bounded regardless of the size of a race or of the archive.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from velotally.functions.durations import truncate_to_seconds
from velotally.functions.text import is_not_blank
from velotally.schemas import SHEET_KEYS


def get_sheet_key(df: DataFrame) -> list[str]:
    """Return a sheet's key columns, with ``upload_id`` if present to separate uploads of one file."""
    return [*SHEET_KEYS, "upload_id"] if "upload_id" in df.columns else list(SHEET_KEYS)


def filter_by_book_kind(cells_df: DataFrame, book_kind: str) -> DataFrame:
    """Keep the cells of one workbook kind: ``results``, ``schedule`` or ``placings``."""
    return cells_df.filter(F.col("book_kind") == book_kind)


def normalize_clock_cells(cells_df: DataFrame) -> DataFrame:
    """Truncate time-formatted cells to whole seconds. Text cells keep their fractional seconds."""
    text = F.col("cell_text")
    is_time_cell = F.col("cell_kind") == "time"
    return cells_df.withColumn(
        "cell_text", F.when(is_time_cell, truncate_to_seconds(text)).otherwise(text)
    )


def group_cells_by_row(cells_df: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Return one record per sheet row, with a ``cells`` map from column number to text.

    Cells that are empty or hold only spaces are dropped unless ``keep_blank`` is set. The cells are
    shuffled by sheet and sorted once, so downstream per-sheet windows need neither step again.
    """
    entry = F.when(
        is_not_blank(F.col("cell_text")) | keep_blank, F.struct("col_no", "cell_text")
    )
    sheet_keys = get_sheet_key(cells_df)
    row_window = Window.partitionBy(*sheet_keys, "row_no").orderBy("row_no")
    whole_row_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "entries": F.collect_set("entry").over(whole_row_window),
        "nth": F.row_number().over(row_window),
    }
    return (
        cells_df.select(*sheet_keys, "row_no", entry.alias("entry"))
        .repartition(*sheet_keys)
        .withColumns(window_exprs)
        .filter(F.col("nth") == 1)
        .select(
            *sheet_keys,
            "row_no",
            F.map_from_entries(F.sort_array("entries")).alias("cells")
        )
    )


def cell(col_no: int | Column, map_col: str = "cells") -> Column:
    """Return the text at ``col_no`` in a row from :func:`group_cells_by_row`, or null if blank."""
    return F.try_element_at(map_col, F.lit(col_no))


def cumulative_window(rows_df: DataFrame) -> WindowSpec:
    """Return a window from the first row of the sheet to the current row."""
    return _ordered_sheet_window(rows_df).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def whole_sheet_window(rows_df: DataFrame) -> WindowSpec:
    """Return a window over all rows of the sheet."""
    return _ordered_sheet_window(rows_df).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _ordered_sheet_window(rows_df: DataFrame) -> WindowSpec:
    return Window.partitionBy(*get_sheet_key(rows_df)).orderBy("row_no")


def promote_header(
    rows_df: DataFrame,
    is_header: Column,
    names: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add one column per name, holding the text under that name in the sheet's own header.

    The header is the first row that satisfies ``is_header``. ``aliases`` maps alternative header
    texts to names, and if several cells match a name, the leftmost is used. ``header_row`` is null
    for a sheet without a header, and ``missing_columns`` counts the names missing from a sheet.
    """
    header_variants = (
        [
            name,
            *(
                alias
                for alias, canonical in (aliases or {}).items()
                if canonical == name
            ),
        ]
        for name in names
    )
    col_numbers = F.col("_header.columns")
    return (
        rows_df.withColumn("_header", _header(rows_df, is_header, header_variants))
        .withColumns(
            {
                "header_row": F.col("_header.row_no"),
                "missing_columns": sum(
                    col_numbers[i].isNull().cast("long") for i in range(len(names))
                ),
                **{name: cell(col_numbers[i]) for i, name in enumerate(names)},
            }
        )
        .drop("_header")
    )


def add_optional_cells(
    rows_df: DataFrame, is_header: Column, headers: Sequence[str]
) -> DataFrame:
    """Add an ``optional`` array with, per header, whether the sheet ``has`` it and the cell ``text``."""
    col_numbers = _header(rows_df, is_header, ([header] for header in headers))[
        "columns"
    ]
    col_no_exprs = (F.col("optional")[i] for i in range(len(headers)))
    cell_structs = (
        F.struct(col_no.isNotNull().alias("has"), cell(col_no).alias("text"))
        for col_no in col_no_exprs
    )
    return rows_df.withColumn("optional", col_numbers).withColumn(
        "optional", F.array(*cell_structs)
    )


def _header(
    rows_df: DataFrame, is_header: Column, header_variants: Iterable[Sequence[str]]
) -> Column:
    """Return the header's ``row_no`` and, in ``columns``, the leftmost match per list of variants."""
    cell_map = F.col("cells")

    def find_column(variants: Sequence[str]) -> Column:
        positions = (
            F.array_position(F.map_values(cell_map), text).cast("int")
            for text in variants
        )
        return F.array_min(
            F.array(
                *(F.get(F.map_keys(cell_map), position - 1) for position in positions)
            )
        )

    layout = F.struct(
        "row_no", F.array(*map(find_column, header_variants)).alias("columns")
    )
    return F.first(F.when(is_header, layout), True).over(whole_sheet_window(rows_df))


def get_sheet_titles(cells_df: DataFrame) -> DataFrame:
    """Return one row per sheet with the text of cell A1 as ``title``, which is null if blank."""
    is_title_cell = (
        (F.col("row_no") == 1)
        & (F.col("col_no") == 1)
        & is_not_blank(F.col("cell_text"))
    )
    title = F.max(F.when(is_title_cell, F.col("cell_text")))
    return cells_df.groupBy(*get_sheet_key(cells_df)).agg(title.alias("title"))


def with_title(rows_df: DataFrame) -> DataFrame:
    """Add the text of cell A1 to every row of its sheet, as ``title``."""
    title_text = F.when(F.col("row_no") == 1, cell(1))
    return rows_df.withColumn(
        "title", F.first(title_text, True).over(whole_sheet_window(rows_df))
    )
