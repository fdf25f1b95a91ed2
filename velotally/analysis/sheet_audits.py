"""Audit the spreadsheet archive for data that ingestion would silently drop or misparse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.text import is_not_blank, full_match
from velotally.operators import grid, result_sheets
from velotally.operators.columns import get_category_map, union_sources
from velotally.operators.joins import attach
from velotally.operators.result_sheets import (
    BIB_COLUMN,
    HEADER_MARKER,
    HEADER_ROWS,
    STATUSES,
)
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import FILE_KEYS, RACE_KEYS, SHEET_KEYS

CELL_KINDS = ("text", "number", "time")


def skipped_result_rows(
    cells: DataFrame,
    race_stages: DataFrame,
    category_maps: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return timing sheet rows with a numeric bib cell that ingestion skips, with the reason."""
    result_cells = grid.filter_by_book_kind(cells, "results")
    text = F.col("cell_text")
    first_headings = (
        result_cells.filter(F.col("col_no").between(1, BIB_COLUMN))
        .join(
            get_category_map(category_maps, "results"),
            text == F.col("label"),
            "left_semi",
        )
        .groupBy(*SHEET_KEYS)
        .agg(F.min("row_no").alias("first_heading"))
    )
    listed_files = race_stages.select(
        *FILE_KEYS, F.lit(True).alias("listed")
    ).distinct()
    is_numeric_bib = (F.col("col_no") == BIB_COLUMN) & full_match(text, " *[0-9]+ *")
    bib_cells = (
        result_cells.filter(is_numeric_bib)
        .select(*SHEET_KEYS, "row_no", "cell_text")
        .distinct()
    )
    skip_reason = (
        F.when(F.col("listed").isNull(), "unlisted_file")
        .when(
            ~(F.col("first_heading") <= F.col("row_no")).eqNullSafe(True),
            "no_heading_above",
        )
        .when(~full_match(F.trim(text), rules.bib_pattern), "long_bib")
        .when(F.trim(text) != text, "padded_bib")
    )
    joined = attach(
        attach(bib_cells, listed_files, FILE_KEYS, "left"),
        first_headings,
        SHEET_KEYS,
        "left",
    )
    audited_rows = joined.select(
        *SHEET_KEYS, "row_no", text.alias("bib_text"), skip_reason.alias("reason")
    )
    return audited_rows.dropna(subset="reason")


def header_cells(cells: DataFrame) -> DataFrame:
    """Return the ``header`` text of each column for timing sheets that have a header row."""
    candidate_rows = grid.group_cells_by_row(
        grid.filter_by_book_kind(cells, "results").filter(
            F.col("row_no").between(1, HEADER_ROWS)
        )
    )
    return (
        candidate_rows.filter(grid.cell(1) == HEADER_MARKER)
        .groupBy(*SHEET_KEYS)
        .agg(
            F.min("row_no").alias("header_row"),
            F.min_by("cells", "row_no").alias("cells"),
        )
        .select(*SHEET_KEYS, "header_row", F.explode("cells").alias("col_no", "header"))
    )


def result_header_profile(cells: DataFrame) -> DataFrame:
    """Profile each header text by frequency, column range and the cell types below it."""
    non_blank_cells = grid.filter_by_book_kind(cells, "results").filter(
        is_not_blank(F.col("cell_text"))
    )
    # Each header is itself a cell in its column, so the inner join drops no headers.
    cells_with_headers = (
        non_blank_cells.select(*SHEET_KEYS, "col_no", "row_no", "cell_kind")
        .distinct()
        .transform(attach, header_cells(cells), [*SHEET_KEYS, "col_no"])
    )
    is_below_header = F.col("row_no") > F.col("header_row")
    count_conditions = {
        f"{kind}_cells": is_below_header & (F.col("cell_kind") == kind)
        for kind in CELL_KINDS
    }
    per_sheet_counts = cells_with_headers.groupBy("header", *SHEET_KEYS, "col_no").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return per_sheet_counts.groupBy("header").agg(
        F.count_distinct(*SHEET_KEYS).alias("sheets"),
        F.count_distinct(*RACE_KEYS).alias("races"),
        F.min("col_no").alias("first_col"),
        F.max("col_no").alias("last_col"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )


def detect_headings(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``label`` to likely headings: rows with a single text cell directly above a rider row."""
    next_rider_row_no = F.lead(F.when(F.col("bib").isNotNull(), F.col("row_no")))
    is_above_rider = next_rider_row_no.over(
        Window.partitionBy(*SHEET_KEYS).orderBy("row_no")
    ) - 1 == F.col("row_no")
    text = F.coalesce(grid.cell(1), grid.cell(BIB_COLUMN))
    is_heading_candidate = (
        (F.col("row_no") > 1) & (F.size("cells") == 1) & ~text.isin(*STATUSES)
    )
    return result_sheets.add_bib_column(rows, rules).withColumn(
        "label", F.when(is_heading_candidate & is_above_rider, text)
    )


def schedule_titles(cells: DataFrame) -> DataFrame:
    """Return the text in cell A1 of each award matrix as ``label``."""
    title_cells = grid.filter_by_book_kind(cells, "schedule").filter(
        (F.col("row_no") == 1) & (F.col("col_no") == 1)
    )
    return title_cells.select(*SHEET_KEYS, F.col("cell_text").alias("label")).distinct()


def unmapped_labels(
    cells: DataFrame, roster: DataFrame, category_maps: DataFrame
) -> DataFrame:
    """Find rider classes, matrix titles and detected headings missing from their category map."""
    labels_by_map = {
        "roster": roster.withColumnRenamed("rider_class", "label"),
        "schedule": schedule_titles(cells),
        "results": detect_headings(
            grid.group_cells_by_row(grid.filter_by_book_kind(cells, "results"))
        ),
    }
    labels = union_sources(
        *(
            df.select(F.lit(map_name).alias("map_name"), "label", *RACE_KEYS)
            for map_name, df in labels_by_map.items()
        )
    )
    return (
        labels.filter(is_not_blank(F.col("label")))
        .join(category_maps, ["map_name", "label"], "left_anti")
        .groupBy("map_name", "label")
        .agg(F.count("*").alias("uses"), F.count_distinct(*RACE_KEYS).alias("races"))
    )
