"""Suggest mappings for unknown headings, titles, rider classes and column headers.

Each label gets a profile, a vector of feature counts, which is compared with the profiles of the
known labels by cosine similarity. The features are:

* for headings and rider classes, how often they co-occur;
* for columns, the cell patterns and column position, combined with which required header is missing;
* for category labels, also their character trigrams.

Profiles are aggregates and the number of known labels is bounded by the size of the maps, so the
comparison stays small regardless of the size of the archive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.analysis.sheet_audits import detect_headings, schedule_titles
from velotally.functions.names import match_form
from velotally.functions.text import is_not_blank, whole_number
from velotally.operators import grid, placing_sheets, result_sheets
from velotally.operators.columns import union_sources
from velotally.operators.roster import flag_registered
from velotally.schemas import SHEET_KEYS
from velotally.sources.scratch import materialize

LABEL_KEY = ["map_name", "label"]
# Column header maps: map name -> (workbook kind, required headers).
COLUMN_MAPS = {
    "result_columns": ("results", list(result_sheets.RESULT_HEADERS)),
    "placing_columns": ("placings", list(placing_sheets.PLACING_HEADERS)),
}


def suggest_mappings(
    cells_df: DataFrame,
    category_maps: DataFrame,
    roster: DataFrame,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return one row per unknown label, with a ``suggestion`` that is null below ``min_confidence``.

    ``closest`` and ``confidence`` report the best match regardless, ``evidence`` names the method
    that found it, and ``uses`` counts the sheets, sections or registrations that have the label.
    """
    result_rows_df = materialize(_enrich_result_rows(cells_df, category_maps, roster))
    placing_rows_df = grid.group_cells_by_row(
        grid.filter_by_book_kind(cells_df, "placings")
    )
    column_profiles_df = materialize(
        union_sources(
            _profile_columns(
                result_rows_df, "result_columns", ["first_name", "last_name", "team"]
            ),
            _profile_columns(placing_rows_df, "placing_columns", []),
        )
    )
    label_counts_df = materialize(
        _count_label_uses(cells_df, result_rows_df, roster, column_profiles_df)
    )
    unknown_df = label_counts_df.join(category_maps, LABEL_KEY, "left_anti")
    scores_df = union_sources(
        _score_by_spelling(unknown_df, category_maps).withColumn(
            "evidence", F.lit("spelling")
        ),
        _score_by_cooccurrence(result_rows_df, category_maps).withColumn(
            "evidence", F.lit("riders")
        ),
        _score_by_column_profile(column_profiles_df).withColumn(
            "evidence", F.lit("cells")
        ),
    )
    candidate = F.struct(
        F.round("fit", 6).alias("confidence"),
        "evidence",
        F.col("meaning").alias("closest"),
    )
    best_match_df = (
        scores_df.groupBy(*LABEL_KEY)
        .agg(F.max(candidate).alias("best"))
        .select(*LABEL_KEY, "best.*")
    )
    suggestion = F.when(F.col("confidence") >= min_confidence, F.col("closest"))
    return (
        unknown_df.join(best_match_df, LABEL_KEY, "left")
        .fillna({"confidence": 0.0})
        .select(
            *LABEL_KEY,
            suggestion.alias("suggestion"),
            "closest",
            "confidence",
            "evidence",
            "uses",
        )
    )


def extend_maps(category_maps: DataFrame, suggestions_df: DataFrame) -> DataFrame:
    """Append the suggested entries to the category maps."""
    new_entries_df = suggestions_df.filter(
        ~F.col("map_name").isin(*COLUMN_MAPS)
    ).dropna(subset="suggestion")
    return category_maps.unionByName(
        new_entries_df.select(*LABEL_KEY, F.col("suggestion").alias("category"))
    )


def build_header_settings(suggestions_df: DataFrame) -> dict[str, str]:
    """Collect the suggested timing sheet headers into a dict for ``Rules.result_headers``."""
    headers_df = suggestions_df.filter(F.col("map_name") == "result_columns").select(
        "label", "suggestion"
    )
    return dict(headers_df.dropna().collect())


def rename_headers(cells_df: DataFrame, suggestions_df: DataFrame) -> DataFrame:
    """Replace unknown headers with their suggestions, leaving non-header rows unchanged."""
    kind_exprs = (
        F.when(F.col("map_name") == name, kind)
        for name, (kind, _) in COLUMN_MAPS.items()
    )
    renames_df = suggestions_df.select(
        F.coalesce(*kind_exprs).alias("book_kind"),
        F.col("label").alias("cell_text"),
        "suggestion",
    ).dropna()

    def find_header_rows(kind: str, required_headers: list[str]) -> DataFrame:
        top_cells_df = grid.filter_by_book_kind(cells_df, kind).filter(
            F.col("row_no") <= result_sheets.HEADER_ROWS
        )
        header_row = F.max_by("row_no", _score_header_row(F.lit(required_headers)))
        return (
            grid.group_cells_by_row(top_cells_df)
            .groupBy(*SHEET_KEYS)
            .agg(header_row.alias("header_row"))
        )

    header_rows_df = union_sources(
        *(find_header_rows(*spec) for spec in COLUMN_MAPS.values())
    )
    replacement = F.when(F.col("row_no") == F.col("header_row"), F.col("suggestion"))
    return (
        cells_df.join(renames_df, ["book_kind", "cell_text"], "left")
        .join(header_rows_df, SHEET_KEYS, "left")
        .withColumn("cell_text", F.coalesce(replacement, "cell_text"))
        .select(*cells_df.columns)
    )


def _score_header_row(required_headers: Column) -> Column:
    """Score rows near the top of a sheet by known header count. The earliest row wins ties."""
    row_no = F.col("row_no")
    num_known = F.size(F.array_intersect(F.map_values("cells"), required_headers))
    return F.when(
        (row_no <= result_sheets.HEADER_ROWS) & (num_known > 0),
        F.struct(num_known, -row_no),
    )


def _enrich_result_rows(
    cells_df: DataFrame, category_maps: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return timing rows with their ``label``, forward-filled ``section`` and roster details."""
    rows_df = detect_headings(
        result_sheets.find_markers(result_sheets.result_rows(cells_df), category_maps)
    )
    known_label = F.when(F.col("marker.category").isNotNull(), F.col("marker.label"))
    labelled_df = rows_df.withColumn("label", F.coalesce(known_label, "label")).drop(
        "marker"
    )
    with_section_df = labelled_df.withColumn(
        "section", F.last("label", True).over(grid.cumulative_window(rows_df))
    )
    return flag_registered(
        with_section_df, roster, ["first_name", "last_name", "team", "rider_class"]
    )


def _profile_columns(
    rows_df: DataFrame, map_name: str, roster_cols: list[str]
) -> DataFrame:
    """Count the cells with each feature (``trait``) under each column header.

    Any header may be renamed, so the header row is the one near the top with the most known headers.
    """
    required_headers = F.lit(COLUMN_MAPS[map_name][1])
    row_no = F.col("row_no")
    text = F.col("text")
    col_no = F.col("col_no")
    header_score = _score_header_row(required_headers)
    with_header_df = rows_df.withColumns(
        {
            "header": F.max_by(F.struct("row_no", "cells"), header_score).over(
                grid.whole_sheet_window(rows_df)
            ),
            "above": F.lag("cells").over(
                Window.partitionBy(*SHEET_KEYS).orderBy("row_no")
            ),
        }
    )
    text_above = grid.cell(col_no, "above")
    text_pattern = F.regexp_replace(
        F.regexp_replace(text, r"[^0-9:.]+", "a"), "[0-9]+", "9"
    )
    feature = F.coalesce(
        F.when(row_no == F.col("header.row_no"), F.format_string("column %d", col_no)),
        *(F.when(text == F.col(name), name) for name in roster_cols),
        F.when(whole_number(text) == whole_number(text_above) + 1, "counting up"),
        F.when(text == text_above, F.concat(F.lit("repeated "), text_pattern)),
        text_pattern,
    )
    missing_headers = F.array_except(required_headers, F.map_values("header.cells"))
    return (
        with_header_df.filter(row_no >= F.col("header.row_no"))
        .select("*", F.explode("cells").alias("col_no", "text"))
        .select(
            F.lit(map_name).alias("map_name"),
            grid.cell(col_no, "header.cells").alias("label"),
            feature.alias("trait"),
            F.when(row_no == F.col("header.row_no"), missing_headers).alias("lacking"),
        )
        .dropna(subset="label")
        .groupBy(*LABEL_KEY, "trait", "lacking")
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "meaning",
            F.when(F.array_contains(required_headers, F.col("label")), F.col("label")),
        )
    )


def _count_label_uses(
    cells_df: DataFrame,
    rows_df: DataFrame,
    roster: DataFrame,
    column_profiles_df: DataFrame,
) -> DataFrame:
    label_sources = {
        "results": rows_df,
        "schedule": schedule_titles(cells_df),
        "roster": roster.withColumnRenamed("rider_class", "label"),
    }
    label_dfs = (
        df.select(F.lit(name).alias("map_name"), "label", F.lit(1).alias("weight"))
        for name, df in label_sources.items()
    )
    unknown_headers_df = column_profiles_df.filter(
        F.col("lacking").isNotNull() & F.col("meaning").isNull()
    )
    return (
        union_sources(*label_dfs, unknown_headers_df.select(*LABEL_KEY, "weight"))
        .filter(is_not_blank(F.col("label")))
        .groupBy(*LABEL_KEY)
        .agg(F.sum("weight").alias("uses"))
    )


def _compute_cosine_similarities(
    profiles_df: DataFrame, prototypes_df: DataFrame, on: list[str]
) -> DataFrame:
    """Compute the cosine similarity (``fit``) of each label and prototype that share a feature.

    Each prototype has a ``meaning``, and an ``example`` that distinguishes it within that meaning.
    """

    def l2_normalize(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        weights_df = df.groupBy(*keys, "trait").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        norms_df = weights_df.groupBy(*keys).agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
        )
        return weights_df.join(norms_df, keys).select(
            *keys, "trait", (F.col("weight") / F.col("length")).alias(output_col)
        )

    return (
        l2_normalize(profiles_df, LABEL_KEY, "own")
        .join(
            l2_normalize(prototypes_df, [*on, "meaning", "example"], "typical"),
            [*on, "trait"],
        )
        .groupBy(*LABEL_KEY, "meaning", "example")
        .agg(F.sum(F.col("own") * F.col("typical")).alias("fit"))
        .drop("example")
    )


def _explode_trigrams(label: Column) -> Column:
    padded = F.concat(F.lit(" "), match_form(label), F.lit(" "))
    return F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))


def _score_by_spelling(unknown_df: DataFrame, category_maps: DataFrame) -> DataFrame:
    """Score labels by trigram similarity to the labels and category names of all three maps."""
    examples_df = category_maps.select(
        F.col("category").alias("meaning"),
        F.explode(F.array("label", "category")).alias("example"),
    ).distinct()
    labels_df = unknown_df.filter(~F.col("map_name").isin(*COLUMN_MAPS))
    profiles_df, prototypes_df = (
        df.withColumn("trait", _explode_trigrams(F.col(text_col))).withColumn(
            "weight", F.lit(1)
        )
        for df, text_col in ((labels_df, "label"), (examples_df, "example"))
    )
    return _compute_cosine_similarities(profiles_df, prototypes_df, on=[])


def _score_by_cooccurrence(rows_df: DataFrame, category_maps: DataFrame) -> DataFrame:
    cooccurrence_df = (
        rows_df.groupBy("section", "rider_class")
        .agg(F.count("*").alias("weight"))
        .dropna()
    )

    def build_profiles(map_name: str, label_col: str, feature_col: str) -> DataFrame:
        renamed_df = cooccurrence_df.withColumnsRenamed(
            {label_col: "label", feature_col: "trait"}
        )
        return renamed_df.withColumn("map_name", F.lit(map_name))

    profiles_df = union_sources(
        build_profiles("results", "section", "rider_class"),
        build_profiles("roster", "rider_class", "section"),
    )
    prototypes_df = profiles_df.join(category_maps, LABEL_KEY).withColumnsRenamed(
        {"category": "meaning", "label": "example"}
    )
    return _compute_cosine_similarities(profiles_df, prototypes_df, on=["map_name"])


def _score_by_column_profile(column_profiles_df: DataFrame) -> DataFrame:
    """Score unknown headers against the required headers that they may have replaced.

    A renamed column has a profile similar to the original's, and occurs only where that is missing.
    """
    prototypes_df = column_profiles_df.dropna(subset="meaning").withColumnRenamed(
        "label", "example"
    )
    unknown_df = column_profiles_df.filter(F.col("meaning").isNull()).drop("meaning")
    headers_df = unknown_df.dropna(subset="lacking")
    sheet_counts_df = headers_df.groupBy(*LABEL_KEY).agg(
        F.sum("weight").alias("sheets")
    )
    missing_counts_df = (
        headers_df.withColumn("meaning", F.explode("lacking"))
        .groupBy(*LABEL_KEY, "meaning")
        .agg(F.sum("weight").alias("vacant"))
        .join(sheet_counts_df, LABEL_KEY)
    )
    similarities_df = _compute_cosine_similarities(
        unknown_df, prototypes_df, on=["map_name"]
    )
    score = F.col("vacant") / F.col("sheets") * (1 + F.coalesce("fit", F.lit(0.0))) / 2
    return missing_counts_df.join(
        similarities_df, [*LABEL_KEY, "meaning"], "left"
    ).select(*LABEL_KEY, "meaning", score.alias("fit"))
