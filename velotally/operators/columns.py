"""Column-level transformations shared by the loads and the reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.functions.durations import duration_text, duration_us

COLUMN_PADDING = 4


def select_rename(
    df: DataFrame, renames: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and then the mapped columns under their new names. All must exist."""
    quoted_renames = {
        "`" + old.replace("`", "``") + "`": new for old, new in renames.items()
    }
    return df.select(
        *keep, *(F.col(old).alias(new) for old, new in quoted_renames.items())
    )


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_category_map(category_maps: DataFrame, map_name: str) -> DataFrame:
    """Return ``label`` and ``category`` from the ``results``, ``schedule`` or ``roster`` map."""
    return category_maps.filter(F.col("map_name") == map_name).select(
        "label", "category"
    )


def recode_or_null(
    df: DataFrame, input_col: str, mapping_df: DataFrame, output_col: str = "category"
) -> DataFrame:
    """Look up labels in a category map, returning null for unknown labels."""
    lookup_df = mapping_df.select(
        F.col("label").alias("_label"), F.col("category").alias("_category")
    )
    return (
        df.join(lookup_df, F.col(input_col) == F.col("_label"), "left")
        .withColumn(output_col, F.col("_category"))
        .drop("_label", "_category")
    )


def recode_or_keep(
    df: DataFrame, input_col: str, mapping_df: DataFrame, output_col: str = "category"
) -> DataFrame:
    """Look up labels in a category map, leaving unknown labels unchanged."""
    recoded_df = recode_or_null(df, input_col, mapping_df, "_known")
    return recoded_df.withColumn(output_col, F.coalesce("_known", input_col)).drop(
        "_known"
    )


def parse_durations(
    df: DataFrame, input_col: str = "time_text", output_col: str = "time_us"
) -> DataFrame:
    """Parse an ``H:MM:SS[.fraction]`` column into microseconds. Malformed values become null."""
    return df.withColumn(output_col, duration_us(F.col(input_col)))


def format_durations(
    df: DataFrame, input_col: str = "time_us", output_col: str = "time_text"
) -> DataFrame:
    """Format a column of microseconds as duration strings."""
    return df.withColumn(output_col, duration_text(F.col(input_col)))


def add_group_title(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a report sheet ``title`` by concatenating the key columns with underscores."""
    return df.withColumn("title", F.concat_ws("_", *keys))


def compute_column_widths(
    df: DataFrame,
    workbook_keys: Sequence[str],
    headers: Mapping[str, str],
    padding: int = COLUMN_PADDING,
) -> DataFrame:
    """Compute the width each column needs for its longest value or its header, per workbook.

    ``headers`` maps column names to display headers. The result has one width per column,
    under the column's name.
    """
    width_exprs = (
        (
            F.greatest(F.max(F.length(F.col(name).cast("string"))), F.lit(len(header)))
            + padding
        ).alias(name)
        for name, header in headers.items()
    )
    return df.groupBy(*workbook_keys).agg(*width_exprs)
