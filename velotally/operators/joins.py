"""Skew-resistant joins, for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from velotally.functions.arithmetic import floor_div
from velotally.schemas import RACE_KEYS
from velotally.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALTS = 1024
SCAN_RANGES = 64
MAX_HEAVY_KEYS = 1024

RowFilter = Callable[[DataFrame], DataFrame]


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table on potentially skewed keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come straight from a
    shuffle and no later step relies on the join's partitioning. Grouping by the same keys before
    or after the join would therefore leave a hot key in one task. Adding a redundant derived join
    key forces dedicated shuffles. Spark still broadcasts the lookup table if it is small enough.
    """
    key_hash = F.hash(F.col(keys[0]).cast("string"))
    left = rows.withColumn("_route", key_hash)
    right = lookup.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Inner join to a lookup table, salting the join keys with a hash of ``salt_columns``.

    A lookup row is replicated only for the salts that occur with its key, so a rare key needs one
    copy and a hot key at most ``NUM_SALTS``. ``rows`` is read twice.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALTS))
    )
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def attach_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add per-key numeric aggregates to each row. Rows with a null key are dropped.

    A *heavy hitter* is a key with more rows than a quarter of an average partition. There are at
    most ``MAX_HEAVY_KEYS``, so their aggregates are sent to every task in a scalar subquery and
    their rows are salted by ``salt_columns``. Only the remaining keys match in the join. This
    requires neither AQE nor a broadcast of the whole lookup table, and is evaluated lazily.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid_df = rows.dropna(subset=list(keys))
    key = F.struct(*keys)
    key_hash = F.xxhash64(*keys)
    agg_struct = F.struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    per_key = valid_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), agg_struct.alias("_light")
    )
    row_fraction = F.col("_rows") / valid_df.agg(F.count("*")).scalar()
    heavy_hitters = per_key.filter(
        row_fraction > 1 / min(4 * num_partitions, MAX_HEAVY_KEYS)
    ).agg(F.map_from_entries(F.collect_list(F.struct(key, "_light"))))
    salted = valid_df.withColumn(
        "_heavy", F.try_element_at(heavy_hitters.scalar(), key)
    ).withColumn(
        "_route",
        F.when(F.isnull("_heavy"), key_hash).otherwise(
            F.xxhash64(key_hash, *salt_columns)
        ),
    )
    joined = salted.join(
        per_key.withColumn("_route", key_hash), [*keys, "_route"], "left"
    )
    agg_columns = (
        F.coalesce("_heavy", "_light")[name].alias(name) for name in aggregates
    )
    return joined.select(*dict.fromkeys([*keys, *rows.columns]), *agg_columns)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is small enough.

    Above ``MAX_BROADCAST_BYTES`` of uncompressed rows, joins fall back to a shuffle.
    """
    byte_lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = sum(byte_lengths, F.lit(8 + 8 * len(df.columns)).cast("long"))
    materialized, metrics = materialize_with_metrics(df, bytes=F.sum(row_bytes))
    return (
        F.broadcast(materialized)
        if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
        else materialized
    )


def build_race_filter(df: DataFrame) -> RowFilter:
    """Build a filter that restricts a table to the races in ``df``, skipping most other Parquet pages."""
    races = materialize_lookup(df.select(*RACE_KEYS).distinct())
    in_range = build_range_predicate(races, "race_id")
    return (
        lambda table: table.filter(in_range)
        .join(races, RACE_KEYS, "left_semi")
        .select(*table.columns)
    )


def build_range_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate that covers every value of an integer column and supports Parquet pushdown.

    The values are bucketed into at most ``SCAN_RANGES`` ranges, regardless of cardinality.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return F.lit(False)
    bucket_width = (max_value - min_value) // (SCAN_RANGES - 1) + 1
    ranges = (
        df.groupBy(floor_div(F.col(column), bucket_width))
        .agg(F.min(column), F.max(column))
        .dropna()
    )
    predicates = (
        f"{column} >= {low} AND {column} <= {high}" for _, low, high in ranges.collect()
    )
    return F.expr(" OR ".join(predicates))
