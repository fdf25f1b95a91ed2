"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows that share a hash prefix. A bucket splits on the next bit only when it
exceeds the size limit, so adding documents never moves a row out of a shard that still fits.

A bucket id is its hash prefix with a leading 1 bit: the root is 1, and the children of ``b`` are
``2b`` and ``2b + 1``. Each pass over the hashes and sizes resolves several bits and adds one level
to the directory, so a few deep buckets do not double the size of the entire directory.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.llm.row_keys import ROW_KEY, add_row_keys
from velotally.operators.joins import materialize_lookup
from velotally.sources.scratch import materialize, materialize_with_metrics

SHARD_BYTES = 64 << 20
_HASH_BITS, _BITS_PER_PASS = 60, 6


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` and ``shard`` columns, limiting each shard to ``max_bytes``.

    A row's size is the total UTF-8 length of its values as strings, with nulls counting as 0. A
    shard is named ``h`` followed by its hash prefix in binary. Rows with null or duplicate ids, and
    exact duplicates, are distributed like any others. A single row that exceeds the limit gets its
    own shard. Existing ``n_bytes`` and ``shard`` columns are replaced, and empty input produces no
    shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    content = docs.drop("n_bytes", "shard")
    lengths = (
        F.octet_length(F.col("doc")[name].cast("string")) for name in content.columns
    )
    n_bytes = sum(F.coalesce(length.cast("long"), F.lit(0)) for length in lengths)
    hash_path = F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 64 - _HASH_BITS) + (
        1 << _HASH_BITS
    )
    rows = add_row_keys(content).select(
        "doc", hash_path.alias("path"), n_bytes.alias("n_bytes")
    )

    assigned = rows.withColumn("home", F.lit(1).cast("long"))
    for depth, directory_level in _build_directory_levels(
        materialize(rows.drop("doc")), max_bytes
    ):
        assigned = assigned.join(
            directory_level, _prefix(depth) == F.col("slot"), "left"
        ).select(*rows.columns, F.coalesce("bucket", "home").alias("home"))
    shard = F.regexp_replace(F.bin("home"), "^1", "h")
    return assigned.select("doc.*", "n_bytes", shard.alias("shard"))


def cluster_by_shard(sharded: DataFrame) -> DataFrame:
    """Rebalance by shard into evenly sized partitions, ordering rows pseudo-randomly by id hash."""
    return sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", F.xxhash64("doc_id")
    )


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new location, then read it back."""
    cluster_by_shard(sharded).write.partitionBy("shard").parquet(
        location, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(location)


def _prefix(depth: int) -> Column:
    return F.shiftright("path", _HASH_BITS - depth)


def _build_directory_levels(
    entries: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the prefix length and ``slot``-to-``bucket`` lookup for each level below the root."""
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        buckets, metrics = materialize_with_metrics(
            _compute_bucket_sizes(entries, min_depth, max_depth).withColumn(
                "splits",
                (F.col("n_bytes") > max_bytes) & (F.col("low") != F.col("high")),
            ),
            deepest=F.max(F.when(F.col("splits"), F.col("depth"))),
        )
        if metrics["deepest"] is None:
            return
        split_buckets = buckets.filter("splits").select(F.col("bucket").alias("parent"))
        depth = min(metrics["deepest"] + 1, max_depth)
        leaves = buckets.filter(~F.col("splits")).join(
            split_buckets, F.shiftright("bucket", 1) == F.col("parent"), "left_semi"
        )
        n_slots = F.pow(2, depth - F.col("depth")).cast("long")
        slots = F.sequence(
            F.col("bucket") * n_slots, (F.col("bucket") + 1) * n_slots - 1
        )
        yield depth, materialize_lookup(
            leaves.select(F.explode(slots).alias("slot"), "bucket")
        )
        if metrics["deepest"] < max_depth:
            return
        entries = entries.join(
            materialize_lookup(split_buckets),
            _prefix(max_depth) == F.col("parent"),
            "left_semi",
        )


def _compute_bucket_sizes(
    entries: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Return the byte size and hash range of each non-empty bucket in the inclusive depth range."""
    total_bytes = F.sum("n_bytes").alias("n_bytes")
    slot_stats = entries.groupBy(_prefix(max_depth).alias("slot")).agg(
        total_bytes, F.min("path").alias("low"), F.max("path").alias("high")
    )
    ancestors = (
        F.struct(
            F.lit(depth).alias("depth"),
            F.shiftright("slot", max_depth - depth).alias("bucket"),
        )
        for depth in range(min_depth, max_depth + 1)
    )
    return (
        slot_stats.select("*", F.inline(F.array(*ancestors)))
        .groupBy("depth", "bucket")
        .agg(total_bytes, F.min("low").alias("low"), F.max("high").alias("high"))
    )
