"""Unique, deterministic row keys for document tables, even with null ids or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.joins import materialize_lookup
from velotally.sources.scratch import materialize

ROW_KEY = ["id_hash", "variant"]
_COPIES_PER_TASK = 10_000


def add_row_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct and add a unique ``ROW_KEY`` that is stable across reruns.

    The struct prevents the caller's column names from colliding with an operator's. ``variant`` is
    0 for rows with a unique ``doc_id``; checking this reads only the id column. Rows that share an
    id are distinguished by a content hash, and exact duplicates by a copy number.
    """
    rows = docs.select(
        F.xxhash64("doc_id").alias("id_hash"), F.struct("*").alias("doc")
    )
    duplicate_ids = materialize_lookup(
        rows.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    default_keyed_rows = rows.select(
        "id_hash", F.lit(0).cast("long").alias("variant"), "doc"
    )
    if duplicate_ids.isEmpty():
        return default_keyed_rows
    keyed_duplicates = _number_duplicate_rows(
        rows.join(duplicate_ids, "id_hash", "left_semi")
    )
    return default_keyed_rows.join(duplicate_ids, "id_hash", "left_anti").union(
        keyed_duplicates
    )


def exclude_rejected_rows(keyed_rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join keyed rows against ``rejected`` and return the original document columns."""
    return keyed_rows.join(rejected.select(*ROW_KEY), ROW_KEY, "left_anti").select(
        "doc.*"
    )


def _number_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Assign a distinct ``variant`` to each row that shares an id.

    To avoid skew, identical rows are aggregated before the shuffle and then exploded again, with
    large copy counts spread across tasks.
    """
    copy_counts = materialize(
        rows.groupBy("id_hash", F.xxhash64(F.to_json("doc")).alias("content")).agg(
            F.first("doc").alias("doc"), F.count("*").alias("copies")
        )
    )
    chunk_size = F.lit(_COPIES_PER_TASK).cast("long")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    overflow_chunks = (
        copy_counts.filter(F.col("copies") > chunk_size)
        .withColumn(
            "first", F.explode(F.sequence(chunk_size, F.col("copies") - 1, chunk_size))
        )
        .repartition(n_partitions, "content", "first")
    )
    chunks = copy_counts.withColumn("first", F.lit(0).cast("long")).union(
        overflow_chunks
    )
    copy_numbers = F.sequence(
        F.col("first"), F.least(F.col("first") + chunk_size, F.col("copies")) - 1
    )
    return chunks.withColumn("copy", F.explode(copy_numbers)).select(
        "id_hash", F.xxhash64("content", "copy").alias("variant"), "doc"
    )
