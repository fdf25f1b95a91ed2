"""Pair each document with the next by id, without a single-partition window."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotally.llm.row_keys import add_row_keys

_RANGES_PER_TASK = 16


def with_next_document(
    docs: DataFrame, **derived: Callable[[Column], Column]
) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``derived`` columns and their next values as ``next_<name>``.

    Each ``derived`` function is applied to ``text``. The last row wraps around to the first. Null
    ids sort first, ties on id are broken by a hash of the row, and null text is treated as empty.

    The texts are shuffled once. Ids are range-partitioned using a hash sample of the keys, sized by
    the number of shuffle partitions. The first row of each range is replicated to the previous
    range, and the first row overall to the last range.
    """
    key = F.col("key")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed_docs = add_row_keys(docs.select("doc_id", "text")).select(
        F.struct("doc.doc_id", "variant").alias("key"),
        F.coalesce("doc.text", F.lit("")).alias("text"),
    )
    sample_interval = keyed_docs.count() // (n_partitions * _RANGES_PER_TASK) + 1
    sampled_keys = F.collect_set(
        F.when(F.pmod(F.xxhash64(key), F.lit(sample_interval)) == 0, key)
    )
    boundaries_df = keyed_docs.agg(
        F.sort_array(F.array_union(sampled_keys, F.array(F.min(key)))).alias("keys")
    )
    boundaries_json, n_ranges = boundaries_df.select(
        F.to_json("keys"), F.size("keys")
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json), boundaries_df.schema["keys"].dataType
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(F.get(boundaries, index + step) <= key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(n_ranges.bit_length()))]
    range_id = F.col("home")
    target_ranges = F.when(
        boundaries[range_id] == key,
        F.array(range_id, F.pmod(range_id - 1, F.lit(n_ranges))),
    )
    window = Window.partitionBy("range").orderBy("lent", "key")
    lead_columns = {
        f"next_{name}": F.lead(name).over(window) for name in ("text", *derived)
    }
    return (
        keyed_docs.withColumn("home", F.aggregate(F.lit(steps), F.lit(0), bisect))
        .select(
            "key",
            "text",
            F.posexplode(target_ranges.otherwise(F.array(range_id))).alias(
                "lent", "range"
            ),
        )
        .repartition(n_partitions, "range")
        .select(
            "*",
            *(derive(F.col("text")).alias(name) for name, derive in derived.items()),
        )
        .withColumns(lead_columns)
        .filter(F.col("lent") == 0)
        .select("key.doc_id", "text", *derived, *lead_columns)
    )
