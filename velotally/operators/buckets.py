"""Bucketed tables for iterative message passing over a fixed set of edges.

Joining values to an unbucketed table shuffles that table on every iteration. Here the edges are
written once, bucketed by their join key, and only the values sent along them are shuffled.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.sources.scratch import create_scratch_folder

# Bounds on rows per bucket. Buckets are sized below the upper bound only to keep all cores busy.
_FEWEST_ROWS, _MOST_ROWS = 50_000, 1_000_000


@dataclass(frozen=True)
class Buckets:
    """The bucket count shared by all tables and shuffles of an iterative computation."""

    count: int

    @classmethod
    def for_rows(cls, spark: SparkSession, num_rows: int) -> "Buckets":
        """Choose a bucket count for tables of up to ``num_rows`` rows."""
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_rows // _FEWEST_ROWS
        )
        return cls(max(2, parallelism, num_rows // _MOST_ROWS + 1))

    def store(self, df: DataFrame, key: str) -> DataFrame:
        """Write ``df`` to scratch space, bucketed so that joins on ``key`` need not shuffle it."""
        spark = df.sparkSession
        table_name = f"buckets_{uuid.uuid4().hex}"
        writer = df.repartition(self.count, key).write.bucketBy(self.count, key)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{create_scratch_folder(spark, 'buckets')}/rows",
        )
        bucketed_df = spark.table(table_name)
        # Bucketing requires a catalog table. It is external, so its files stay readable after the drop.
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def send(
        self,
        values_df: DataFrame,
        edges_df: DataFrame,
        src_col: str,
        dst_col: str,
        message: Column | str,
    ) -> DataFrame:
        """Sum ``message`` over the incoming edges of each ``dst_col``, as ``value``.

        ``values_df`` has one row per ``src_col``, and ``edges_df`` is bucketed by that column.
        """
        messages_df = edges_df.join(values_df.hint("shuffle_hash"), src_col).select(
            dst_col, message
        )
        partitioned_df = messages_df.toDF(dst_col, "value").repartition(
            self.count, dst_col
        )
        return partitioned_df.groupBy(dst_col).agg(F.sum("value").alias("value"))
