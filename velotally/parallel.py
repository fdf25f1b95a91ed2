"""Concurrency and partitioning helpers for cases where Spark's defaults leave executors idle."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROWS_PER_TASK = 500_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its error is raised after all finish.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to 2 MB, as a task holds several off-heap copies of each.

    Applies only to the calling thread's jobs. A size set in the session config takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, "2m")
    try:
        yield
    finally:
        sc.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous_limit)


def repartition_for_file_io(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` before reading or writing many small files.

    Adaptive query execution (AQE) would coalesce partitions by size, but here the cost is per file.
    The keys are hashed so that an earlier shuffle on them, which AQE may coalesce, is not reused.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, F.xxhash64(*keys))


def repartition_by_row_count(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``MAX_ROWS_PER_TASK`` rows per partition.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in one task's
    sorts and hash tables. A DataFrame whose ``row_count`` fits in one task is returned unchanged.
    """
    if row_count <= MAX_ROWS_PER_TASK or not keys:
        return df
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        row_count // MAX_ROWS_PER_TASK + 1,
    )
    return df.repartition(num_partitions, *keys)
