"""File stream sources, and replay helpers that rebuild a streaming job's tables from archived input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.sources import inbox
from velotally.sources.files import Folder
from velotally.sources.scratch import create_scratch_folder
from velotally.sources.store import Store
from velotally.streaming.sink import StreamingJob

DEFAULT_NUM_DELIVERIES = 3

JobFactory = Callable[[DataFrame], StreamingJob]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes: int = inbox.MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**inbox.build_stream_options(max_bytes)).parquet(str(folder))


def replay_table(
    df: DataFrame,
    arrival_order: Column,
    job_factory: JobFactory,
    store: Store,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay a table through a streaming job, ordered by the numeric ``arrival_order`` column.

    The job stops after each delivery and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    work_dir = Folder(spark, create_scratch_folder(spark, "replay"))
    with_delivery = df.withColumn(
        "delivery", _assign_delivery_number(df, arrival_order, num_deliveries)
    )
    with_delivery.write.partitionBy("delivery").parquet(work_dir.path("waiting"))

    job = job_factory(read_parquet_stream(spark, work_dir.make("arrived"), df.schema))
    for delivery in range(num_deliveries):
        if work_dir.exists(f"waiting/delivery={delivery}"):
            work_dir.move(f"waiting/delivery={delivery}", f"arrived/{delivery}")
        job.start(store).awaitTermination()
    job.ensure_tables(store)


def replay_uploads(
    uploads: DataFrame,
    job_factory: Callable[[str], StreamingJob],
    store: Store,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay workbooks in upload ID order through a job that watches a folder. See :func:`replay_table`."""
    spark = uploads.sparkSession
    folder = create_scratch_folder(spark, "replay")
    delivery_col = _assign_delivery_number(uploads, F.col("upload_id"), num_deliveries)
    job = job_factory(folder)
    for delivery in range(num_deliveries):
        inbox.restore_uploads(uploads.filter(delivery_col == delivery), folder)
        job.start(store).awaitTermination()
    job.ensure_tables(store)


def _assign_delivery_number(
    df: DataFrame, arrival_order: Column, num_deliveries: int
) -> Column:
    """Return a zero-based delivery number that splits rows into buckets of roughly equal size."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
