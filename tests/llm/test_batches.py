from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import functions as F

from velotally.llm.batches import small_batches

MEGABYTE = 1 << 20


def largest_batch(spark) -> int:
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(100, numPartitions=1).select(F.lpad("id", 100_000, "x"))
    return (
        texts.mapInArrow(measure_batches, "size long")
        .repartition(2)
        .agg(F.max("size"))
        .first()[0]
    )


def test_small_batches_is_scoped_to_the_context_and_current_thread(spark):
    original_conf = spark.conf.getAll
    with small_batches(spark), ThreadPoolExecutor(1) as thread_pool:
        assert largest_batch(spark) < 3 * MEGABYTE
        assert thread_pool.submit(largest_batch, spark).result() > 9 * MEGABYTE
        assert spark.conf.getAll == original_conf
    assert largest_batch(spark) > 9 * MEGABYTE
