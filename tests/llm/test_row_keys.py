from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, edge_case_documents
from tests.support import assert_tables_equal
from velotally.llm.expressions import offsets
from velotally.llm.row_keys import ROW_KEY, add_row_keys


def test_row_keys_are_unique_and_independent_of_input_order(spark):
    docs = edge_case_documents(spark)
    keyed_df = add_row_keys(docs)
    assert keyed_df.select(*ROW_KEY).distinct().count() == len(EDGE_CASE_ROWS)
    assert_tables_equal(keyed_df.select("doc.*"), docs)
    assert_tables_equal(
        add_row_keys(edge_case_documents(spark, EDGE_CASE_ROWS[::-1]).repartition(5)),
        keyed_df,
    )


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    keyed_df = add_row_keys(
        spark.range(100_001).select(F.lit(1).alias("doc_id"), F.lit("x").alias("text"))
    )
    assert keyed_df.select(*ROW_KEY).distinct().count() == 100_001
    assert (
        keyed_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 50_000
    )


def test_offsets_cross_block_boundaries(spark):
    cases = [[], [4], list(range(255)), list(range(256)), list(range(700))]
    df = spark.createDataFrame([(lengths,) for lengths in cases], "lengths array<int>")
    actual = [row[0] for row in df.select(offsets(F.col("lengths"))).collect()]
    assert actual == [list(accumulate(lengths, initial=0)) for lengths in cases]
