from collections import Counter

import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    uses_python_udf,
)
from tests.support import assert_tables_equal, collect_sorted
from velotally.llm import queries, sharding


def assert_shards_fit_and_are_minimal(sharded_df, max_bytes) -> Counter:
    assignments = collect_sorted(sharded_df, "shard n_bytes")
    row_counts = Counter(shard for shard, _ in assignments)
    bytes_by_prefix = Counter()
    for shard, n_bytes in assignments:
        bytes_by_prefix.update(
            {shard[:end]: n_bytes for end in range(1, len(shard) + 1)}
        )
    for shard in row_counts:
        assert bytes_by_prefix[shard] <= max_bytes or row_counts[shard] == 1
        assert shard == "h" or bytes_by_prefix[shard[:-1]] > max_bytes
        assert not any(shard[:end] in row_counts for end in range(1, len(shard)))
    return row_counts


def test_shards_match_recursive_bucket_splitting(spark):
    def xxhash64(*values: int) -> int:
        seed = 42
        for value in values:
            seed = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)
        return seed

    def split_bucket(prefix: str, rows: list[tuple]) -> list[tuple]:
        if len(rows) <= 1 or sum(size for *_, size in rows) <= 400:
            return [(doc_id, f"h{prefix}") for doc_id, *_ in rows]
        buckets = {
            bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"
        }
        return [
            assignment
            for bit, bucket in buckets.items()
            for assignment in split_bucket(prefix + bit, bucket)
        ]

    texts = [random_text(seed, seed % 120) for seed in range(200)]
    rows = [
        (doc_id, f"{xxhash64(xxhash64(doc_id), 0):064b}", len(f"{doc_id}{text}xxweb"))
        for doc_id, text in enumerate(texts)
    ]
    sharded_df = sharding.assign_shards(documents(spark, *texts), max_bytes=400)
    assert collect_sorted(sharded_df, "doc_id shard") == sorted(split_bucket("", rows))


def test_only_oversized_buckets_split_and_new_rows_only_subdivide_shards(spark):
    docs = documents(spark, *(random_text(seed, 1 + seed % 40) for seed in range(1500)))
    before_df, after_df = (
        sharding.assign_shards(df, 1000) for df in (docs.limit(500), docs)
    )
    depths = {
        len(shard) - 1 for shard in assert_shards_fit_and_are_minimal(after_df, 1000)
    }
    assert min(depths) <= 6 < max(depths)
    new_shards = dict(collect_sorted(after_df, "doc_id shard"))
    assert all(
        new_shards[doc_id].startswith(shard)
        for doc_id, shard in collect_sorted(before_df, "doc_id shard")
    )
    assert not uses_python_udf(after_df)


def test_duplicate_rows_are_spread_across_shards(spark):
    duplicates_df = spark.range(300).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit("é" * 5)
    )
    sharded_df = sharding.assign_shards(duplicates_df.toDF("doc_id", "text"), 100)
    row_counts = assert_shards_fit_and_are_minimal(sharded_df, 100)
    assert row_counts.total() == 300 and max(row_counts.values()) == 10


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    docs = edge_case_documents(spark)
    stale_df = docs.withColumns({"shard": F.lit(1), "n_bytes": F.lit("")})
    sharded_df = sharding.assign_shards(stale_df, 900)
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_tables_equal(written_df.drop("n_bytes", "shard"), docs)
    partition_values = {
        path.name.removeprefix("shard=") for path in tmp_path.glob("shards/shard=*")
    }
    assert partition_values == set(assert_shards_fit_and_are_minimal(written_df, 900))


def test_empty_table_has_no_shards(spark, tmp_path):
    sharded_df = sharding.assign_shards(documents(spark))
    assert sharding.write_shards(sharded_df, str(tmp_path / "shards")).isEmpty()


def test_manifest_lists_every_document(spark, archive):
    docs = queries.read_corpus_table(spark, archive, "documents")
    assert_tables_equal(
        queries.shard_manifest(spark, archive).select("doc_id"), docs.select("doc_id")
    )
