"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also holds
the labels and the benchmark. Every stage except the last preserves its input columns. Nulls,
duplicate rows, extra columns and empty tables are handled as described in ``velotally.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from velotally.llm.decontamination import decontaminate
from velotally.llm.mixing import assign_cyclic_weights, mix
from velotally.llm.queries import WEIGHT_CYCLE, read_corpus_table, train_toxicity_model
from velotally.llm.sharding import assign_shards, cluster_by_shard
from velotally.llm.simhash import drop_near_duplicates
from velotally.llm.toxicity import drop_toxic
from velotally.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Null and empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest id per group.

    Texts without words form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or all of a shorter item.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows are either
    all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match the target source weights.

    A null source is treated as a separate source, a null text has zero words, and duplicate rows
    are counted individually.
    """
    return mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``n_bytes`` and ``shard`` columns, then cluster the rows by shard."""
    return cluster_by_shard(assign_shards(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialized and read back, then deleted as soon as the next stage's
    output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir, "documents")
        *upstream, (_, stage_fn) = stages
        return materialize_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
