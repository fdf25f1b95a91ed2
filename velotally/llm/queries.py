"""Predefined corpus jobs taking ``(spark, corpus)``, where a corpus is a folder of Parquet tables."""

import json
from collections.abc import Callable, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.llm import (
    class_lm,
    filter_audit,
    language_id,
    mixing,
    sharding,
    simhash,
    toxicity,
)
from velotally.llm.decontamination import overlap_report
from velotally.llm.expressions import nested_literal
from velotally.llm.fingerprints import sketch_to_hex, containment, resemblance, sketch
from velotally.llm.jaccard_join import JaccardJoin, Similarity
from velotally.llm.lexical_search import build_index, search
from velotally.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_model,
    scan_secrets,
)
from velotally.llm.successors import with_next_document
from velotally.llm.tool_calls import format_conversations
from velotally.sources.scratch import materialize, create_scratch_folder
from velotally.sources.store import Store

# Mixing weights, assigned round-robin to the sorted sources.
WEIGHT_CYCLE = (5, 2, 1)


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def definition(name: str) -> str:
    """Load the reference DuckDB query, stored next to this module, that a job is tested against."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether a document is in the holdout fold, which is reserved for evaluation."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, corpus: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout fold."""
    labels = read_corpus_table(spark, corpus, "labels").filter(~held_out())
    return toxicity.fit_toxicity_model(
        read_corpus_table(spark, corpus, "documents"), labels
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, items = (
        read_corpus_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap_report(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write shards to ``output`` or scratch space and return each document's shard assignment."""
    sharded = sharding.assign_shards(read_corpus_table(spark, corpus, "documents"))
    location = output or f"{create_scratch_folder(spark, 'corpus')}/shards"
    return sharding.write_shards(sharded, location).select("doc_id", "shard", "n_bytes")


def document_secrets(
    spark: SparkSession, corpus: str, findings: DataFrame
) -> DataFrame:
    """Detect and redact secrets in each document with a model trained on labelled ``findings``.

    The dictionary is built from the corpus itself, and a document's source is used as its path.
    """
    docs = read_corpus_table(spark, corpus, "documents")
    return scan_secrets(docs, fit_secret_model(findings, build_corpus_dictionary(docs)))


def tool_call_records(
    spark: SparkSession,
    corpus: str,
    schemas: Mapping[str, Mapping],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Format conversations as canonical JSON, validating calls against each tool's JSON Schema.

    For logs with a different schema, pass ``prepare`` to produce the columns ``tool_calls`` expects.
    """
    tool_specs = [
        {"name": name, "schema": json.dumps(schema)} for name, schema in schemas.items()
    ]
    tools_literal = nested_literal(
        tool_specs, "array<struct<name: string, schema: string>>"
    )
    tools = spark.range(1).select(F.inline(tools_literal))
    conversations = read_corpus_table(spark, corpus, "conversations")
    return format_conversations(
        prepare(conversations) if prepare else conversations, tools
    )


def edited_text_fingerprints(
    spark: SparkSession, corpus: str, edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare each document with its edited version and, as a baseline, with the next document.

    ``edit`` builds the new text from a document's text and that of the next document by id.
    """
    pairs = with_next_document(
        read_corpus_table(spark, corpus, "documents"), sketch=sketch
    )
    edited = pairs.withColumn("edited", edit(F.col("text"), F.col("next_text")))
    original_sketch = F.col("sketch")
    edited_sketch = F.col("changed")
    next_sketch = F.col("next_sketch")
    return edited.withColumn("changed", sketch(F.col("edited"))).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch_to_hex(original_sketch).alias("fingerprint"),
        sketch_to_hex(edited_sketch).alias("edited_fingerprint"),
        resemblance(original_sketch, edited_sketch).alias("near_edited"),
        resemblance(original_sketch, next_sketch).alias("near_next"),
        containment(original_sketch, edited_sketch).alias("contained_in_edited"),
        containment(next_sketch, edited_sketch).alias("next_contained_in_edited"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix as large as the corpus."""
    docs = read_corpus_table(spark, corpus, "documents")
    plan = mixing.build_mixing_plan(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and the offsets of its toxic spans."""
    docs = read_corpus_table(spark, corpus, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, corpus))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted, "spans")


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained outside the holdout fold."""
    docs = read_corpus_table(spark, corpus, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, corpus, "documents")
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "keep")


def perplexity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a class bigram model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, corpus, "documents")
    is_held_out = held_out(folds=5, fold=1)
    model = class_lm.fit_class_model(docs.filter(~is_held_out))
    return class_lm.score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_search(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    index = materialize(build_index(read_corpus_table(spark, corpus, "documents")))
    return search(index, read_corpus_table(spark, corpus, "benchmark"))


def filter_interactions(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Report, per source, what each of five filters removes under every filter ordering.

    If ``output`` is given, the counters are persisted there and later runs read only new files.
    """
    store = Store(spark, output or create_scratch_folder(spark, "audit"))
    labels = read_corpus_table(spark, corpus, "labels")
    counters = filter_audit.count_masks(f"{corpus}/documents.parquet", labels, store)
    return filter_audit.interaction_report(counters)


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Group documents by Jaccard similarity of three-word shingles, with a 90% threshold."""
    docs = read_corpus_table(spark, corpus, "documents")
    return JaccardJoin(docs, Similarity(shingle_words=3, percent=90)).groups()
