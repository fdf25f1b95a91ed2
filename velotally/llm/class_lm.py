"""Perplexity under a class-based bigram model (Brown et al., 1992).

``P(word | previous) = P(class | previous class) * P(word | class)``. Each frequent word is its own
clustering unit. Rare and unseen words have too few contexts for that, so they are grouped into
units by suffix. Every word keeps its own exact count for the emission probability.

The vocabulary, units and class assignments grow with the corpus, so they remain DataFrames. Only a
fixed number of the most frequent entries is broadcast to the tasks. The remaining words are looked
up with a shuffle join, which avoids skew because no frequent word is a join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.llm.batches import Batches, small_batches, text_pieces
from velotally.llm.exchange import count_bigrams, exchange_classes
from velotally.llm.word_units import (
    CHUNK_BYTES,
    Tokens,
    UnitMap,
    assign_unit_ids,
    get_unit_name,
)
from velotally.sources.scratch import materialize_and_clean_up, materialize_with_metrics

NUM_CLASSES = 64
NUM_SWEEPS = 3
MAX_BROADCAST_WORDS = 250_000
MIN_COUNT = 30
_PSEUDO_COUNT = 0.5
# Interpolation weight of the class unigram distribution in each transition probability.
_BACK_OFF = 0.1
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_shipped long, log_counts double, log_steps double, others array<string>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Attributes:
        vocabulary: Every ``word`` of the training texts, and the end token, with its ``count``.
        n_tokens, n_types: The total token count and the vocabulary size.
        frequent: The most frequent vocabulary rows, which are broadcast to the tasks.
        classes: Mapping from unit to class.
        transitions: The class-to-class transition probabilities.
        class_mass: The sum of the smoothed counts in each class, including one unseen word.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    frequent: pa.Table
    classes: UnitMap
    transitions: np.ndarray
    class_mass: np.ndarray


def fit_class_model(
    docs: DataFrame,
    n_classes: int = NUM_CLASSES,
    sweeps: int = NUM_SWEEPS,
    min_count: int = MIN_COUNT,
    shipped_words: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Count the unigrams and bigrams in ``docs`` and cluster words with the exchange algorithm.

    Each word seen at least ``min_count`` times gets its own unit. The driver and the tasks hold at
    most ``shipped_words`` counts and as many units; this limit does not affect scores. Duplicate
    rows are all counted, a null text contributes only an end token, and empty input gives a uniform
    model. Units with equal counts are ordered by name, and ties between classes go to the first.
    """
    if n_classes < 2 or shipped_words < 1:
        raise ValueError("too few classes or shipped words")
    texts = docs.select("text")
    with small_batches(docs.sparkSession):
        word_counts = _count_words(texts)
        vocabulary, totals = materialize_with_metrics(
            word_counts, tokens=F.sum("count"), types=F.count("*")
        )
    class_bigrams = np.zeros((n_classes, n_classes))

    def cluster_units() -> DataFrame:
        units = assign_unit_ids(vocabulary, min_count)
        unit_ids = UnitMap(units, "unit", shipped_words)
        bigrams = _count_unit_bigrams(texts, unit_ids, totals["tokens"] or 0)
        assignments, class_bigrams[:] = exchange_classes(
            bigrams, units.count(), n_classes, sweeps, shipped_words
        )
        return units.join(assignments, "unit")

    with small_batches(docs.sparkSession):
        classes = UnitMap(
            materialize_and_clean_up(docs.sparkSession, cluster_units),
            "class",
            shipped_words,
        )

    class_tokens = class_bigrams.sum(axis=1)
    unigram_probs = (class_tokens + _PSEUDO_COUNT) / (
        class_tokens + _PSEUDO_COUNT
    ).sum()
    bigram_probs = (class_bigrams + unigram_probs) / (class_tokens[:, None] + 1)
    class_types = _count_types_per_class(vocabulary, min_count, classes, n_classes)
    return ClassModel(
        vocabulary,
        totals["tokens"] or 0,
        totals["types"],
        _most_frequent_words(vocabulary, shipped_words),
        classes,
        transitions=(1 - _BACK_OFF) * bigram_probs + _BACK_OFF * unigram_probs,
        class_mass=class_tokens + _PSEUDO_COUNT * (class_types + 1),
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full text of each row. A null or blank text is scored as just the end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability), ``perplexity``, and the baseline ``unigram_score``, which is the log10
    probability under the same smoothed counts without any classes.
    """
    with small_batches(docs.sparkSession):
        partial_scores = materialize_and_clean_up(
            docs.sparkSession, lambda: _partial_scores(docs, model)
        )
    rare_word_scores = (
        partial_scores.select("row", F.explode("others").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(_log_count(F.col("count"))).alias("log_found"),
        )
    )
    n_tokens = F.col("n_tokens")
    n_known = F.col("n_shipped") + F.coalesce("n_found", F.lit(0))
    log_counts = (
        F.col("log_counts")
        + F.coalesce("log_found", F.lit(0.0))
        + (n_tokens - n_known) * _log_count(F.lit(0))
    )
    score = log_counts + F.col("log_steps")
    unigram_mass = F.lit(model.n_tokens + _PSEUDO_COUNT * (model.n_types + 1))
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
        (log_counts - n_tokens * F.log10(unigram_mass)).alias("unigram_score"),
    )


def _log_count(count: Column) -> Column:
    return F.log10(count + _PSEUDO_COUNT)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for chunk in text_pieces(batches, CHUNK_BYTES):
            tokens = Tokens(chunk["text"])
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.numbers)}
            )

    counts = texts.mapInArrow(count_partition, "word string, count long")
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_unit_bigrams(
    texts: DataFrame, unit_ids: UnitMap, n_tokens: int
) -> DataFrame:
    unit_lookup = unit_ids.shipped

    def to_unit_ids(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in text_pieces(batches, CHUNK_BYTES):
            tokens = Tokens(chunk["text"])
            yield unit_lookup.look_up(tokens.distinct, chunk["joined"])[tokens.numbers]

    return count_bigrams(unit_ids.joined_to(texts), to_unit_ids, n_tokens)


def _most_frequent_words(vocabulary: DataFrame, top_k: int) -> pa.Table:
    frequent = vocabulary.filter(F.col("count") >= _count_threshold(vocabulary, top_k))
    return frequent.orderBy(F.desc("count"), "word").limit(top_k).toArrow()


def _count_threshold(vocabulary: DataFrame, top_k: int) -> int:
    """Return a count cutoff that just over ``top_k`` words meet, so only those need sorting."""
    histogram = vocabulary.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.min("count"), F.count("*")
    )
    cumulative_words = 0
    for _, bucket_min, n_words in sorted(histogram.collect(), reverse=True):
        cumulative_words += n_words
        if cumulative_words > top_k:
            return bucket_min
    return 0


def _count_types_per_class(
    vocabulary: DataFrame, min_count: int, classes: UnitMap, n_classes: int
) -> np.ndarray:
    """Count the distinct words in each class."""
    unit_sizes = vocabulary.groupBy(get_unit_name(min_count).alias("name")).count()
    class_col = F.coalesce("value", F.lit(classes.shipped.other))
    class_sizes = dict(
        unit_sizes.join(classes.table, "name", "left")
        .groupBy(class_col)
        .sum("count")
        .collect()
    )
    return np.array([class_sizes.get(class_id, 0) for class_id in range(n_classes)])


def _partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each ``row``, leaving out the counts of non-broadcast words, listed in ``others``."""
    frequent = model.frequent
    class_lookup = model.classes.shipped
    log_transitions = np.log10(model.transitions / model.class_mass)

    def score_partition(batches: Batches) -> Batches:
        words = frequent["word"].combine_chunks()
        log_counts = np.append(
            np.log10(frequent["count"].to_numpy() + _PSEUDO_COUNT), 0.0
        )
        for chunk in text_pieces(batches, CHUNK_BYTES):
            tokens = Tokens(chunk["text"])
            word_idx = (
                pc.index_in(tokens.distinct, words)
                .fill_null(-1)
                .to_numpy()[tokens.numbers]
            )
            class_ids = class_lookup.look_up(tokens.distinct, chunk["joined"])[
                tokens.numbers
            ]
            is_frequent = word_idx >= 0
            rare_positions = np.flatnonzero(~is_frequent)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.bounds).astype(np.int64),
                "n_shipped": tokens.per_text(is_frequent.astype(np.int64)),
                "log_counts": tokens.per_text(log_counts[word_idx]),
                "log_steps": tokens.per_text(
                    log_transitions[np.roll(class_ids, 1), class_ids]
                ),
                "others": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, tokens.bounds).astype(np.int32),
                    tokens.distinct.take(tokens.numbers[rare_positions]),
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select("doc_id", "text")
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
    )
    scores = model.classes.joined_to(texts).mapInArrow(score_partition, schema)
    return scores.withColumn("row", F.monotonically_increasing_id())
