"""Derive token-level toxicity labels from document-level labels (weak supervision).

A word or stem is a *cue* if the documents containing it are mostly toxic and the association is
significant after correcting for the number of equally frequent words. Cues in toxic documents are
labelled toxic. All other words, including cues in clean documents, are labelled clean.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velotally.llm.batches import Batches, small_batches, text_pieces, utf8
from velotally.llm.word_features import Words, rehash
from velotally.operators.joins import attach, materialize_lookup
from velotally.sources.scratch import materialize, materialize_with_metrics

_MIN_TOXIC_SHARE = 0.6
_SIGNIFICANCE_LEVEL = 0.1
_MAX_VOTES = 2
_PASSAGE_WORDS = 24
_SHINGLE_WORDS = 5
_MIN_SIMILARITY = 0.8
# At the similarity threshold, the LSH false negative rate is about 1 in 100,000.
_BANDS, _BAND_HASHES = 16, 3
_PASSAGE_SCHEMA = (
    "text string, spans array<struct<start: long, end: long>>, telling boolean"
)


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near duplicates with the same label from ``(text, toxic)`` rows, using MinHash LSH.

    Otherwise, duplicates of one toxic document would turn all its rare words into cues. Each text
    is compared with the first text, by hash, in each of its LSH buckets. It is dropped only if the
    Jaccard similarity of their five-word shingles is at least ``_MIN_SIMILARITY``.
    """

    def compute_band_hashes(batches: Batches) -> Batches:
        for batch in text_pieces(batches):
            words = Words(batch["text"])
            shingles = _hash_shingles(words)
            for band_index in range(_BANDS):
                band = np.zeros(len(batch), np.uint64)
                for salt in range(
                    band_index * _BAND_HASHES, (band_index + 1) * _BAND_HASHES
                ):
                    band = rehash(band, salt) + words.per_text(
                        np.minimum, rehash(shingles, salt)
                    )
                yield batch.drop_columns("text").append_column(
                    "band", pa.array(band.view("i8"))
                )

    def verify_candidates(batches: Batches) -> Batches:
        for batch in text_pieces(batches):
            is_duplicate = map(
                _is_near_duplicate,
                _build_shingle_sets(batch["text"]),
                _build_shingle_sets(batch["other"]),
            )
            yield batch.select(["example"]).filter(
                pa.array(list(is_duplicate), pa.bool_())
            )

    keyed_examples = materialize(
        examples.distinct().withColumn("example", F.xxhash64("text", "toxic"))
    )
    bands = materialize(
        keyed_examples.mapInArrow(
            compute_band_hashes, "toxic boolean, example long, band long"
        )
    )
    buckets = bands.groupBy("toxic", "band").agg(
        F.min("example").alias("first"), F.count("*").alias("members")
    )
    candidate_pairs = (
        bands.join(
            materialize_lookup(buckets.where(F.col("members") > 1)), ["toxic", "band"]
        )
        .where(F.col("example") != F.col("first"))
        .select("example", "first")
        .distinct()
        .join(keyed_examples, "example")
        .join(
            keyed_examples.select(
                F.col("example").alias("first"), F.col("text").alias("other")
            ),
            "first",
        )
    )
    with small_batches(examples.sparkSession):
        duplicates = materialize_lookup(
            candidate_pairs.mapInArrow(verify_candidates, "example long")
        )
    return materialize(
        keyed_examples.join(duplicates, "example", "left_anti").select("text", "toxic")
    )


def find_toxic_cues(examples: DataFrame) -> DataFrame:
    """Find the cues in ``(text, toxic)`` rows and return their hashes in the ``form`` column."""

    def count_batch_votes(batches: Batches) -> Batches:
        for batch in text_pieces(batches):
            yield _count_votes(
                Words(batch["text"]), batch["toxic"].to_numpy(zero_copy_only=False)
            )

    aggregations = {"votes": F.sum("votes"), "toxic": F.sum("toxic")}
    counts, totals = materialize_with_metrics(
        examples.mapInArrow(count_batch_votes, "form long, votes long, toxic long")
        .groupBy("form")
        .agg(*(expr.alias(name) for name, expr in aggregations.items())),
        **aggregations,
    )
    if not totals["toxic"] or totals["toxic"] == totals["votes"]:
        return counts.select("form").where(F.lit(False))

    # Log-likelihood ratio of each form's toxic rate against the base rate across all forms.
    base_rate = totals["toxic"] / totals["votes"]
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (F.col("votes") * expected_rate))
        ).otherwise(0.0)
        for observed, expected_rate in (
            (F.col("toxic"), base_rate),
            (F.col("votes") - F.col("toxic"), 1 - base_rate),
        )
    )
    frequency_histogram = materialize_lookup(
        counts.groupBy("votes").agg(F.count("*").alias("as_frequent"))
    )
    return (
        counts.where(
            F.col("toxic") >= max(_MIN_TOXIC_SHARE, base_rate) * F.col("votes")
        )
        .join(frequency_histogram, "votes")
        .where(log_likelihood_ratio > F.log(F.col("as_frequent") / _SIGNIFICANCE_LEVEL))
        .select("form")
    )


def build_labelled_passages(examples: DataFrame, cues: DataFrame) -> DataFrame:
    """Split ``(text, toxic)`` rows into short passages with the offsets of their toxic ``spans``.

    ``telling`` is true if the passage contains a cue, whether labelled toxic or clean.
    """
    schema = StructType.fromDDL(_PASSAGE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def split_passages(batches: Batches) -> Batches:
        for batch in text_pieces(batches):
            cue_index = pd.Index(
                batch["cues"].flatten().unique().to_numpy().view(np.uint64)
            )
            words, is_toxic = Words(batch["text"]), batch["toxic"].to_pylist()
            texts = [text.decode(errors="replace") for text in utf8(batch["text"])]
            is_cue = np.any(
                [cue_index.get_indexer(row) >= 0 for row in words.forms()], axis=0
            )
            starts, ends, is_cue = (
                words.start.tolist(),
                words.end.tolist(),
                is_cue.tolist(),
            )
            passages = []
            for text_index, text in enumerate(texts):
                word_indices = range(
                    words.bounds[text_index], words.bounds[text_index + 1]
                )
                for offset in range(0, len(word_indices), _PASSAGE_WORDS):
                    passage_indices = word_indices[offset : offset + _PASSAGE_WORDS]
                    passage_start = starts[passage_indices[0]]
                    spans = [
                        (starts[i] - passage_start, ends[i] - passage_start)
                        for i in passage_indices
                        if is_cue[i]
                    ]
                    passages.append(
                        {
                            "text": text[passage_start : ends[passage_indices[-1]]],
                            "spans": spans if is_toxic[text_index] else [],
                            "telling": bool(spans),
                        }
                    )
            yield pa.RecordBatch.from_pylist(passages, arrow_schema)

    return _attach_matching_cues(examples, cues).mapInArrow(split_passages, schema)


def _attach_matching_cues(examples: DataFrame, cues: DataFrame) -> DataFrame:
    """Add a ``cues`` array of the cues found in each example, or null if there are none."""

    def explode_forms(batches: Batches) -> Batches:
        for batch in text_pieces(batches):
            forms, text_indices = _hash_words_and_stems(Words(batch["text"]))
            yield batch.select(["example"]).take(text_indices).append_column(
                "form", pa.array(forms)
            )

    keyed_examples = examples.withColumn("example", F.xxhash64("text", "toxic"))
    forms = keyed_examples.mapInArrow(explode_forms, "example long, form long")
    matched_forms = attach(forms, materialize_lookup(cues), ["form"], "left_semi")
    cues_by_example = materialize_lookup(
        matched_forms.groupBy("example").agg(F.collect_set("form").alias("cues"))
    )
    return keyed_examples.join(cues_by_example, "example", "left")


def _hash_shingles(words: Words) -> np.ndarray:
    """For each word, hash the first five-word shingle containing it, or the whole text if shorter."""
    word_hashes = words.whole()
    text_starts = words.bounds[words.text]
    shingle_starts = np.maximum(np.arange(len(words)) - _SHINGLE_WORDS + 1, text_starts)
    text_ends = words.bounds[words.text + 1]
    hashes = np.zeros(len(words), np.uint64)
    for offset in range(_SHINGLE_WORDS):
        positions = shingle_starts + offset
        hashes = rehash(hashes, offset) + np.where(
            positions < text_ends, word_hashes[np.minimum(positions, text_ends - 1)], 0
        )
    return hashes


def _build_shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    return [
        np.unique(shingles)
        for shingles in np.split(_hash_shingles(words), words.bounds[1:-1])
    ]


def _is_near_duplicate(one: np.ndarray, other: np.ndarray) -> bool:
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    union_size = len(one) + len(other) - intersection_size
    return not union_size or intersection_size / union_size >= _MIN_SIMILARITY


def _hash_words_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return signed hashes of each text's distinct words and their stems, with their text indices."""
    hashes = words.forms()
    is_first_occurrence = ~pd.Index(
        hashes[0] + words.text.astype(np.uint64)
    ).duplicated()
    mask = (hashes != hashes[0]) & is_first_occurrence
    mask[0] = is_first_occurrence
    return hashes[mask].view("i8"), np.broadcast_to(words.text, hashes.shape)[mask]


def _count_votes(words: Words, is_toxic: np.ndarray) -> pa.RecordBatch:
    """Count the total ``votes`` for each ``form``, and those from ``toxic`` texts.

    A text contributes one vote per distinct word with that form, since insults tend to appear in
    several variants. Votes are capped at ``_MAX_VOTES`` so that no single text can create a cue.
    """
    hashes, text_indices = _hash_words_and_stems(words)
    codes, forms = pd.factorize(hashes)
    pair_keys, pair_counts = np.unique(
        codes * len(is_toxic) + text_indices, return_counts=True
    )
    form_ids, text_ids = np.divmod(
        np.repeat(pair_keys, np.minimum(pair_counts, _MAX_VOTES)), len(is_toxic)
    )
    counts = (
        np.bincount(ids, minlength=len(forms))
        for ids in (form_ids, form_ids[is_toxic[text_ids]])
    )
    return pa.record_batch([forms, *counts], ["form", "votes", "toxic"])
