"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or clean based on the word, its affixes and its neighbours. Its
forward-backward marginals give the toxic span offsets. The document score is a logistic regression
on the peak marginal, the densest window and the overall density. It also accounts for whether the
peak is isolated, which is typical of a harmless word that resembles an insult.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.llm.batches import Batches, text_pieces
from velotally.llm.chain_crf import ChainCrf, fit_chain_crf
from velotally.llm.toxic_labels import (
    deduplicate_examples,
    find_toxic_cues,
    build_labelled_passages,
)
from velotally.llm.word_features import Words
from velotally.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3
MAX_DOCUMENTS = 30_000
MAX_PASSAGES = 30_000
_SPAN_MARGINAL_THRESHOLD = 0.5
_WINDOW_WORDS = 200
# Without labelled documents, one toxic word flags a short text and two nearby ones flag any text.
_PRIOR_CALIBRATION = (-4.0, 2.0, 1.0, 1.0, 2.0)
_PRIOR_STRENGTH = 0.1
_PREDICTION_TYPE = "struct<score: double, spans: array<struct<start: long, end: long, marginal: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration weights that convert its marginals to a document score.

    Attributes:
        known: Hashes of the features that have a weight. Index ``n`` maps to feature id ``n + 1``.
    """

    known: pd.Index
    field: ChainCrf
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic."""
        return self.field.marginals(
            _lookup_feature_ids(words.features(), self.known), words.opens
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the toxicity ``score`` and toxic ``spans`` of each text."""
        words = Words(texts)
        marginals = self.marginals(words)
        scores = _sigmoid(
            _summarize_marginals(words, marginals) @ self.calibration
        ).round(6)
        return pa.StructArray.from_arrays(
            [scores, _extract_spans(words, marginals)], ["score", "spans"]
        )


def fit_span_tagger(
    passages: DataFrame, max_passages: int = MAX_PASSAGES
) -> ToxicityModel:
    """Fit the tagger on short passages with ``text`` and labelled ``spans`` of ``(start, end)``.

    A word is labelled toxic if it starts inside a span; a null span list means no toxic words.
    Training uses at most ``max_passages`` rows, sampled deterministically by hash.
    """
    sample = _sample_passages(passages.select("text", "spans"), max_passages).toArrow()
    chunks = [
        (Words(chunk["text"]), chunk["spans"])
        for chunk in text_pieces(sample.to_batches())
    ]
    chunks = chunks or [(Words(pa.array([""])), pa.array([None]))]
    hashes = np.hstack([words.features() for words, _ in chunks])
    is_text_start = np.concatenate([words.opens for words, _ in chunks])
    tags = np.concatenate(
        [_spans_to_tags(words, spans.to_pylist()) for words, spans in chunks]
    )
    del chunks
    hash_counts = (np.unique(row, return_counts=True) for row in hashes)
    feature_index = pd.Index(
        np.concatenate([values[counts > 1] for values, counts in hash_counts])
    ).unique()
    crf = fit_chain_crf(
        _lookup_feature_ids(hashes, feature_index),
        is_text_start,
        tags,
        len(feature_index) + 1,
    )
    return ToxicityModel(feature_index, crf)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> ToxicityModel:
    """Fit a model on document-level ``labels`` of ``(doc_id, toxic)``, where 1 means toxic.

    Training uses at most ``max_documents`` labelled ids, sampled by hash. Token labels are derived
    as described in ``toxic_labels``. The tagger is trained on at most ``max_passages`` passages,
    half with toxic cues and half without. Null ids and labels are ignored, and an id with
    conflicting labels counts as toxic. With no labels, the model flags nothing as toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic"))
    )
    with scratch_scope():
        sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = deduplicate_examples(labelled_docs.select("text", "toxic"))
        passages = materialize(
            build_labelled_passages(examples, find_toxic_cues(examples))
        )
        with_cues, without_cues = (
            _sample_passages(
                passages.where(F.col("telling") == has_cue), max_passages // 2
            )
            for has_cue in (True, False)
        )
        tagger = fit_span_tagger(with_cues.union(without_cues), max_passages)
        calibration = _fit_calibration(tagger, examples, max_documents)
    return ToxicityModel(tagger.known, tagger.field, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the toxic ``spans`` for every row.

    A span is a run of words that are more likely toxic than not. It has ``start`` and exclusive
    ``end`` offsets in code points, and its maximum ``marginal``. Scoring reads only the text and
    needs no shuffle. A null text, or one without words, has no spans and scores as clean.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in text_pieces(batches):
            yield chunk.select(["doc_id"]).append_column(
                "verdict", model.judge(chunk["text"])
            )

    texts = docs.select("doc_id", "text")
    schema = StructType(texts.schema.fields[:1]).add(
        "verdict", StructType.fromDDL(_PREDICTION_TYPE)
    )
    return texts.mapInArrow(score_batches, schema).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each row is scored on its own text only."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = text_pieces([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [model.judge(chunk["text"]).field("score") for chunk in chunks]
        )

    return docs.where(score_texts("text") < threshold)


def _sample_passages(passages: DataFrame, sample_size: int) -> DataFrame:
    return passages.orderBy(F.xxhash64("text", "spans", F.lit(sample_size))).limit(
        sample_size
    )


def _lookup_feature_ids(hashes: np.ndarray, feature_index: pd.Index) -> np.ndarray:
    return np.stack([feature_index.get_indexer(row) + 1 for row in hashes])


def _spans_to_tags(words: Words, spans: list[list[dict] | None]) -> np.ndarray:
    tags = np.zeros(len(words), np.intp)
    for text_idx, text_spans in enumerate(spans):
        text_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
        for span in text_spans or ():
            tags[text_slice] |= (span["start"] <= words.start[text_slice]) & (
                words.start[text_slice] < span["end"]
            )
    return tags


def _summarize_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build the calibration features for each text.

    The columns are the intercept, the peak marginal, the log1p of the expected toxic word count in
    the densest and in the average window, and the densest window's count beyond the peak. The last
    is clipped to [0, 1] and measures the evidence for a second toxic word.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(marginals)])
    window_ends = np.arange(1, len(prefix_sums))
    window_sums = (
        prefix_sums[1:]
        - prefix_sums[np.maximum(window_ends - _WINDOW_WORDS, words.bounds[words.text])]
    )
    mean_density = words.per_text(np.add, marginals) / (
        1 + np.diff(words.bounds) / _WINDOW_WORDS
    )
    peak, max_density = (
        words.per_text(np.maximum, values) for values in (marginals, window_sums)
    )
    excess = (max_density - peak).clip(0, 1)
    return np.column_stack(
        [
            np.ones(len(peak)),
            peak,
            np.log1p(max_density),
            np.log1p(mean_density),
            excess,
        ]
    )


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    is_toxic = marginals > _SPAN_MARGINAL_THRESHOLD
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~words.opens
    first_idx = np.flatnonzero(is_toxic & ~continues_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    fields = (
        words.start[first_idx],
        words.end[last_idx],
        np.maximum.reduceat(marginals, first_idx).round(6),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "marginal"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first_idx, words.bounds).astype(np.int32), spans
    )


def _fit_calibration(
    tagger: ToxicityModel, examples: DataFrame, max_documents: int
) -> tuple[float, ...]:
    """Fit a logistic regression on the marginal summaries, L2-regularized towards the prior."""

    def summarize_batches(batches: Batches) -> Batches:
        for chunk in text_pieces(batches):
            words = Words(chunk["text"])
            summaries = pa.array(
                _summarize_marginals(words, tagger.marginals(words)).round(6).tolist()
            )
            yield chunk.select(["draw", "toxic"]).append_column("summary", summaries)

    summary_df = examples.withColumn("draw", F.xxhash64("text", "toxic")).mapInArrow(
        summarize_batches, "draw long, toxic boolean, summary array<double>"
    )
    rows = summary_df.orderBy("draw").take(max_documents)
    prior = np.array(_PRIOR_CALIBRATION)
    features = np.reshape([row.summary for row in rows], (-1, len(prior)))
    labels = np.array([row.toxic for row in rows], float)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits) - labels * logits
        return log_loss.sum() + _PRIOR_STRENGTH * np.square(weights - prior).sum() / 2

    weights, penalty = prior, _PRIOR_STRENGTH * np.eye(len(prior))
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ (weights - prior)
        )
        weights = min(
            (weights - step / 4**backtracks for backtracks in range(6)),
            key=compute_loss,
        )
    return tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
