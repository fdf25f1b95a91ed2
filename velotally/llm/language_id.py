"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, and is normalized to 1 for identical texts (Ionescu et al., 2014). The Nyström method
approximates the regression using kernel values against a small set of landmark documents. Each task
then only accumulates one small matrix, regardless of the number of training documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.llm.batches import Batches, Characters, text_pieces
from velotally.llm.expressions import nested_literal

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_LANDMARKS = 256
MAX_DOCUMENTS_PER_LANGUAGE = 20_000
# N-grams are hashed to this many bits, which bounds the model size regardless of alphabet size.
_SLOT_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extract_ngram_features(texts: pa.Array, max_ngram_length: int) -> np.ndarray:
    """Return a boolean matrix of hashed n-gram features, with one row per text.

    Letters and combining marks are lowercased, and all other characters are treated as blanks.
    A text with no letters has no features set.
    """
    characters = Characters(texts, padding=max_ngram_length)
    letters = characters.folded("LM")
    n_chars = characters.starts[-1]
    row_offsets = np.repeat(
        np.arange(len(texts)) << _SLOT_BITS, np.diff(characters.starts)
    )
    features = np.zeros((len(texts), 1 << _SLOT_BITS), bool)
    hashes = np.ones(n_chars, np.uint32)
    for offset in range(max_ngram_length):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[offset : offset + n_chars]
        ) * _HASH_MULTIPLIER
        features.ravel()[row_offsets + (hashes >> (32 - _SLOT_BITS))] = True
    features[
        np.maximum.reduceat(characters.folded("L"), characters.starts[:-1]) == 0
    ] = False
    return features


def _l2_normalize_rows(features: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    """L2-normalize rows, then select ``feature_indices``. Row dot products are kernel values."""
    nonzero_counts = np.array([np.count_nonzero(row) for row in features], np.float32)
    return (
        features.take(feature_indices, axis=1)
        / np.sqrt(np.maximum(nonzero_counts, 1))[:, None]
    )


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regression model over languages.

    Attributes:
        slots: Indices of the n-gram features present in any landmark. Other features contribute
            nothing to the kernel's dot product.
        weights: Landmark feature vectors times their coefficients, indexed by slot and language.
    """

    languages: Sequence[str]
    longest_gram: int
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its regression score, clipped to [0, 1]."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        features = extract_ngram_features(texts, self.longest_gram)
        raw_scores = _l2_normalize_rows(features, self.slots) @ self.weights
        predictions = np.array(self.languages)[raw_scores.argmax(axis=1)]
        scores = raw_scores.max(axis=1).clip(0, 1).round(4)
        return np.where(features.any(axis=1), predictions, UNDETERMINED), scores


def fit_language_model(
    docs: DataFrame,
    n_landmarks: int = NUM_LANDMARKS,
    max_documents_per_language: int = MAX_DOCUMENTS_PER_LANGUAGE,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    ridge_penalty: float = 0.01,
) -> LanguageModel:
    """Train on the documents that have a non-null ``lang`` and at least one letter in ``text``.

    Languages with more than ``max_documents_per_language`` documents are downsampled by row hash to
    about that many. Landmarks are split roughly evenly across languages, and ``n_landmarks`` is
    raised to at least twice the number of languages. With no training data, the model predicts
    ``und`` for every text.
    """
    labeled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    labeled = labeled.filter(F.col("text").rlike(r"\p{L}"))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(
        1 << 53
    )
    language_stats = sorted(
        labeled.groupBy("lang").agg(F.count("*"), F.min(uniform_hash)).collect()
    )
    doc_counts = {language: count for language, count, _ in language_stats}
    n_landmarks = max(n_landmarks, 2 * len(doc_counts))
    if not doc_counts:
        return LanguageModel(
            (), max_ngram_length, np.zeros(0, np.intp), np.zeros((0, 0))
        )

    languages = nested_literal(list(doc_counts), "array<string>")
    label = (F.array_position(languages, F.col("lang")) - 1).cast("int")
    min_hash = F.get(
        nested_literal([minimum for *_, minimum in language_stats], "array<double>"),
        label,
    )
    # Approximate rank by hash within the language. Every language has a document at rank 0.
    approx_rank = (uniform_hash - min_hash) * F.get(
        nested_literal(list(doc_counts.values()), "array<long>"), label
    )
    sample = labeled.select(
        "text", label.alias("label"), approx_rank.alias("place")
    ).filter(F.col("place") < max_documents_per_language)

    # Prefilter so the task that selects landmarks receives only about twice the texts it needs.
    ranks = sorted(
        rank
        for count in doc_counts.values()
        for rank in range(min(count, 2 * n_landmarks))
    )
    candidates = sample.filter(F.col("place") < ranks[: 2 * n_landmarks][-1] + 1)
    landmark_features = _collect_landmark_features(
        candidates.orderBy("place").limit(n_landmarks), max_ngram_length
    )
    feature_indices = np.flatnonzero(landmark_features.any(axis=0))
    basis = _l2_normalize_rows(landmark_features, feature_indices)
    normal_equations = _compute_normal_equations(
        sample, basis, feature_indices, len(doc_counts), max_ngram_length
    )
    coefficients = _solve_nystrom_ridge(
        (basis @ basis.T).astype(np.float64), normal_equations, ridge_penalty
    )
    return LanguageModel(
        tuple(doc_counts), max_ngram_length, feature_indices, basis.T @ coefficients
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each row, without a shuffle.

    Predictions use only the text, with no truncation. Null texts and texts with no letters get
    ``und`` with score 0. Ties go to the language that sorts first.
    """

    def predict_batches(batches: Batches) -> Batches:
        for chunk in text_pieces(batches):
            columns = [chunk["doc_id"], *model.predict(chunk["text"])]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    texts = docs.select("doc_id", "text")
    schema = (
        StructType(texts.schema.fields[:1])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return texts.mapInArrow(predict_batches, schema)


def _collect_landmark_features(
    landmarks: DataFrame, max_ngram_length: int
) -> np.ndarray:
    """Collect distinct landmark features as bitmaps whose size is independent of text length."""

    def pack_features(batches: Batches) -> Batches:
        for chunk in text_pieces(batches):
            packed = np.packbits(
                extract_ngram_features(chunk["text"], max_ngram_length), axis=1
            )
            yield pa.record_batch({"bits": [row.tobytes() for row in packed]})

    bitmaps = sorted(
        {
            bytes(row.bits)
            for row in landmarks.mapInArrow(pack_features, "bits binary").collect()
        }
    )
    bits = np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8))
    return bits.reshape(-1, 1 << _SLOT_BITS).astype(bool)


def _compute_normal_equations(
    sample: DataFrame,
    basis: np.ndarray,
    feature_indices: np.ndarray,
    n_languages: int,
    max_ngram_length: int,
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for document-to-landmark kernel ``K`` and one-hot targets ``Y``."""
    shape = len(basis), len(basis) + n_languages

    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for chunk in text_pieces(batches):
            kernel = (
                _l2_normalize_rows(
                    extract_ngram_features(chunk["text"], max_ngram_length),
                    feature_indices,
                )
                @ basis.T
            )
            targets = np.eye(n_languages)[chunk["label"].to_numpy()]
            total += kernel.T @ np.hstack([kernel, targets])
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = sample.select("text", "label").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    normal_equations = np.zeros(shape)
    normal_equations.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return normal_equations


def _solve_nystrom_ridge(
    landmark_kernel: np.ndarray, normal_equations: np.ndarray, ridge_penalty: float
) -> np.ndarray:
    """Solve ridge regression on Nyström features.

    Drops eigenvectors with near-zero eigenvalues, which arise from near-duplicate landmarks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    gram, rhs = np.hsplit(normal_equations, [len(landmark_kernel)])
    regularized_gram = whitening.T @ gram @ whitening + ridge_penalty * np.eye(
        whitening.shape[1]
    )
    return whitening @ np.linalg.solve(regularized_gram, whitening.T @ rhs)
