"""Vectorized tokenization and word shingling of text batches, using NumPy within a task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from velotally.llm.batches import utf8

ASCII_SPACE = b" \t\n\v\f\r"
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch of texts, flattened in text order.

    Attributes:
        vocabulary: The distinct tokens.
        codes: Each token's index in the vocabulary.
        sizes: The number of tokens in each text.
    """

    vocabulary: pa.Array | np.ndarray
    codes: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """Offset of each text's first token, followed by the total token count."""
        return np.concatenate([[0], np.cumsum(self.sizes)])

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def split_words(texts: pa.Array, separators: bytes = ASCII_SPACE) -> Tokens:
    """Split texts on ASCII whitespace and any extra ``separators``, lower-casing A to Z."""
    translation_table = bytes(
        0x20 if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    normalized = [
        text.translate(translation_table).strip() or None for text in utf8(texts)
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    encoded = words.flatten().dictionary_encode()
    sizes = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), sizes)


def build_shingle_sets(texts: pa.Array, width: int) -> Tokens:
    """Return each text's distinct shingles of ``width`` words.

    A non-empty text with fewer words yields one shingle. The vocabulary holds the 64-bit shingle
    hashes. Both the vocabulary and each text's set are sorted in ascending order.
    """
    words = split_words(texts)
    vocabulary_bytes = words.vocabulary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = pd.util.hash_array(vocabulary_bytes, categorize=False)[words.codes]
    words_remaining = words.starts[1:][words.owners] - np.arange(len(word_hashes))
    shingles = word_hashes
    for offset in range(1, width):
        next_hashes = np.roll(word_hashes, -offset) * (words_remaining > offset)
        shingles = (shingles ^ (shingles >> 32)) * _HASH_MULTIPLIER + next_hashes
    is_complete = words_remaining >= np.minimum(words.sizes, width)[words.owners]
    vocabulary, codes = np.unique(shingles[is_complete], return_inverse=True)
    text_indices, codes, _ = count_distinct_pairs(words.owners[is_complete], codes)
    return Tokens(vocabulary, codes, np.bincount(text_indices, minlength=len(texts)))


def count_distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct ``(major, minor)`` code pairs in ascending order, with their counts."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    offsets = find_run_offsets(packed)
    pairs = packed[offsets[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF, np.diff(offsets)


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start of each run of equal values, then the last end. Values must be >= 0."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1, append=-1))


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets if len(offsets) else [0], pa.int32()), values
    )


def from_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values. Inverse of :func:`to_list_array`."""
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return offsets, pc.list_flatten(lists).to_numpy()
