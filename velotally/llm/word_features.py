"""Word offsets and hashed word features for tagging a batch of texts."""

import numpy as np
import pyarrow as pa

from velotally.llm.batches import Characters

_HASH_BASE = 0x9E3779B97F4A7C15
_STEMS, _SUFFIX = range(3, 8), 3


class Words:
    """The words of a batch of texts, flattened: lower-cased runs of letters, marks and digits.

    Attributes:
        text: Index of the text that each word belongs to.
        start, end: Each word's offsets in its text, in code points. The end is exclusive.
        bounds: Index of each text's first word, followed by the total word count.
        opens: Whether each word is the first in its text.
    """

    def __init__(self, texts: pa.Array):
        characters = Characters(texts)
        word_chars = characters.folded("LMN")
        boundaries = np.flatnonzero(np.diff(word_chars != 0)) + 1
        self._from = boundaries[::2]
        self._to = boundaries[1::2]
        self.bounds = np.searchsorted(self._from, characters.starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.opens = np.diff(self.text, prepend=-1) > 0
        text_offsets = characters.starts[self.text] + 1
        self.start, self.end = self._from - text_offsets, self._to - text_offsets
        # Prefix sums give the polynomial hash of any substring with a single subtraction.
        self._sums = np.cumsum(
            word_chars * _compute_powers(_HASH_BASE, len(word_chars))
        )
        self._unshift = _compute_powers(pow(_HASH_BASE, -1, 1 << 64), len(word_chars))

    def __len__(self) -> int:
        return len(self.text)

    def whole(self) -> np.ndarray:
        """Return the hash of each full word."""
        return self._hash(self._from, self._to, 0)

    def forms(self) -> np.ndarray:
        """Return a hash matrix with one row for the full words and one per stem length.

        A stem must be a proper prefix. Words too short for that use their full-word hash, so a
        harmless word is not confused with longer words that start with it.
        """
        word_hashes = self.whole()
        word_lengths = self._to - self._from
        stems = (
            np.where(word_lengths > length, self._prefix(length), word_hashes)
            for length in _STEMS
        )
        return np.stack([word_hashes, *stems])

    def features(self) -> np.ndarray:
        """Return a hash matrix with one row per feature: word, stems, suffix and adjacent words."""
        word_hashes, *stems = self.forms()
        suffix = self._hash(np.maximum(self._to - _SUFFIX, self._from), self._to, 1)
        prev_hashes = np.where(self.opens, 0, np.roll(word_hashes, 1))
        next_hashes = np.where(np.roll(self.opens, -1), 0, np.roll(word_hashes, -1))
        neighbours = rehash(prev_hashes, 2), rehash(next_hashes, 3)
        return np.stack([word_hashes, *stems, suffix, *neighbours])

    def per_text(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-word values by text. A text without words gets 0."""
        result = np.zeros(len(self.bounds) - 1, values.dtype)
        result[self.text[self.opens]] = reducer.reduceat(
            values, np.flatnonzero(self.opens)
        )
        return result

    def _prefix(self, length: int) -> np.ndarray:
        return self._hash(self._from, np.minimum(self._from + length, self._to), length)

    def _hash(self, start: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
        return rehash(
            (self._sums[end - 1] - self._sums[start - 1]) * self._unshift[start], salt
        )


def rehash(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Mix a salt into the hashes. Different salts give uncorrelated results."""
    mixed = (hashes ^ np.uint64((salt + 1) * _HASH_BASE % (1 << 64))) * np.uint64(
        _HASH_BASE
    )
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_HASH_BASE)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
