"""Convert texts to NumPy arrays within a task, in chunks that bound memory usage."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velotally.parallel import small_batches

__all__ = ["Batches", "Characters", "small_batches", "text_pieces", "utf8"]

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, which also caps the number of rows in a chunk.
_ESTIMATED_ROW_BYTES = 2048


def text_pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Batches:
    """Split batches on row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + np.int64(
            _ESTIMATED_ROW_BYTES
        )
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


class Characters:
    """The code points of several texts in one array, with ``padding`` spaces around each.

    Attributes:
        starts: Offset of each text's leading padding, followed by that of the trailing padding.
    """

    def __init__(self, texts: pa.Array, padding: int = 1):
        strings = [text.decode(errors="replace") for text in utf8(texts)]
        joined = (" " * padding).join(["", *strings, ""])
        self.starts = np.cumsum([0, *(padding + len(string) for string in strings)])
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._points))

    def folded(self, categories: str) -> np.ndarray:
        """Return lowercased code points, with 0 for any outside the major Unicode ``categories``."""
        lookup = np.zeros(self._alphabet[-1] + 1, np.uint32)
        for character in map(chr, self._alphabet):
            if unicodedata.category(character)[0] in categories:
                lookup[ord(character)] = ord(character.lower()[0])
        return lookup[self._points]
