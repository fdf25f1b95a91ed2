"""Similarity join over the token sets of one task, using signature trees (Deppisch, 1986)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np

from velotally.llm.words import Tokens

FAN_OUT = 4
LEAF_SETS = 128
# Split a leaf if its bitmap has over this many times the bits of its largest set. Dissimilar sets
# get small leaves with selective bitmaps, and near duplicates get large ones compared in bulk.
LEAF_FULLNESS = 8


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node covering a contiguous range of sets.

    Attributes:
        bitmap: The bitwise OR of the sets' token bitmaps, in 64-bit words.
        smallest: The minimum set size.
        largest: The maximum set size, excluding tokens unique to one set.
        bits: For a leaf, the indices of the bits that are set.
        holders: For a leaf, a boolean matrix of which sets contain each of those bits.
    """

    sets: range
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple["Node", ...] = ()
    bits: np.ndarray | None = None
    holders: np.ndarray | None = None

    def holders_of(self, bitmap: np.ndarray) -> np.ndarray:
        """Return the ``holders`` rows for the bits in ``bitmap``, as floats that sum exactly."""
        shared_rows = self.holders[
            bitmap.view(np.uint8)[self.bits >> 3] >> (self.bits & 7) & 1 == 1
        ]
        return shared_rows.astype(
            np.promote_types(np.min_scalar_type(len(shared_rows)), np.float32)
        )


class SimilarPairs(NamedTuple):
    """Pairs of set indices, with the intersection size of each pair."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


class SignatureJoin:
    """Finds pairs of sets whose Jaccard similarity is at least ``percent``.

    Every token shared by two or more sets gets its own bit, so there are no collisions.
    """

    def __init__(self, sets: Tokens, percent: int):
        self._percent, self._sizes = percent, sets.sizes
        has_bit = np.bincount(sets.codes) > 1
        is_shared = has_bit[sets.codes]
        self._bits = Tokens(
            sets.vocabulary[has_bit],
            (np.cumsum(has_bit) - 1)[sets.codes[is_shared]],
            np.bincount(sets.owners[is_shared], minlength=len(sets.sizes)),
        )

    def tree(self, set_range: range) -> Node:
        """Build a tree over a range of sets. It prunes best if similar sets and sizes are adjacent."""
        if len(set_range) <= LEAF_SETS and (leaf := self._leaf(set_range)):
            return leaf
        boundaries = np.linspace(
            set_range.start, set_range.stop, min(FAN_OUT, len(set_range)) + 1
        ).astype(int)
        children = tuple(self.tree(range(*bounds)) for bounds in pairwise(boundaries))
        return Node(
            set_range,
            np.bitwise_or.reduce([child.bitmap for child in children]),
            min(child.smallest for child in children),
            max(child.largest for child in children),
            children,
        )

    def leaf_pairs(self, left: Node, right: Node) -> Iterator[tuple[Node, Node]]:
        """Yield candidate leaf pairs from two trees, pruning node pairs that cannot match."""
        if not self._may_link(left, right):
            return
        if not (left.children or right.children):
            yield left, right
            return
        if left is right:
            child_pairs = combinations_with_replacement(left.children, 2)
        else:
            child_pairs = product(left.children or [left], right.children or [right])
        for pair in child_pairs:
            yield from self.leaf_pairs(*pair)

    def links(self, left: Node, right: Node) -> Iterator[SimilarPairs]:
        """Yield each similar pair exactly once. Pass the same tree twice for a self-join."""
        for left_leaf, right_leaf in self.leaf_pairs(left, right):
            overlaps = left_leaf.holders_of(
                right_leaf.bitmap
            ).T @ right_leaf.holders_of(left_leaf.bitmap)
            overlaps = overlaps.astype(np.int64)
            is_similar = self._suffices(
                overlaps, self._sizes_of(left_leaf)[:, None], self._sizes_of(right_leaf)
            )
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if left_leaf is right_leaf else is_similar
            )
            if len(rows):
                yield SimilarPairs(
                    rows + left_leaf.sets.start,
                    columns + right_leaf.sets.start,
                    overlaps[rows, columns],
                )

    def _sizes_of(self, node: Node) -> np.ndarray:
        return self._sizes[node.sets.start : node.sets.stop]

    def _suffices(self, overlap, left_size, right_size):
        return 100 * overlap >= self._percent * (left_size + right_size - overlap)

    def _may_link(self, left: Node, right: Node) -> bool:
        """Check whether the overlap upper bounds from sizes and bitmaps meet the threshold."""

        def meets_threshold(overlap: int) -> bool:
            sizes = (max(overlap, node.smallest) for node in (left, right))
            return self._suffices(overlap, *sizes)

        size_bound = min(left.largest, right.largest)
        return meets_threshold(size_bound) and meets_threshold(
            int(np.bitwise_count(left.bitmap & right.bitmap).sum())
        )

    def _leaf(self, set_range: range) -> Node | None:
        set_slice = slice(set_range.start, set_range.stop)
        token_slice = slice(
            self._bits.starts[set_range.start], self._bits.starts[set_range.stop]
        )
        is_present = np.zeros(64 * (len(self._bits.vocabulary) // 64 + 1), bool)
        is_present[self._bits.codes[token_slice]] = True
        max_size = int(self._bits.sizes[set_slice].max())
        if np.count_nonzero(is_present) > LEAF_FULLNESS * max_size:
            return None
        bits = np.flatnonzero(is_present)
        membership = np.zeros((len(bits), len(set_range)), bool)
        rows = bits.searchsorted(self._bits.codes[token_slice])
        membership[rows, self._bits.owners[token_slice] - set_range.start] = True
        bitmap = np.packbits(is_present, bitorder="little").view(np.uint64)
        return Node(
            set_range,
            bitmap,
            int(self._sizes[set_slice].min()),
            max_size,
            bits=bits,
            holders=membership,
        )
