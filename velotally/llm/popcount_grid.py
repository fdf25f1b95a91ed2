"""Exact Hamming distance search over 64-bit fingerprints, implemented as a grid range join.

Each fingerprint is embedded as the popcounts of its segments. Flipping a bit changes one count by
one, so the Manhattan distance between two embeddings is a lower bound on the Hamming distance.

The axes are split across ``max_distance // 2 + 1`` grids. In at least one grid, two points within
range fall in the same cell or in adjacent cells. Each point is therefore indexed in its own cell of
every grid and also probes the next cell along each axis. Candidate pairs are filtered by the full
lower bound and then verified by exact Hamming distance.

Each count is unary-encoded in the bits of its own segment, so an embedding fits in one 64-bit word
and the Manhattan distance between two embeddings is the popcount of their XOR.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import Batches
from velotally.operators.joins import materialize_lookup

TILE_ROWS = 8192
_PAIR_BATCH_SIZE = 1 << 20
_ENTRY_SCHEMA = "fingerprint long, cell long, resident boolean"


@dataclass(frozen=True)
class PopcountGrid:
    """Popcount embedding and grid layout for a Hamming distance search.

    Attributes:
        max_distance: Maximum Hamming distance between two matching fingerprints.
        segment_bits: Segment width in bits. Popcounts concentrate around half the width, so narrow
            segments give far more cells: about 6 million per grid for 2 bits, and 700 for 8.
    """

    max_distance: int
    segment_bits: int = 2

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not 0 <= self.max_distance // 2 < 64 // self.segment_bits:
            raise ValueError("max_distance is out of range for segments of that width")

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the unary-encoded per-segment popcounts of unsigned fingerprints."""
        embeddings = np.zeros_like(fingerprints)
        one = np.uint64(1)
        for offset in range(0, 64, self.segment_bits):
            popcounts = np.bitwise_count(fingerprints & self._segment(offset))
            embeddings |= ((one << popcounts) - one) << np.uint64(offset)
        return embeddings

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield ``(fingerprints, cells, is_resident)`` batches.

        ``is_resident`` is true for a fingerprint's own cell and false for a neighbour it probes.
        """
        embeddings = self.embed(fingerprints)
        axes = np.arange(0, 64, self.segment_bits)
        for grid_axes in np.array_split(axes, self.max_distance // 2 + 1):
            cells = embeddings & np.bitwise_or.reduce(
                [self._segment(offset) for offset in grid_axes]
            )
            yield fingerprints, cells, True
            for offset in grid_axes:
                segment_mask = self._segment(offset)
                next_cells = cells | (
                    (cells << np.uint64(1) | np.uint64(1 << int(offset))) & segment_mask
                )
                yield fingerprints[next_cells != cells], next_cells[
                    next_cells != cells
                ], False

    def _segment(self, offset: int) -> np.uint64:
        return np.uint64(((1 << self.segment_bits) - 1) << int(offset))


def find_hamming_links(
    fingerprints: DataFrame, grid: PopcountGrid, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(one, other)`` between distinct ``fingerprint`` values within range.

    The edges have the same connected components as the full set of matching pairs. Cells are
    grouped into tiles of up to roughly ``tile_rows`` entries per join side. Each task joins one
    tile at a time and emits only a spanning forest of the verified pairs.
    """

    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for members, cells, is_resident in grid.entries(values):
                columns = (
                    members.view("i8"),
                    cells.view("i8"),
                    np.full(len(cells), is_resident),
                )
                yield pa.record_batch(
                    list(columns), ["fingerprint", "cell", "resident"]
                )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, grid)

    entries_per_fingerprint = 64 // grid.segment_bits
    n_buckets = 4 * entries_per_fingerprint * fingerprints.count() // tile_rows + 1
    entries = fingerprints.mapInArrow(generate_entries, _ENTRY_SCHEMA).withColumn(
        "bucket", F.pmod(F.xxhash64("cell"), F.lit(n_buckets))
    )
    tiles = _assign_tiles(entries, tile_rows).groupBy("bucket", "tile")
    return tiles.applyInArrow(join_tile, "one long, other long")


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets into blocks, with one tile per (build block, probe block) pair.

    Resident entries form the build side (``host``); all entries form the probe side (``guest``).
    """
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    all_blocks = F.sequence(F.lit(0).cast("long"), n_blocks - 1)
    build_tiles = F.transform(
        all_blocks, lambda probe_block: block_id * n_blocks + probe_block
    )
    probe_tiles = F.transform(
        all_blocks, lambda build_block: build_block * n_blocks + block_id
    )
    tiles = (
        F.when(n_blocks == 1, F.array(F.lit(0).cast("long")))
        .when(F.col("resident"), F.array_union(build_tiles, probe_tiles))
        .otherwise(probe_tiles)
    )
    return (
        entries.join(
            materialize_lookup(block_counts.filter(F.col("blocks") > 1)),
            "bucket",
            "left",
        )
        .withColumn("tile", F.explode(tiles))
        .select(
            "bucket",
            "tile",
            "fingerprint",
            "cell",
            (F.col("resident") & (F.floor(F.col("tile") / n_blocks) == block_id)).alias(
                "host"
            ),
            (F.col("tile") % n_blocks == block_id).alias("guest"),
        )
    )


def _find_spanning_links(tile: pa.Table, grid: PopcountGrid) -> pa.Table:
    values, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    bits = values.view(np.uint64)
    embeddings = grid.embed(bits)
    roots = np.arange(len(values))
    for build_rows, probe_rows in _iter_candidate_pairs(
        *(tile[name].to_numpy() for name in ("cell", "host", "guest"))
    ):
        left = node_ids[build_rows]
        right = node_ids[probe_rows]
        for codes in (embeddings, bits):
            in_range = np.bitwise_count(codes[left] ^ codes[right]) <= grid.max_distance
            left, right = left[in_range], right[in_range]
        _union_components(roots, left, right)
    has_parent = values[roots] != values
    return pa.table({"one": values[has_parent], "other": values[roots[has_parent]]})


def _iter_candidate_pairs(
    cells: np.ndarray, is_build: np.ndarray, is_probe: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of build and probe rows that share a cell, in bounded batches."""
    order = np.argsort(cells)
    build_rows = order[is_build[order]]
    probe_rows = order[is_probe[order]]
    match_starts = np.searchsorted(cells[build_rows], cells[probe_rows], "left")
    match_counts = (
        np.searchsorted(cells[build_rows], cells[probe_rows], "right") - match_starts
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(match_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(probe_rows)), split_points):
        counts = match_counts[batch]
        offsets = np.repeat(match_starts[batch] - (np.cumsum(counts) - counts), counts)
        yield build_rows[offsets + np.arange(len(offsets))], np.repeat(
            probe_rows[batch], counts
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each node pair's components in place, using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
