"""Distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Assigns integer-encoded *units*, such as words, to classes so as to maximize the corpus likelihood
under a class bigram model. The bigram counts stay in a distributed table with one row per block of
units. In each step, tasks process a subset of the blocks and move each unit to the class with the
highest likelihood gain. The classes of a fixed number of units, the first and most frequent (the
*head*), are sent to every task. The rest (the *tail*) are kept in a table and joined to the blocks
that reference them.

Unit 0 marks the boundary between texts and is the only member of class 0.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import Batches
from velotally.sources.scratch import materialize

# A pair is packed into 64 bits: the unit, a direction flag (preceded/followed by) and the neighbour.
_UNIT_SHIFT = 32
_PRECEDED_BY_FLAG = 1 << (_UNIT_SHIFT - 1)
_NEIGHBOUR_MASK = _PRECEDED_BY_FLAG - 1
_MIN_BLOCKS, _TOKENS_PER_BLOCK = 128, 250_000
# Number of input partitions whose counts are merged by one task per block.
_FAN_IN = 256
_RUNS_PER_BATCH = 8
_STEPS_PER_SWEEP = 2
_COUNTS_SCHEMA = "block int, pairs binary, counts binary"


@dataclass(frozen=True)
class _ClassAssignment:
    """The class assignment of all units.

    Attributes:
        head: Classes of the first units, indexed by unit id.
        tail: ``unit`` and ``class`` of the remaining units.
        blocks: Bigram counts, with the ``tail`` rows that each block references, sorted by unit.
    """

    head: np.ndarray
    tail: DataFrame
    blocks: DataFrame


def count_bigrams(
    texts: DataFrame,
    encode_units: Callable[[Batches], Iterable[np.ndarray]],
    n_tokens: int,
) -> DataFrame:
    """Count all pairs of adjacent units, as input for ``exchange_classes``.

    ``encode_units`` converts batches of ``texts`` to sequences of unit ids, with each text ending
    in the boundary unit. Pairs are pre-aggregated and shuffled as packed arrays. The number of
    blocks scales with ``n_tokens``, the total sequence length, to keep each block's row small.
    """
    n_blocks = max(_MIN_BLOCKS, n_tokens // _TOKENS_PER_BLOCK)

    def count_pairs(batches: Batches) -> Batches:
        sequences = (units.astype(np.uint64) for units in encode_units(batches))
        while chunk := list(islice(sequences, _RUNS_PER_BATCH)):
            units = np.concatenate(chunk)
            pairs = np.roll(units, 1) << _UNIT_SHIFT | units
            yield _partition_by_block(*np.unique(pairs, return_counts=True), n_blocks)

    def add_reversed_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs, counts = _sum_pair_counts(batches)
        yield _partition_by_block(pairs, counts, n_blocks)
        reversed_pairs = pairs << _UNIT_SHIFT | _PRECEDED_BY_FLAG | pairs >> _UNIT_SHIFT
        order = np.argsort(reversed_pairs)
        yield _partition_by_block(reversed_pairs[order], counts[order], n_blocks)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _partition_by_block(*_sum_pair_counts(batches), n_blocks)

    return materialize(
        texts.mapInArrow(count_pairs, _COUNTS_SCHEMA)
        .withColumn("origin", F.floor(F.spark_partition_id() / _FAN_IN))
        .groupBy("block", "origin")
        .applyInArrow(add_reversed_pairs, _COUNTS_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )


def exchange_classes(
    bigrams: DataFrame, n_units: int, n_classes: int, sweeps: int, max_head_units: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the units and return each ``unit`` with its ``class``, plus the class bigram counts.

    Tasks do not see each other's moves, so a step can lower the likelihood; the best state is
    returned. The driver holds the classes of up to ``max_head_units`` units. This limit does not
    affect the result.
    """
    spark = bigrams.sparkSession
    n_head = min(n_units, max_head_units)
    block_units = (
        materialize(_tail_units_by_block(bigrams, n_head)) if n_units > n_head else None
    )

    def build_assignment(head: np.ndarray, tail: DataFrame) -> _ClassAssignment:
        if block_units is None:
            empty_tail = F.array().cast("array<struct<unit: long, class: long>>")
            return _ClassAssignment(
                head, tail.limit(0), bigrams.withColumn("tail", empty_tail)
            )
        tail = materialize(tail)
        sorted_tail = F.sort_array(F.collect_list(F.struct("unit", "class"))).alias(
            "tail"
        )
        tail_by_block = block_units.join(tail, "unit").groupBy("block").agg(sorted_tail)
        return _ClassAssignment(
            head, tail, bigrams.join(tail_by_block, "block", "left")
        )

    state = build_assignment(
        np.concatenate([[0], 1 + np.arange(n_head - 1) % (n_classes - 1)]),
        spark.range(n_head, n_units).select(
            F.col("id").alias("unit"),
            (1 + (F.col("id") - 1) % (n_classes - 1)).alias("class"),
        ),
    )
    class_counts = _count_class_bigrams(state, n_classes)
    best_state, best_counts = state, class_counts
    for step in range(sweeps * _STEPS_PER_SWEEP):
        state = build_assignment(*_run_exchange_step(state, class_counts, step))
        class_counts = _count_class_bigrams(state, n_classes)
        if log_likelihood(class_counts) > log_likelihood(best_counts):
            best_state, best_counts = state, class_counts
    head = spark.createDataFrame(
        pa.table({"unit": np.arange(n_head), "class": best_state.head})
    )
    return head.union(best_state.tail), best_counts


def log_likelihood(class_counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return float(
        _n_log_n(class_counts).sum() - 2 * _n_log_n(class_counts.sum(axis=1)).sum()
    )


def move_unit(
    class_counts: np.ndarray,
    current_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_count: float,
) -> int:
    """Move a unit to the class with the highest likelihood gain and return that class.

    Updates ``class_counts`` in place. ``successors`` and ``predecessors`` count the unit's other
    neighbours by class, and ``self_count`` is how often it follows itself. Ties go to the lowest
    class id.
    """

    def update_counts(class_id: int, sign: int) -> None:
        class_counts[class_id, :] += sign * successors
        class_counts[:, class_id] += sign * predecessors
        class_counts[class_id, class_id] += sign * self_count

    def n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _n_log_n(counts + increment) - _n_log_n(counts)

    update_counts(current_class, -1)
    diagonal = class_counts.diagonal()
    gains = (
        n_log_n_delta(class_counts[:, successors > 0], successors[successors > 0]).sum(
            axis=1
        )
        + n_log_n_delta(
            class_counts[predecessors > 0].T, predecessors[predecessors > 0]
        ).sum(axis=1)
        + n_log_n_delta(diagonal + successors, predecessors + self_count)
        - n_log_n_delta(diagonal, predecessors)
        - 2
        * n_log_n_delta(
            class_counts.sum(axis=1) + predecessors, successors.sum() + self_count
        )
    )
    best_class = 1 + int(gains[1:].argmax())
    update_counts(best_class, 1)
    return best_class


def _tail_units_by_block(bigrams: DataFrame, n_head: int) -> DataFrame:
    """Return one ``(block, unit)`` row for each tail unit that occurs in a block's pairs."""

    def list_units(batches: Batches) -> Batches:
        for batch in batches:
            for block, (pairs, _) in zip(batch["block"].to_numpy(), _rows([batch])):
                units = np.union1d(
                    pairs >> _UNIT_SHIFT, pairs & _NEIGHBOUR_MASK
                ).astype(np.int64)
                units = units[units >= n_head]
                yield pa.record_batch(
                    {"block": np.full(len(units), block), "unit": units}
                )

    return bigrams.mapInArrow(list_units, "block int, unit long")


def _decode_blocks(
    batches: Batches, head: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's pairs, counts, class lookup array, and unit and neighbour indices into it."""
    for batch in batches:
        for row_idx, (pairs, counts) in enumerate(_rows([batch])):
            units, classes = batch["tail"].slice(row_idx, 1).flatten().flatten()
            indices = np.stack([pairs >> _UNIT_SHIFT, pairs & _NEIGHBOUR_MASK]).astype(
                np.int64
            )
            is_tail = indices >= len(head)
            indices[is_tail] = len(head) + np.searchsorted(
                units.to_numpy(), indices[is_tail]
            )
            yield pairs, counts, np.concatenate([head, classes.to_numpy()]), *indices


def _run_exchange_step(
    state: _ClassAssignment, class_counts: np.ndarray, step: int
) -> tuple[np.ndarray, DataFrame]:
    """Reassign the units in this step's active blocks and return the updated head and tail."""
    head = state.head

    def reassign_units(batches: Batches) -> Batches:
        for pairs, counts, classes, unit_indices, neighbour_indices in _decode_blocks(
            batches, head
        ):
            local_counts, direction_offsets = class_counts.copy(), np.where(
                pairs & _PRECEDED_BY_FLAG, len(class_counts), 0
            )
            units, starts = np.unique(pairs >> _UNIT_SHIFT, return_index=True)
            unit_groups = (
                np.split(values, starts[1:])
                for values in (neighbour_indices, direction_offsets, counts)
            )
            for unit_idx, neighbours, offsets, weights in zip(
                unit_indices[starts], *unit_groups
            ):
                if unit_idx:
                    bins = offsets + classes[neighbours]
                    neighbour_counts = np.bincount(
                        bins, weights * (neighbours != unit_idx), 2 * len(local_counts)
                    )
                    successors, predecessors = neighbour_counts.reshape(2, -1)
                    self_count = weights[neighbours == unit_idx].sum() / 2
                    classes[unit_idx] = move_unit(
                        local_counts,
                        classes[unit_idx],
                        successors,
                        predecessors,
                        self_count,
                    )
            yield pa.record_batch(
                {"unit": units.astype(np.int64), "to": classes[unit_indices[starts]]}
            )

    active_blocks = state.blocks.filter(
        F.col("block") % _STEPS_PER_SWEEP == step % _STEPS_PER_SWEEP
    )
    moves = materialize(active_blocks.mapInArrow(reassign_units, "unit long, to long"))
    head_moves = moves.filter(F.col("unit") < len(head)).toArrow()
    new_head = head.copy()
    new_head[head_moves["unit"].to_numpy()] = head_moves["to"].to_numpy()
    tail = state.tail.join(moves, "unit", "left")
    return new_head, tail.select("unit", F.coalesce("to", "class").alias("class"))


def _count_class_bigrams(state: _ClassAssignment, n_classes: int) -> np.ndarray:
    head = state.head

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(n_classes**2)
        for pairs, counts, classes, unit_indices, neighbour_indices in _decode_blocks(
            batches, head
        ):
            is_forward = pairs & _PRECEDED_BY_FLAG == 0
            cells = (
                classes[unit_indices[is_forward]] * n_classes
                + classes[neighbour_indices[is_forward]]
            )
            totals += np.bincount(cells, counts[is_forward], len(totals))
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = state.blocks.mapInArrow(count_partition, "cell long, n double")
    cell_totals = partial_counts.groupBy("cell").sum("n").toArrow()
    class_counts = np.zeros(n_classes**2)
    class_counts[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return class_counts.reshape(n_classes, n_classes)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _partition_by_block(
    pairs: np.ndarray, counts: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    block_ids = ((pairs >> _UNIT_SHIFT) % n_blocks).astype(np.min_scalar_type(n_blocks))
    order = np.argsort(block_ids, kind="stable")
    blocks, starts = np.unique(block_ids[order], return_index=True)
    compressed = (
        [_compress_array(chunk) for chunk in np.split(values[order], starts[1:])]
        for values in (pairs, counts)
    )
    return pa.record_batch(
        [blocks.astype(np.int32), *compressed], ["block", "pairs", "counts"]
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for pairs, counts in zip(batch["pairs"], batch["counts"]):
            yield _decompress_array(pairs.as_py(), np.uint64), _decompress_array(
                counts.as_py(), np.int64
            )


def _compress_array(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouped by byte position because most high bytes are zero."""
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8]), "zstd", asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view(dtype)


def _sum_pair_counts(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their total counts, loading one batch at a time."""
    totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        pairs, counts = map(np.concatenate, zip(totals, *_rows([batch])))
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        totals = unique_pairs, np.bincount(inverse, counts).astype(np.int64)
    return totals
