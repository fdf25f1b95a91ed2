"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

All documents in a source have the same expected copy count, which is usually fractional. Each
pivotal step shifts size-weighted probability between two documents until one is rounded to 0 or 1,
preserving their total expected word count and each document's expectation. The document that is
still fractional carries over to the next step, first within a small group and then up a tree of
groups, so no task has to load an entire source.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.llm.expressions import WHITESPACE_TOKEN_PATTERN, find_all
from velotally.llm.row_keys import ROW_KEY, add_row_keys
from velotally.operators.joins import materialize_lookup
from velotally.operators.ordered import add_materialized_row_numbers
from velotally.sources.scratch import materialize, materialize_with_metrics

MAX_COPIES = 3
FAN_IN = 128
_ROUNDING_TOLERANCE = 1e-9


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sorted sources (nulls last)."""
    sources = docs.select("source").distinct().withColumn("corpus", F.lit(0))
    ranked = add_materialized_row_numbers(
        sources, ["corpus"], [F.col("source").isNull(), "source"]
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), (F.col("pos") - 1) % len(cycle)
    )
    return ranked.select("source", weight.alias("weight"))


def build_mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``budget_fraction`` times the total word count is split across sources in proportion
    to ``weights``, given as ``(source, weight)``. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources.
    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    The copy count is the source's sampling rate, randomly rounded up or down without bias. Only the
    final residual of each source is rounded to the nearest integer, so the sampled word count is
    within half a document of the target. The same ``seed`` gives the same plan on any cluster.

    A null source is treated like any other. Sources with no positive weight or no words get no
    copies, and multiple weights for one source are summed. Empty texts have size 0 and are sampled
    at their source's rate. Duplicate rows are treated as separate documents.
    """
    return _compute_copy_counts(
        add_row_keys(docs), weights, budget_fraction, max_copies, seed, fan_in
    ).drop(*ROW_KEY)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to ``build_mixing_plan``. Copies keep their ``doc_id``."""
    keyed_rows = add_row_keys(docs)
    sampled = _compute_copy_counts(
        keyed_rows, weights, budget_fraction, max_copies, seed, FAN_IN
    ).filter(F.col("copies") > 0)
    return (
        keyed_rows.join(sampled.select(*ROW_KEY, "copies"), ROW_KEY)
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )


def _compute_copy_counts(
    keyed_rows: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct("source").alias("origin")
    word_count = F.size(find_all(F.col("text"), WHITESPACE_TOKEN_PATTERN)).cast("long")
    doc_sizes = materialize(
        keyed_rows.select(*ROW_KEY, "doc.doc_id", "doc.source", "doc.text").select(
            *ROW_KEY, "doc_id", source_key, word_count.alias("size")
        )
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("width"),
        )
        .join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    base_copies = F.floor(rate + _ROUNDING_TOLERANCE)
    doc_rates = doc_sizes.join(
        materialize_lookup(
            _compute_source_targets(sources, budget_fraction, max_copies)
        ),
        "origin",
    ).withColumns(
        {
            "whole": base_copies,
            "chance": rate - base_copies,
            "draw": F.xxhash64(F.lit(seed), *ROW_KEY),
        }
    )
    selected_keys = _tree_pivotal_sample(
        doc_rates.filter(F.col("chance") > _ROUNDING_TOLERANCE), fan_in
    )
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return doc_rates.join(
        selected_keys.withColumn("extra", F.lit(1)), ROW_KEY, "left"
    ).select(
        *ROW_KEY,
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies")
    )


def _compute_source_targets(
    sources: DataFrame, budget_fraction: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing capped sources' excess (water-filling)."""
    sources, totals = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = budget_fraction * (totals["words"] or 0)
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = budget / (totals["weight"] or 1.0)
    prev_n_capped = 0
    while True:
        is_capped = weight * words_per_weight > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _tree_pivotal_sample(fractional_rows: DataFrame, fan_in: int) -> DataFrame:
    """Return the keys of rows whose inclusion probability (``chance``) is rounded to 1.

    ``width`` is the number of groups a source has at the current tree level.
    """
    pending = fractional_rows.select(
        *ROW_KEY,
        "origin",
        "size",
        "draw",
        "width",
        F.pmod("draw", "width").alias("node"),
        "chance"
    )
    selected_by_level = []
    for level in count():
        sampled, metrics = materialize_with_metrics(
            pending.groupBy("origin", "node").applyInArrow(
                _make_level_sampler(level), pending.schema
            ),
            fractions=F.count_if(F.col("chance") < 1),
        )
        selected_by_level.append(sampled.filter(F.col("chance") == 1).select(*ROW_KEY))
        if not metrics["fractions"]:
            return reduce(DataFrame.union, selected_by_level)
        pending = sampled.filter(F.col("chance") < 1).withColumns(
            {
                "node": F.floor(F.col("node") / fan_in),
                "width": F.ceil(F.col("width") / fan_in),
            }
        )


def _make_level_sampler(level: int):
    def sample_group(group: pa.Table) -> pa.Table:
        """Return a group's selected rows and at most one fractional residual.

        Long documents are processed first so that the residual tends to be a short one.
        """
        group = group.sort_by([("size", "descending"), ("draw", "ascending")])
        rng = np.random.default_rng([level, group["draw"][0].as_py() % (1 << 64)])
        probabilities = pivotal_sample(
            group["chance"].to_pylist(), group["size"].to_pylist(), rng
        )
        if group["width"][0].as_py() == 1:
            probabilities = np.round(probabilities)
        return (
            group.drop_columns("chance")
            .append_column("chance", [probabilities])
            .filter(probabilities > 0)
        )

    return sample_group


def pivotal_sample(
    probabilities: Sequence[float], sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Randomly round the probabilities to 0 or 1, leaving at most one fractional.

    Preserves their size-weighted sum and the expectation of each.
    """
    result, pivot = list(probabilities), None
    for current, draw in enumerate(rng.random(len(result)).tolist()):
        if not sizes[current]:
            result[current] = float(draw < result[current])
        elif pivot is None:
            pivot = current
        else:
            pivot_mass = result[pivot] * sizes[pivot]
            total_mass = pivot_mass + result[current] * sizes[current]
            lower = max(total_mass - sizes[current], 0.0)
            upper = min(total_mass, sizes[pivot])
            new_pivot_mass = (
                upper if draw * (upper - lower) < pivot_mass - lower else lower
            )
            result[pivot] = _snap_probability(new_pivot_mass / sizes[pivot])
            result[current] = _snap_probability(
                (total_mass - new_pivot_mass) / sizes[current]
            )
            pivot = next(
                (index for index in (pivot, current) if 0 < result[index] < 1), None
            )
    return np.array(result)


def _snap_probability(probability: float) -> float:
    return (
        0.0
        if probability < _ROUNDING_TOLERANCE
        else 1.0 if probability > 1 - _ROUNDING_TOLERANCE else probability
    )
