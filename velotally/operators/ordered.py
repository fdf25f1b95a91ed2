"""Skew-resistant rankings and running aggregates over groups of any size.

A window function processes each group in a single task. That works for a club race but not for a
mass event, where one classification may hold a third of all rows. This module range-partitions
groups that are too large for one task into consecutive slices along their sort order:

1. large groups are detected and split, while all other groups are left intact;
2. the window function is evaluated on each slice independently, in parallel;
3. one summary row per slice propagates counts, sums and boundary values to the other slices.

:func:`add_row_numbers` estimates slice boundaries from a quantile sketch within the same lazy plan.
:func:`add_running_measures` materializes and counts its input, which pays off when several passes
or downstream steps read the result. Boundaries only affect load balancing. Results are always exact.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from velotally.parallel import repartition_by_row_count
from velotally.sources.scratch import materialize, materialize_with_metrics

# Session config key for the number of rows per slice, and its default.
SLICE_ROWS = "spark.velotally.sliceRows"
_DEFAULT_SLICE_ROWS = "250000"
MAX_SLICES = 20_000
# Sampled sort keys per slice. At this sample size, slice sizes vary by about 25%.
_KEYS_PER_SLICE = 16
# Capped because each row of a large group carries all its boundaries for the binary search.
# Positions are ints, so even with this cap a slice has at most about four million rows.
_CUTS_PER_GROUP = 511

Order = Sequence[str | Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and merged across a group.

    Attributes:
        local: Computes the value within one slice, given the ordered window.
        summary: Aggregates one slice into a partial result, given the sort key.
        gather: Aggregates the summaries of the preceding slices, of the following slices if
            ``ahead``, or of all the group's slices if ``whole``.
        merge: Combines the local value with the gathered value, which may be null.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    gather: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    ahead: bool = False
    whole: bool = False


def _add_carry(local: Column, earlier: Column) -> Column:
    return local + F.coalesce(earlier, F.lit(0))


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        local=lambda window: F.row_number().over(window),
        summary=lambda key: F.count("*"),
        gather=F.sum,
        merge=lambda local, earlier: _add_carry(local, earlier).cast("int"),
    )


def total(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        local=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda key: F.sum(value),
        gather=F.sum,
        merge=_add_carry,
    )


def running_max(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative maximum, including the current row."""
    return WindowMeasure(
        local=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda key: F.max(value),
        gather=F.max,
        merge=F.greatest,
    )


def overall(agg_func: Callable[[Column], Column], value: Column) -> WindowMeasure:
    """Return a measure for the ``F.sum``, ``F.min`` or ``F.max`` of a value over the whole group."""
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        local=lambda window: agg_func(value).over(window.rowsBetween(*full_frame)),
        summary=lambda key: agg_func(value),
        gather=agg_func,
        merge=lambda local, gathered: gathered,
        whole=True,
    )


def first(value: Column) -> WindowMeasure:
    """Return a measure for ``value`` in the group's first row. ``value`` must be non-null."""
    return WindowMeasure(
        local=lambda window: F.first(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda key: F.min_by(value, key),
        gather=F.first,
        merge=lambda local, earlier: F.coalesce(earlier, local),
    )


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the ``lag`` of a non-null value. It is null in the first row."""
    return WindowMeasure(
        local=lambda window: F.lag(value).over(window),
        summary=lambda key: F.max_by(value, key),
        gather=F.last,
        merge=F.coalesce,
    )


def following(value: Column) -> WindowMeasure:
    """Return a measure for the ``lead`` of a non-null value. It is null in the last row."""
    return WindowMeasure(
        local=lambda window: F.lead(value).over(window),
        summary=lambda key: F.min_by(value, key),
        gather=F.last,
        merge=F.coalesce,
        ahead=True,
    )


def add_running_measures(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    *passes: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, computed per group. A pass may use columns from earlier passes.

    ``order`` is ascending with nulls first, so negate a score to rank it in descending order. The
    sort key must be unique within each group. The input is materialized eagerly.
    """
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    keyed_df = materialized.withColumn("_group", F.struct(*group_keys))
    # Scale the slice size with the input so that neither the number of slices nor the number of
    # large groups exceeds MAX_SLICES. This bounds the collect and both broadcasts.
    slice_rows = max(
        _get_slice_rows(df.sparkSession), metrics["rows"] // MAX_SLICES + 1
    )
    large_groups = (
        materialized.groupBy(*group_keys).count().filter(F.col("count") > slice_rows)
    )
    large_row_count = sum(
        row_count for (row_count,) in large_groups.select("count").collect()
    )
    if not large_row_count:
        return _compute_in_single_window(
            materialized, metrics["rows"], group_keys, order, passes
        )

    large_keys = F.broadcast(large_groups.select(F.struct(*group_keys).alias("_group")))
    small_df = keyed_df.join(large_keys, "_group", "left_anti").drop("_group")
    small_result = _compute_in_single_window(
        small_df, metrics["rows"] - large_row_count, group_keys, order, passes
    )
    large_df = materialize(
        keyed_df.join(large_keys, "_group", "left_semi")
        .drop("_group")
        .repartitionByRange(large_row_count // slice_rows + 1, *group_keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    for measures in passes:
        large_df = _compute_by_slices(large_df, group_keys, order, measures)
    return small_result.unionByName(large_df.drop("_slice"))


def add_row_numbers(
    df: DataFrame, group_keys: Sequence[str], order: Order, name: str = "pos"
) -> DataFrame:
    """Add a unique, 1-based row number within each group.

    Evaluation is lazy and nothing is materialized. The input is read three times from its last
    shuffle onward, so its group and sort keys must be deterministic.
    """
    keyed_df = df.withColumns(
        {"_group": F.struct(*group_keys), "_key": _sort_key_struct(order)}
    )
    slice_index = _add_boundary_counts(
        keyed_df.filter(_hash_sample_predicate(df, 1)),
        _estimate_slice_boundaries(keyed_df, df),
    )
    sliced_df = _assign_slices(
        keyed_df.join(F.broadcast(slice_index), "_group", "left")
    )
    offset = F.coalesce(F.get("_through", F.col("_slice") - 1), F.lit(0)).alias(
        "_ahead"
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_keys, "_slice").orderBy(*order)
    )
    with_offsets = sliced_df.select(*df.columns, "_slice", offset)
    position = (F.col("_ahead") + local_row_number).cast("int")
    return with_offsets.withColumn(name, position).drop("_slice", "_ahead")


def add_materialized_row_numbers(
    df: DataFrame, group_keys: Sequence[str], order: Order, name: str = "pos"
) -> DataFrame:
    """Like :func:`add_row_numbers`, but materialize the input for a result with several consumers."""
    return add_running_measures(df, group_keys, order, {name: row_number()})


def add_ranks(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    tiebreaker: str,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add ``measures`` and ``pos``, the rank within the group. Ties share a rank, as in SQL ``RANK``.

    Tied rows are ordered by ``tiebreaker``, so a group can be sliced even if all its rows are tied.
    """
    score = _sort_key_struct(order)
    first_pass = {"_row": row_number(), "_ahead": previous(score), **measures}
    tie_start_row = F.when(~score.eqNullSafe(F.col("_ahead")), F.col("_row"))
    ranked = add_running_measures(
        df,
        group_keys,
        [*order, tiebreaker],
        first_pass,
        {"pos": running_max(tie_start_row)},
    )
    return ranked.drop("_row", "_ahead")


def top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    count: int,
    name: str = "pos",
) -> DataFrame:
    """Return the first ``count`` rows of each group with their row numbers.

    For a small count, Spark's window group limit caps the rows that each task shuffles per group,
    so large groups need no slicing.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= limit_threshold:
        df = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        )
    else:
        df = add_row_numbers(df, group_keys, order, name)
    return df.filter(F.col(name) <= count)


def sort_output(df: DataFrame, order: Order) -> DataFrame:
    """Sort a final report. Spark range-partitions on the full sort key, so large groups are split too."""
    return df.orderBy(*order)


def _get_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS, _DEFAULT_SLICE_ROWS))


def _hash_sample_predicate(df: DataFrame, step: int) -> Column:
    """Build a predicate that samples rows by hash, so that task retries select the same rows.

    It also makes all consumers of the input read the same columns, which lets Spark reuse shuffles.
    """
    hash_columns = (
        name for name, dtype in df.dtypes if not re.search("map<|float|double", dtype)
    )
    return F.pmod(F.xxhash64(*hash_columns), F.lit(step)) == 0


def _estimate_slice_boundaries(keyed_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Estimate the sorted slice boundaries (``_cuts``) per large ``_group``, at most MAX_SLICES in all.

    The sketch is a bottom-k sample of full sort keys. Unlike a sketch that depends on merge order,
    it yields the same boundaries after an executor is lost, and it can split a group in which all
    riders have the same time.
    """
    slice_rows = _get_slice_rows(rows.sparkSession)
    samples_per_slice = min(_KEYS_PER_SLICE, slice_rows)
    sketch = (
        keyed_df.filter(_hash_sample_predicate(rows, slice_rows // samples_per_slice))
        .select("_group", "_key")
        .orderBy(F.hash("_group", "_key"), "_group", "_key")
        .limit(samples_per_slice * MAX_SLICES)
    )
    group_window = Window.partitionBy("_group")
    stride = F.greatest(
        F.ceil(F.count("*").over(group_window) / _CUTS_PER_GROUP),
        F.lit(samples_per_slice),
    )
    is_boundary = F.row_number().over(group_window.orderBy("_key")) % stride == 0
    quantiles = sketch.withColumn("_is_cut", is_boundary).filter("_is_cut")
    return quantiles.groupBy("_group").agg(
        F.sort_array(F.collect_list("_key")).alias("_cuts")
    )


def _add_boundary_counts(keyed_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each group's boundaries with the exact cumulative row count (``_through``) at each."""
    sliced_df = _assign_slices(
        keyed_df.select("_group", "_key").join(F.broadcast(boundaries), "_group")
    )
    slice_sizes = sliced_df.groupBy(
        "_group", "_slice", F.get("_cuts", "_slice").alias("_cut")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    return (
        slice_sizes.withColumn("_through", cumulative_count)
        .groupBy("_group")
        .agg(
            F.sort_array(F.collect_list("_cut")).alias("_cuts"),
            F.sort_array(F.collect_list("_through")).alias("_through"),
        )
    )


def _assign_slices(df: DataFrame) -> DataFrame:
    """Add ``_slice``, the number of boundaries below the row's sort key, using a binary search."""

    def search_step(index: Column, stride: Column) -> Column:
        is_past_boundary = F.get("_cuts", index + stride - 1) < F.col("_key")
        return F.when(is_past_boundary, index + stride).otherwise(index)

    strides = F.lit([1 << bit for bit in reversed(range(_CUTS_PER_GROUP.bit_length()))])
    slice_id = F.when(F.isnull("_cuts"), 0).otherwise(
        F.aggregate(strides, F.lit(0), search_step)
    )
    return df.withColumn("_slice", slice_id)


def _sort_key_struct(order: Order) -> Column:
    columns = (F.col(key) if isinstance(key, str) else key for key in order)
    return F.struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(columns))
    )


def _compute_in_single_window(
    df: DataFrame,
    rows: int,
    group_keys: Sequence[str],
    order: Order,
    passes: Sequence[Mapping[str, WindowMeasure]],
) -> DataFrame:
    df = repartition_by_row_count(df, rows, group_keys)
    window = Window.partitionBy(*group_keys).orderBy(*order)
    for measures in passes:
        df = df.withColumns(
            {name: measure.local(window) for name, measure in measures.items()}
        )
    return df


def _compute_by_slices(
    sliced_df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_keys = [*group_keys, "_slice"]
    slice_id = F.col("_slice")
    sort_key = _sort_key_struct(order)
    summaries = sliced_df.groupBy(*slice_keys).agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )

    def gather_summaries(name: str, measure: WindowMeasure) -> Column:
        group_window = Window.partitionBy(*group_keys).orderBy(
            -slice_id if measure.ahead else slice_id
        )
        frame_end = Window.unboundedFollowing if measure.whole else -1
        frame = group_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return measure.gather(F.col(name)).over(frame).alias(name)

    carry = F.struct(
        *(gather_summaries(name, measure) for name, measure in measures.items())
    )
    carry_df = summaries.select(
        F.struct(*slice_keys).alias("_piece"), carry.alias("_carry")
    )
    window = Window.partitionBy(*slice_keys).orderBy(*order)
    measure_columns = {
        name: measure.merge(measure.local(window), F.col("_carry")[name])
        for name, measure in measures.items()
    }
    return (
        sliced_df.join(
            F.broadcast(carry_df), F.struct(*slice_keys) == F.col("_piece"), "left"
        )
        .withColumns(measure_columns)
        .drop("_piece", "_carry")
    )
