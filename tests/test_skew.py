"""Tests for the skew-handling operators that spread a large group across multiple tasks."""

import random
from itertools import accumulate, groupby
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    make_df,
    get_physical_plan,
    collect_sorted,
)
from velotally.analysis.careers import top_ten_rivalries
from velotally.operators import joins, ordered, times
from velotally.operators.components import connected_components
from velotally.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize_and_clean_up,
    materialize,
    scratch_scope,
)


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(3)
    groups = ["hot", "hot", "hot", "warm", None]
    values = [None, -1, 5, 5, 5, 5, 9]
    return [
        ("lone", 1, -1),
        *((rng.choice(groups), rng.choice(values), bib) for bib in range(300)),
    ]


def group_scores(scores):
    sorted_rows = sorted(
        scores, key=lambda row: [(value is not None, value) for value in row]
    )
    return [list(rows) for _, rows in groupby(sorted_rows, lambda row: row[0])]


@pytest.fixture(
    params=[None, "1", "7", "40", "1000"],
    ids=lambda slice_rows: f"slices of {slice_rows}",
)
def table(request, spark, scores):
    slice_conf = {ordered.SLICE_ROWS: request.param} if request.param else {}
    with configured(spark, slice_conf):
        yield make_df(
            spark, "team string, score int, bib int", "team score bib", *scores
        )


def test_running_measures_are_independent_of_slice_size(table, scores):
    bib = F.col("bib")
    measures = {
        "pos": ordered.row_number(),
        "total": ordered.total(bib),
        "first": ordered.first(bib),
        "previous": ordered.previous(bib),
        "following": ordered.following(bib),
    }
    expected_rows = []
    for rows in group_scores(scores):
        bibs = [None, *(row[2] for row in rows), None]
        for pos, (row, total) in enumerate(zip(rows, accumulate(bibs[1:-1])), start=1):
            expected_rows.append(
                (*row, pos, total, bibs[1], bibs[pos - 1], bibs[pos + 1])
            )
    assert (
        collect_sorted(
            ordered.add_running_measures(table, ["team"], ["score", "bib"], measures)
        )
        == expected_rows
    )


def test_group_aggregates_are_independent_of_slice_size(table, scores):
    measures = {"sum": ordered.overall(F.sum, F.col("bib"))}
    expected_rows = [
        (*row, sum(member[2] for member in rows))
        for rows in group_scores(scores)
        for row in rows
    ]
    assert (
        collect_sorted(
            ordered.add_running_measures(table, ["team"], ["score", "bib"], measures)
        )
        == expected_rows
    )


def test_row_numbers_are_independent_of_sketch_boundaries(table, scores):
    expected_rows = [
        (*row, pos)
        for rows in group_scores(scores)
        for pos, row in enumerate(rows, start=1)
    ]
    assert (
        collect_sorted(ordered.add_row_numbers(table, ["team"], ["score", "bib"]))
        == expected_rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_exact_with_full_sketch_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_SLICES", 7)
    df = spark.range(600).select(
        (F.col("id") % 2).alias("team"), (F.col("id") % 50).alias("t")
    )
    ranked_df = ordered.add_row_numbers(df, ["team"], [-F.col("t")])
    assert collect_sorted(ranked_df.where("team = 0"), "pos t") == [
        (i + 1, 48 - i // 12 * 2) for i in range(300)
    ]


def test_tied_rows_get_same_rank(table, scores):
    expected_rows = [
        (*row, 1 + [other[1] for other in rows].index(row[1]))
        for rows in group_scores(scores)
        for row in rows
    ]
    assert (
        collect_sorted(ordered.add_ranks(table, ["team"], ["score"], "bib"))
        == expected_rows
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 2, 5000])
def test_top_n_per_group(spark, scores, count):
    df = make_df(spark, "team string, score int, bib int", "team score bib", *scores)
    expected_rows = [
        (*row, pos)
        for rows in group_scores(scores)
        for pos, row in enumerate(rows[:count], start=1)
    ]
    assert (
        collect_sorted(ordered.top_n_per_group(df, ["team"], ["score", "bib"], count))
        == expected_rows
    )


@pytest.fixture
def mass_event(spark):
    """Yield a skewed DataFrame where half of the rows are in race 0 and share the same time."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf):
        race_id = F.when(F.col("id") < 50_000, 0).otherwise(F.col("id"))
        yield spark.range(100_000, numPartitions=16).select(
            "id", race_id.alias("race_id"), race_id.alias("time_us")
        )


def test_skewed_group_is_ranked_across_multiple_partitions(spark, mass_event):
    with configured(spark, {ordered.SLICE_ROWS: "1000"}):
        ranked_df = ordered.add_row_numbers(mass_event, ["race_id"], ["time_us", "id"])
    partition_stats_df = ranked_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("pos")
    )
    assert max(row.rows for row in partition_stats_df.collect()) < 25_000
    assert ranked_df.where("race_id = 0 AND pos <> id + 1").isEmpty()


def test_ranking_is_lazy_and_evaluates_input_once(spark, mass_event):
    def fail_if_evaluated(_):
        raise AssertionError("the input was computed")

    ordered.add_row_numbers(
        mass_event.mapInArrow(fail_if_evaluated, mass_event.schema), ["race_id"], ["id"]
    )
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    totals_df = (
        mass_event.mapInArrow(count_rows, mass_event.schema)
        .groupBy("race_id", "id")
        .agg(F.sum("time_us").alias("time_us"), F.count("*").alias("results"))
    )
    with configured(spark, {ordered.SLICE_ROWS: "1000"}):
        ranked_df = ordered.add_row_numbers(totals_df, ["race_id"], ["time_us", "id"])
    assert ranked_df.toArrow().num_rows == row_counter.value == 100_000


def test_attach_stage_best_splits_only_skewed_group_without_broadcast_or_aqe(
    spark, mass_event
):
    results_df = mass_event.selectExpr(
        "race_id DIV 100 race_id",
        "'A' stage",
        "'Open' category",
        "id bib",
        "id time_us",
        "1 laps",
    )
    with configured(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        with_best_df = times.attach_stage_best(results_df).withColumn(
            "task", F.spark_partition_id()
        )
        assert "Broadcast" not in get_physical_plan(with_best_df)
        pdf = with_best_df.toArrow().to_pandas()
    assert len(pdf) == 100_000 and pdf["task"].value_counts().max() < 16_000
    assert (pdf["best_time_us"] == 100 * pdf["race_id"]).all()
    tasks_per_race = pdf.groupby("race_id")["task"].nunique()
    assert tasks_per_race[0] == 8 and set(tasks_per_race.drop(0)) == {1}


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, mass_event):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        race_sizes_df = mass_event.groupBy("race_id").count()
        plain_join_df = mass_event.join(race_sizes_df, "race_id")
        attached_df = joins.attach(mass_event, race_sizes_df, ["race_id"])
        assert plain_join_df.toArrow().sort_by("id") == attached_df.toArrow().sort_by(
            "id"
        )
        regrouped_df = attached_df.groupBy("race_id").agg(
            F.sum(F.col("id") * F.col("count"))
        )
        regrouped_df.toArrow()
    assert "skew=true" in get_physical_plan(regrouped_df)
    assert "skew=true" in get_physical_plan(attached_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


@pytest.mark.parametrize("races", [0, 3, 1001])
def test_race_filter_is_exact_and_pushed_down_for_any_race_count(spark, races):
    race_filter = joins.build_race_filter(
        spark.range(-3, 3 * races - 3, 3).toDF("race_id")
    )
    filtered_df = race_filter(materialize(spark.range(-5, 4000).toDF("race_id")))
    assert filtered_df.count() == races
    assert not races or "GreaterThanOrEqual(race_id" in get_physical_plan(filtered_df)


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    with configured(spark, NO_BROADCAST_CONF):
        for width in (10, 1000):
            lookup_df = joins.materialize_lookup(
                spark.range(2).withColumn("note", F.lit("x" * width))
            )
            assert (
                "Broadcast" in get_physical_plan(spark.range(9).join(lookup_df, "id"))
            ) == (width == 10)


def test_salted_join_spreads_hot_key_across_partitions(spark, mass_event):
    with configured(spark, NO_BROADCAST_CONF):
        race_sizes_df = mass_event.groupBy("race_id").agg(F.count("*").alias("size"))
        joined_df = joins.salted_join(mass_event, race_sizes_df, ["race_id"], ["id"])
        partition_sizes = [
            row_count
            for _, row_count in joined_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 25_000


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    before_df = materialize(spark.range(3))
    with scratch_scope():
        inside_df = materialize(spark.range(3))
    after_df = materialize_and_clean_up(spark, lambda: materialize(spark.range(3)))
    files_exist = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (before_df, inside_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_rivalries_avoid_self_join_on_large_tie(spark):
    # Pairing the 200,000 tied winners of race 1 would produce 20 billion rows.
    entries_df = spark.sql(
        """SELECT 1L AS race_id, id AS bib, 1 AS place FROM range(200000)
           UNION ALL SELECT 2 + id DIV 2, id, CAST(1 + id % 2 AS INT) FROM range(200000)"""
    ).withColumns(
        {"stage": F.lit("A"), "category": F.lit("Elite"), "entry_id": F.col("bib")}
    )
    roster_df = entries_df.withColumn("uci_id", F.format_string("%06d", "bib"))
    rivalry_counts_df = (
        top_ten_rivalries(entries_df, roster_df)
        .groupBy("meetings", "races", "a_ahead", "b_ahead")
        .count()
    )
    assert collect_sorted(rivalry_counts_df) == [(2, 2, 1, 0, 100_000)]


def test_riders_tied_in_two_races_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("velotally.analysis.careers.PAIRING_BLOCK", 7)
    entries_df = spark.sql(
        """SELECT id DIV 30 AS race_id, id % 30 AS bib, id AS entry_id, 1 AS place, 'A' AS stage,
                  'Elite' AS category, string(id % 30) AS uci_id FROM range(60)"""
    )
    assert (
        collect_sorted(top_ten_rivalries(entries_df, entries_df), "meetings races")
        == [(2, 2)] * 435
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    roots_df = connected_components(make_df(spark, "a int, b int", "a b", *edges))
    expected_rows = [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 700), 999]),
    ]
    assert collect_sorted(roots_df) == expected_rows
