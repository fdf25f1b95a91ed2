"""Tests for the scoring rules, using a race small enough to verify by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import worked_race
from tests.support import (
    NO_BROADCAST_CONF,
    SECOND_US,
    configured,
    make_df,
    get_physical_plan,
    collect_sorted,
    shuffled_columns,
)
from velotally import RaceData, Rules, schemas
from velotally.operators import standings, times, views
from velotally.plans.scoring.steps import ordered_output
from velotally.sources.archive import read_race_data, read_table


@pytest.fixture(scope="module")
def race(spark) -> RaceData:
    return worked_race.make_race_data(spark)


@pytest.fixture(scope="module")
def quotas(spark):
    return make_df(spark, schemas.TEAM_QUOTAS_SCHEMA, "category quota", ("Elite", 2))


def collect_ranking(ranked_df, entrant_col: str) -> list[tuple]:
    return [
        (entrant, time_us / SECOND_US)
        for _, entrant, time_us in collect_sorted(
            ranked_df, f"pos {entrant_col} time_us"
        )
    ]


def test_missed_stages_and_early_abandons_are_not_penalized(race):
    assert (
        collect_ranking(standings.individual_standings(race), "bib")
        == worked_race.EXPECTED_INDIVIDUAL_STANDINGS
    )


def test_lost_laps_add_time_at_best_pace(race):
    expected_ranking = [
        (7, 3640),
        (5, 4977),
        (4, 5420),
        (2, 5430),
        (1, 5434),
        (3, 5600),
        (6, 34250),
    ]
    assert (
        collect_ranking(standings.individual_standings(race, with_laps=True), "bib")
        == expected_ranking
    )


def test_placing_on_shared_lap_earns_both_awards(race):
    assert collect_sorted(
        standings.points_standings(race), "award_type pos bib points"
    ) == [
        ("Sprint", 1, 1, 10),
        ("Sprint", 2, 4, 8),
        ("Sprint", 3, 2, 3),
        ("Zeit", 1, 1, 6),
        ("Zeit", 2, 5, 3),
        ("Zeit", 3, 4, 2),
    ]


def test_match_award_type_credits_each_placing_once(race):
    points_df = standings.points_standings(
        replace(race, rules=Rules(match_award_type=True))
    )
    assert collect_sorted(
        points_df.filter("bib IN (1, 4)"), "award_type bib points"
    ) == [
        ("Sprint", 1, 5),
        ("Sprint", 4, 8),
        ("Zeit", 1, 3),
    ]


@pytest.mark.parametrize(
    ("method", "with_laps", "beta", "alpha"),
    [
        ("overall", False, 9947, 10850),
        ("overall", True, 10397, 10864),
        ("by_stage", False, 9947, 10824),
        ("by_stage", True, 10397, 10824),
    ],
)
def test_team_standings(race, quotas, method, with_laps, beta, alpha):
    ranked_df = standings.team_standings(race, quotas, method, with_laps)
    assert collect_ranking(ranked_df, "team") == [
        ("Beta", beta),
        ("Alpha", alpha),
        ("Gamma", 34250),
    ]


@pytest.mark.parametrize("method", standings.TEAM_METHODS)
def test_full_teams_only_excludes_incomplete_teams(race, quotas, method):
    ranked_df = standings.team_standings(
        replace(race, rules=Rules(full_teams_only=True)), quotas, method
    )
    assert collect_sorted(ranked_df, "pos team") == [(1, "Beta"), (2, "Alpha")]


def test_unknown_team_method_raises(race, quotas):
    with pytest.raises(ValueError, match="daily"):
        standings.team_standings(race, quotas, "daily")


def test_penalty_bonus_type_and_min_stages_are_configurable(race):
    rules = Rules(missing_time_s=100, bonus_type="Sprint", min_stages=2)
    ranked_df = standings.individual_standings(replace(race, rules=rules))
    assert collect_ranking(ranked_df, "bib") == [
        (6, 1950),
        (5, 4530),
        (4, 5414),
        (3, 5420),
        (2, 5427),
        (1, 5430),
    ]


def test_races_are_scored_independently(race):
    def with_second_race(df):
        second_race_df = df.withColumn("race_id", F.lit(2).cast("long"))
        return df.union(second_race_df).union(second_race_df).repartition(5)

    ranked_df = standings.individual_standings(race.narrowed(with_second_race))
    assert (
        collect_ranking(ranked_df.filter("race_id = 1"), "bib")
        == worked_race.EXPECTED_INDIVIDUAL_STANDINGS
    )


def test_extreme_lap_count_does_not_overflow_lap_adjustment(spark):
    lap_counts = [(1, 999_999_999), (2, 1)]
    results_df = make_df(
        spark,
        schemas.STAGE_RESULTS_SCHEMA,
        "bib laps",
        *lap_counts,
        race_id=1,
        stage="A",
        category="E",
    )
    adjusted_df = times.lap_adjusted_results(results_df)
    assert collect_sorted(adjusted_df, "bib adjusted_us") == [
        (1, 32400 * SECOND_US),
        (2, 64800 * SECOND_US - 32),
    ]


def test_store_views_reflect_later_commits(spark, race, quotas, store):
    first_stage_data = race.with_results(race.results.filter("stage = 'A'"))
    store.replace_all(first_stage_data.by_table_name(), race.results.select("race_id"))
    views.register_store_views(store, quotas)

    query = "SELECT net_us FROM overall_times_with_team WHERE bib = 1"
    assert collect_sorted(spark.sql(query)) == [(3594 * SECOND_US,)]
    store.replace_table("stage_results", race.results)
    assert collect_sorted(spark.sql(query)) == [(5434 * SECOND_US,)]


@pytest.mark.usefixtures("as_if_large")
def test_standings_views_reflect_catalog_table_inserts(spark, race, quotas):
    race.results.filter("stage = 'A'").write.saveAsTable("growing_results")
    views.register_standings_views(
        race.with_results(spark.table("growing_results")), quotas
    )
    race.results.filter("stage = 'B'").write.insertInto("growing_results")
    alpha_df = spark.sql(
        "SELECT team_pos, bib FROM overall_times_with_team WHERE team = 'Alpha'"
    )
    assert collect_sorted(alpha_df) == [(1, 3), (2, 2), (3, 1)]


def test_ordered_output_is_sorted(spark, archive):
    sort_keys = [
        (row.race_id, row.category, row.time_us, row.bib)
        for row in ordered_output(spark, archive).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_team_plan_pushes_down_filter_prunes_columns_and_limits_before_shuffle(
    spark, archive
):
    plan = get_physical_plan(
        standings.overall_team_times(
            read_race_data(spark, archive), read_table(spark, archive, "team_quotas")
        )
    )
    assert "EqualTo(award_type,Zeit)" in plan
    assert "email" not in plan and "laps" not in plan
    assert "row_number(), 4, Partial" in plan


def test_raw_results_are_shuffled_once_before_top_n_per_team(spark, archive, quotas):
    with configured(spark, NO_BROADCAST_CONF):
        totals_df = standings.by_stage_team_times(
            read_race_data(spark, archive), quotas
        )
        shuffles = shuffled_columns(totals_df)
    assert (
        sum("time_us" in columns and "team" not in columns for columns in shuffles) == 1
    )
