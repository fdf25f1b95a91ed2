"""Test race analyses on a synthetic two-stage race with hand-calculated expected values."""

from datetime import date

import pytest

from tests import worked_race
from tests.support import SECOND_US, make_df, collect_sorted
from velotally import schemas
from velotally.analysis import race_stories


@pytest.fixture(scope="module")
def data(spark):
    return worked_race.make_race_data(spark)


def make_race_stages(spark, **day_by_stage):
    rows = [(stage, day and date(2024, 6, day)) for stage, day in day_by_stage.items()]
    return make_df(
        spark, schemas.RACE_STAGES_SCHEMA, "stage stage_date", *rows, race_id=1
    )


def quota(spark, num_riders):
    return make_df(
        spark, schemas.TEAM_QUOTAS_SCHEMA, "category quota", ("Elite", num_riders)
    )


def test_stage_calendar_orders_by_date_then_label_and_drops_undated_stages(spark):
    calendar_df = race_stories.stage_calendar(
        make_race_stages(spark, A=2, B=2, C=None, Prologue=1)
    )
    assert collect_sorted(calendar_df, "stage_no stage last_stage_no") == [
        (1, "Prologue", 3),
        (2, "A", 3),
        (3, "B", 3),
    ]


def test_lapped_rider_ranks_behind_slower_riders_with_null_time_gap(data):
    first_stage_df = race_stories.stage_classification(data.results).filter(
        "stage = 'A'"
    )
    assert collect_sorted(first_stage_df, "pos bib laps_down gap_us") == [
        (1, 1, 0, 0),
        (2, 4, 0, 5 * SECOND_US),
        (3, 2, 0, 10 * SECOND_US),
        (4, 5, 0, 30 * SECOND_US),
        (5, 7, 0, 40 * SECOND_US),
        (6, 3, 1, None),
    ]


def test_interim_standings_include_bonuses_and_carry_absent_riders_forward(spark, data):
    standings_df = race_stories.standings_after_each_stage(
        data, make_race_stages(spark, A=1, B=2)
    )
    gap_seconds_df = standings_df.withColumn("gap_s", standings_df.gap_us / SECOND_US)
    assert collect_sorted(gap_seconds_df, "stage pos bib gap_s places_gained") == [
        ("A", 1, 1, 0, None),
        ("A", 2, 4, 9, None),
        ("A", 3, 2, 16, None),
        ("A", 4, 3, 26, None),
        ("A", 5, 5, 36, None),
        ("A", 6, 7, 46, None),
        ("A", 7, 6, 28806, None),
        ("B", 1, 7, 0, 5),
        ("B", 2, 5, 887, 3),
        ("B", 3, 3, 1780, 1),
        ("B", 4, 4, 1780, -2),
        ("B", 5, 2, 1790, -2),
        ("B", 6, 1, 1794, -5),
        ("B", 7, 6, 30610, 0),
    ]


def test_points_leader_is_unchanged_when_margin_decreases(spark, data):
    leaders_df = race_stories.points_leaders_by_stage(
        data, make_race_stages(spark, A=1, B=2)
    )
    assert collect_sorted(
        leaders_df, "award_type stage_no bib points margin new_leader"
    ) == [
        ("Sprint", 1, 1, 10, 7, True),
        ("Sprint", 2, 1, 10, 2, False),
        ("Zeit", 1, 1, 6, 4, True),
        ("Zeit", 2, 1, 6, 3, False),
    ]


def test_swapped_stages_change_leader_and_sole_scorer_has_null_margin(spark, data):
    leaders_df = race_stories.points_leaders_by_stage(
        data, make_race_stages(spark, A=2, B=1)
    )
    assert collect_sorted(
        leaders_df, "award_type stage_no bib points margin new_leader"
    ) == [
        ("Sprint", 1, 4, 5, 2, True),
        ("Sprint", 2, 1, 10, 2, True),
        ("Zeit", 1, 5, 3, None, True),
        ("Zeit", 2, 1, 6, 3, True),
    ]


def test_riders_who_miss_or_abandon_a_stage_are_unranked_in_finisher_standings(data):
    assert collect_sorted(
        race_stories.finishers_standings(data), "open_pos bib standing pos"
    ) == [
        (1, 7, "missed_stage", None),
        (2, 5, "abandoned", None),
        (3, 3, "classified", 1),
        (4, 4, "classified", 2),
        (5, 2, "classified", 3),
        (6, 1, "classified", 4),
        (7, 6, "abandoned", None),
    ]


def test_by_stage_method_benefits_only_teams_above_quota(spark, data):
    comparison_df = race_stories.team_method_comparison(data, quota(spark, 2))
    assert collect_sorted(
        comparison_df, "team overall_pos overall_us by_stage_pos by_stage_us full_pos"
    ) == [
        ("Alpha", 2, 10850 * SECOND_US, 2, 10824 * SECOND_US, 2),
        ("Beta", 1, 9947 * SECOND_US, 1, 9947 * SECOND_US, 1),
        ("Gamma", 3, 34250 * SECOND_US, 3, 34250 * SECOND_US, None),
    ]


def test_team_below_quota_leads_overall_but_is_unranked_among_full_teams(spark, data):
    comparison_df = race_stories.team_method_comparison(data, quota(spark, 3))
    assert collect_sorted(comparison_df, "overall_pos team full_pos") == [
        (1, "Beta", None),
        (2, "Alpha", 1),
        (3, "Gamma", None),
    ]


def test_lap_penalty_drops_lapped_rider_three_places(data):
    impact_df = race_stories.scoring_rule_impact(data)
    assert collect_sorted(
        impact_df, "variant riders moved largest_move usual_winner winner"
    ) == [
        ("no_bonus", 7, 0, 0, 7, 7),
        ("with_laps", 7, 4, 3, 7, 7),
        ("with_laps_no_bonus", 7, 4, 3, 7, 7),
    ]


def test_lap_entered_under_both_award_types_changes_sprint_winner(data):
    standings_df = race_stories.points_standings_by_entered_type(data)
    assert collect_sorted(
        standings_df, "award_type pos bib points strict_pos strict_points"
    ) == [
        ("Sprint", 1, 1, 10, 2, 5),
        ("Sprint", 2, 4, 8, 1, 8),
        ("Sprint", 3, 2, 3, 3, 3),
        ("Zeit", 1, 1, 6, 1, 3),
        ("Zeit", 2, 5, 3, 2, 3),
        ("Zeit", 3, 4, 2, 3, 0),
    ]
