"""Tests for career statistics on four synthetic races of three riders, computed by hand."""

from datetime import date

import pytest

from tests.support import make_df, collect_sorted
from velotally import schemas
from velotally.analysis import careers

SEASON_BY_RACE = {1: 2020, 2: 2021, 3: 2023, 4: 2023}
PEOPLE = {1: "a", 2: "b", 3: "c"}
# (race_id, bib, team, place, status). Each race has a single stage.
RIDES = [
    (1, 1, "Red", 1, None),
    (1, 2, "Blue", 2, None),
    (1, 3, "Blue", 3, None),
    (2, 1, "Red", 4, None),
    (2, 2, "Red", 1, None),
    (2, 3, None, None, "DNS"),
    (3, 1, "Blue", 2, None),
    (3, 2, "Red", 2, None),
    (3, 3, "Red", 11, None),
    (4, 1, "Blue", None, "DNF"),
]


@pytest.fixture
def results(spark):
    rows = (
        (race_id, bib, place, status)
        for race_id, bib, _, place, status in [*RIDES, RIDES[0]]
    )
    columns = "race_id bib place status"
    return make_df(
        spark, schemas.STAGE_RESULTS_SCHEMA, columns, *rows, stage="A", category="Elite"
    )


@pytest.fixture
def roster(spark):
    entries = (
        (entry_id, *ride[:3], PEOPLE[ride[1]]) for entry_id, ride in enumerate(RIDES)
    )
    return make_df(
        spark, schemas.RIDERS_SCHEMA, "entry_id race_id bib team uci_id", *entries
    )


@pytest.fixture
def races(spark):
    return make_df(
        spark, schemas.RACES_SCHEMA, "race_id season", *SEASON_BY_RACE.items()
    )


def test_duplicate_win_counts_once_and_missed_season_ends_streak(
    results, roster, races
):
    actual = careers.rider_careers(results, roster, races)
    assert collect_sorted(
        actual, "uci_id races wins podiums abandons last_season longest_run"
    ) == [
        ("a", 4, 1, 2, 1, 2023, 2),
        ("b", 3, 1, 3, 0, 2023, 2),
        ("c", 3, 0, 1, 0, 2023, 2),
    ]


def test_medal_table_ranks_by_wins_first_and_ties_share_rank(results, roster, races):
    assert collect_sorted(careers.team_medal_table(results, roster, races)) == [
        (2020, "Blue", 2, 0, 1, 1),
        (2020, "Red", 1, 1, 0, 0),
        (2021, "Red", 1, 1, 0, 0),
        (2023, "Blue", 1, 0, 1, 0),
        (2023, "Red", 1, 0, 1, 0),
    ]


def test_rivalry_requires_two_shared_top_tens_and_tie_is_not_a_win(results, roster):
    assert collect_sorted(careers.top_ten_rivalries(results, roster)) == [
        ("a", "b", 3, 3, 1, 1)
    ]


def test_detects_transfer_across_race_with_null_team(spark, roster):
    stage_dates = (
        (race_id, date(season, 6, race_id))
        for race_id, season in SEASON_BY_RACE.items()
    )
    stages = make_df(
        spark, schemas.RACE_STAGES_SCHEMA, "race_id stage_date", *stage_dates, stage="A"
    )
    assert collect_sorted(careers.team_transfers(roster, stages)) == [
        ("Blue", "Red", 2, 2, date(2021, 6, 2), date(2023, 6, 3)),
        ("Red", "Blue", 1, 1, date(2023, 6, 3), date(2023, 6, 3)),
    ]


def test_abandon_rate_excludes_non_starters(results, races):
    summary = careers.attrition_summary(results, races).filter("category IS NULL")
    assert collect_sorted(summary, "level season listed dnf dns abandon_rate") == [
        ("season", 2020, 3, 0, 0, 0),
        ("season", 2021, 3, 0, 1, 0),
        ("season", 2023, 4, 1, 0, 1 / 4),
        ("total", None, 10, 1, 1, 1 / 9),
    ]
