"""Test the federation rules on a synthetic race in which every rule affects the outcome."""

import pytest

from tests.support import SECOND_US, make_df, collect_sorted
from velotally import RaceData, schemas
from velotally.analysis.official_results import official_results
from velotally.analysis.road_rules import federation_standings
from velotally.plans.stories.queries import federation_rule_standings

TEAMS = {
    1: "Alpha",
    2: "Beta",
    3: "Beta",
    4: "Alpha",
    5: "Gamma",
    6: "Gamma",
} | dict.fromkeys(range(7, 13), "ohne Verein")
# (bib, seconds, optional overrides) in the judges' finish order. Stage Z precedes stage A.
FINISHES = {
    "Z": [
        (1, 3600.4),
        (2, 3601.2),
        (3, 3602.1),
        (4, 3602.9),
        (5, 3620),
        (7, 30),
        (6, 3640),
        (13, 3650),
        (11, 3660),
        (9, 3610, {"laps": 19}),
        (8, 4400),
        (12, 0, {"place": None}),
    ],
    "A": [
        (2, 1800),
        (1, 1800),
        (3, 1800),
        (4, 1800),
        (8, 1800),
        (10, 1800),
        (5, 1810),
        (5, 1900),
        (7, 1810),
        (9, 1820),
        (13, 1830),
        (6, 500, {"status": "DNF"}),
        (11, 0, {"status": "DNS"}),
    ],
}


@pytest.fixture(scope="module")
def standings(spark):
    race_values = {"race_id": 1, "category": "Elite"}
    rows = []
    for stage, finishers in FINISHES.items():
        for place, (bib, seconds, *overrides) in enumerate(finishers, start=1):
            details = {"place": place, "laps": 20, "status": None} | dict(*overrides)
            rows.append((stage, bib, int(seconds * SECOND_US), *details.values()))
    sprint_values = {**race_values, "stage": "A", "lap": 5, "place": 1}
    data = RaceData(
        make_df(
            spark,
            schemas.STAGE_RESULTS_SCHEMA,
            "stage bib time_us place laps status",
            *rows,
            **race_values,
        ),
        make_df(
            spark,
            schemas.AWARD_SCHEDULE_SCHEMA,
            "award_type credit",
            ("Zeit", 3),
            ("Zeit", 3),
            ("Sprint", 5),
            **sprint_values,
        ),
        make_df(
            spark,
            schemas.AWARD_PLACINGS_SCHEMA,
            "award_type bib",
            ("Zeit", 7),
            ("Sprint", 7),
            **sprint_values,
        ),
        make_df(
            spark,
            schemas.RIDERS_SCHEMA,
            "entry_id bib team",
            *((bib, bib, team) for bib, team in TEAMS.items()),
            **race_values,
        ),
    )
    stages_df = spark.sql(
        "VALUES (1L, 'Z', DATE'2024-06-01'), (1L, 'A', DATE'2024-06-02')"
    ).toDF("race_id", "stage", "stage_date")
    quotas_df = make_df(
        spark, schemas.TEAM_QUOTAS_SCHEMA, "category quota", ("Elite", 2)
    )
    rules_df = make_df(
        spark, schemas.STAGE_RULES_SCHEMA, "race_id stage time_limit_pct", (1, "Z", 20)
    )
    return spark.createDataFrame(
        federation_standings(data, stages_df, quotas_df, rules_df).toArrow()
    )


# Stage -> (recorded times, expected official times), in seconds and in the judges' finish order.
TIMINGS = {
    "last mistimed": ([3600, 3700, 3800, 3900, 30], [3600, 3700, 3800, 3900, 3900]),
    "first mistimed": ([30, 3700, 3800, 3900], [3700, 3700, 3800, 3900]),
    "first too slow": ([7200, 3700, 3800], [3700, 3700, 3800]),
    "two in a row": ([3600, 0, 7300, 3900, None], [3600, 3600, 3600, 3900, 3900]),
    "inversion": ([3600, 3900, 3800, 4000, 4100], [3600, 3900, 3900, 4000, 4100]),
    "one second": ([3600.5, 3601.5, 3602.75], [3600, 3600, 3602]),
    "time trial": ([3600.5, 3601.25], [3600.5, 3601.25]),
    "lower median": ([3600, 3700, 5500, 5502], [3600, 3700, 5500, 5500]),
    "no times": ([None, None], [None, None]),
    "limit": ([3600, 3960, 3962], [3600, 3960, 3962]),
}


@pytest.fixture(scope="module")
def official(spark):
    rows = [
        (stage, place, place, seconds and int(seconds * SECOND_US))
        for stage, (recorded_times, _) in TIMINGS.items()
        for place, seconds in enumerate(recorded_times, start=1)
    ]
    race_values = {"race_id": 1, "category": "Elite"}
    rules = ("time trial", "time_trial", None), ("limit", "road", 10)
    results_df = official_results(
        make_df(
            spark,
            schemas.STAGE_RESULTS_SCHEMA,
            "stage place bib time_us",
            *rows,
            **race_values,
        ),
        make_df(
            spark,
            schemas.STAGE_RULES_SCHEMA,
            "stage stage_type time_limit_pct",
            *rules,
            race_id=1,
        ),
    )
    return sorted(results_df.collect(), key=lambda row: row.pos)


@pytest.mark.parametrize("stage", TIMINGS)
def test_official_times_follow_judges_finish_order(official, stage):
    times = [
        row.time_us and row.time_us / SECOND_US
        for row in official
        if row.stage == stage
    ]
    assert times == TIMINGS[stage][1]


def test_official_results_label_repairs_and_outcomes(official):
    def get_column_values(stage: str, column: str) -> list:
        return [row[column] for row in official if row.stage == stage]

    assert get_column_values("two in a row", "repair") == [
        None,
        "unsound",
        "unsound",
        None,
        "missing",
    ]
    assert get_column_values("inversion", "repair") == [
        None,
        None,
        "out_of_order",
        None,
        None,
    ]
    assert get_column_values("limit", "outcome") == [
        "classified",
        "classified",
        "over_limit",
    ]
    assert get_column_values("no times", "outcome") == ["no_time", "no_time"]


def test_place_by_time_ranks_invalid_time_last_when_all_places_are_null(spark):
    rows = [
        (bib, seconds * SECOND_US) for bib, seconds in enumerate([3700, 30, 3600, 3800])
    ]
    common_values = {"race_id": 1, "stage": "A", "category": "Elite"}
    results_df = official_results(
        make_df(
            spark, schemas.STAGE_RESULTS_SCHEMA, "bib time_us", *rows, **common_values
        ),
        make_df(spark, schemas.STAGE_RULES_SCHEMA, ""),
        place_by_time=True,
    )
    ranked = [
        (bib, time // SECOND_US)
        for _, bib, time in collect_sorted(results_df, "pos bib time_us")
    ]
    assert ranked == [(2, 3600), (0, 3700), (3, 3800), (1, 3800)]


def test_general_classification_applies_bunch_times_tie_breaks_bonuses_and_repairs(
    standings,
):
    ranked = collect_sorted(
        standings.where("classification = 'general' AND pos > 0"),
        "pos bib time_us gap_us",
    )
    assert [
        (bib, time // SECOND_US, gap // SECOND_US) for _, bib, time, gap in ranked
    ] == [
        (2, 5400, 0),
        (1, 5400, 0),
        (3, 5400, 0),
        (4, 5400, 0),
        (7, 5427, 27),
        (5, 5430, 30),
        (9, 5610, 210),
    ]


def test_unclassified_riders_report_first_exclusion_reason(standings):
    unclassified_df = standings.where(
        "classification = 'general' AND pos IS NULL AND time_us IS NULL"
    )
    assert dict(collect_sorted(unclassified_df, "bib standing")) == {
        6: "abandoned",
        8: "outside_time_limit",
        10: "missed_stage",
        11: "did_not_start",
        12: "unplaced",
        13: "unregistered",
    }


def test_team_ties_are_broken_by_best_rider_and_teams_below_quota_are_unranked(
    standings,
):
    teams_df = standings.where("classification = 'team'")
    assert collect_sorted(teams_df, "pos team standing time_text") == [
        (None, "Gamma", "too_few_riders", None),
        (1, "Beta", "classified", "3:00:00"),
        (2, "Alpha", "classified", "3:00:00"),
    ]


def test_positions_are_consecutive_and_ordered_by_time(spark, archive):
    pdf = federation_rule_standings(spark, archive).toPandas()
    assert not pdf.duplicated(
        ["race_id", "category", "classification", "bib", "team"]
    ).any()
    assert (pdf.pos.notna() == (pdf.standing == "classified")).all()
    assert pdf.query("classification == 'general'").pos.notna().mean() > 0.5
    for _, ranking in (
        pdf.dropna(subset="pos")
        .sort_values("pos")
        .groupby(["race_id", "category", "classification"])
    ):
        assert ranking.pos.tolist() == list(range(1, len(ranking) + 1))
        assert ranking.time_us.is_monotonic_increasing
        assert (ranking.gap_us == ranking.time_us - ranking.time_us.min()).all()
