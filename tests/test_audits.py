"""Tests for record audits on a synthetic race, with hand-computed expected results."""

from tests.support import make_df, collect_sorted
from velotally import schemas
from velotally.analysis import record_audits

FIELD_DEFAULTS = {"race_id": 1, "stage": "A", "category": "Elite"}
NAME_DEFAULTS = {"first_name": "Kim", "last_name": "Roth"}


def registered(spark, *bibs):
    entries = enumerate(bibs)
    return make_df(
        spark,
        schemas.RIDERS_SCHEMA,
        "entry_id bib",
        *entries,
        race_id=1,
        category="Elite",
        **NAME_DEFAULTS,
    )


def test_bib_and_transponder_conflicts_are_scoped_to_race(spark):
    roster = make_df(
        spark,
        schemas.RIDERS_SCHEMA,
        "entry_id race_id bib transponder last_name",
        (1, 1, 7, 70, "Roth"),
        (2, 1, 7, None, "Roth"),
        (3, 1, 8, 70, None),
        (4, 1, 9, None, "Weiss"),
        (5, 2, 7, 70, "Blau"),
    )
    assert collect_sorted(record_audits.roster_conflicts(roster)) == [
        (1, "bib", 7, 2, 1, 1, 2),
        (1, "transponder", 70, 2, 2, 1, 3),
    ]


def test_reconciliation_counts_rows_per_mismatch_type(spark):
    results = make_df(
        spark,
        schemas.STAGE_RESULTS_SCHEMA,
        "bib stage category last_name",
        (1, "A", "Elite", "Roth"),
        *[(2, "A", "Elite", "Roth")] * 2,
        (2, "B", "Elite", None),
        (3, "A", "Elite", "Roth"),
        (3, "B", "Junior", "Roth"),
        (9, "A", "Junior", "Weiss"),
        race_id=1,
        first_name="Kim",
    )
    mismatches = record_audits.reconcile_results_with_roster(
        results, registered(spark, 1, 2, 3, 4)
    )
    assert collect_sorted(mismatches, "bib problem result_rows") == [
        (2, "name_differs", 1),
        (2, "repeated_stage", 2),
        (3, "category_differs", 1),
        (3, "several_categories", 2),
        (4, "no_results", 0),
        (9, "unregistered", 1),
    ]


def test_duplicate_place_is_contested_only_when_bibs_differ(spark):
    schedule_rows = [(1, 5), (2, 3), (3, 2), (3, 1)]
    placing_rows = [(1, 7), (1, 7), (2, 8), (2, 9), (4, 6)]
    schedule = make_df(
        spark,
        schemas.AWARD_SCHEDULE_SCHEMA,
        "place credit",
        *schedule_rows,
        lap=5,
        **FIELD_DEFAULTS,
    )
    placings = make_df(
        spark,
        schemas.AWARD_PLACINGS_SCHEMA,
        "place bib",
        *placing_rows,
        lap=5,
        **FIELD_DEFAULTS,
    )
    coverage = record_audits.award_coverage(schedule, placings)
    assert collect_sorted(coverage, "place problem scheduled credit entered bibs") == [
        (2, "contested", 1, 3, 2, 2),
        (3, "unfilled", 2, 3, 0, 0),
        (4, "unscheduled", 0, 0, 1, 1),
    ]


def test_dnf_rider_is_eligible_through_last_completed_lap(spark):
    results = make_df(
        spark,
        schemas.STAGE_RESULTS_SCHEMA,
        "bib category status laps",
        (1, "Elite", "DNF", 5),
        (2, "Elite", "DNF", 4),
        (3, "Elite", "DNS", None),
        (4, "Junior", None, 9),
        **FIELD_DEFAULTS,
    )
    placing_rows = [
        *(("A", bib) for bib in (None, 1, 2, 3, 4, 5, 9)),
        ("not ridden", 9),
    ]
    placings = make_df(
        spark,
        schemas.AWARD_PLACINGS_SCHEMA,
        "stage bib",
        *placing_rows,
        lap=5,
        place=1,
        **FIELD_DEFAULTS,
    )
    ineligible = record_audits.ineligible_placings(
        placings, results, registered(spark, 1, 2, 3, 4, 5)
    )
    assert collect_sorted(ineligible, "bib problem") == [
        (None, "no_bib"),
        (2, "out_before_lap"),
        (3, "did_not_start"),
        (4, "other_category"),
        (5, "no_result"),
        (9, "unregistered"),
    ]
