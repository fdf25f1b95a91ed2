"""Test the shuffle cost of computing official results."""

from tests.support import SECOND_US, make_df, collect_sorted
from velotally import schemas
from velotally.analysis.official_results import official_results


def test_computes_group_median_and_best_valid_result_in_one_shuffle(spark, shuffles):
    rows = (
        (1, 1, 5 * SECOND_US),
        (2, 2, 3600 * SECOND_US),
        (3, 3, None),
        (4, 4, 3700 * SECOND_US),
    )
    common_values = {"race_id": 1, "stage": "A", "category": "Elite", "laps": 9}
    results_df = make_df(
        spark, schemas.STAGE_RESULTS_SCHEMA, "place bib time_us", *rows, **common_values
    )
    official_df = official_results(
        results_df, spark.createDataFrame([], schemas.STAGE_RULES_SCHEMA)
    )
    assert collect_sorted(official_df, "bib time_us repair") == [
        (1, 3600 * SECOND_US, "unsound"),
        (2, 3600 * SECOND_US, None),
        (3, 3600 * SECOND_US, "missing"),
        (4, 3700 * SECOND_US, None),
    ]
    # The second shuffle comes from the join with the stage rules.
    assert sum("recorded_us" in columns for columns in shuffles) == 2
