"""Test the shuffle cost of forecasting stage ranks."""

from tests.support import make_df, collect_sorted
from velotally import schemas
from velotally.models.forecasts import predict_stage_rank


def test_rank_forecast_shuffles_entrants_four_times(spark, shuffles):
    # Synthetic results, also used as the roster. The last rider in each race has a null place.
    results_df = spark.sql(
        """SELECT id DIV 4 AS race_id, 'A' AS stage, 'Elite' AS category, id % 4 AS bib,
                  id AS entry_id, string(id % 4) AS uci_id, int(nullif(1 + id % 4, 4)) AS place
           FROM range(12)"""
    )
    races_df = make_df(
        spark, schemas.RACES_SCHEMA, "race_id season", (0, 2022), (1, 2023), (2, 2024)
    )
    forecast = predict_stage_rank(results_df, results_df, races_df, 2024)
    assert collect_sorted(forecast.rows, "bib share") == [(0, 0.0), (1, 0.5), (2, 1.0)]
    assert sum(bool(columns & {"place", "min", "label"}) for columns in shuffles) == 4
