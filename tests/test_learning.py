"""Evaluate the ML models on held-out data and against simple baselines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    data_folder,
    open_duckdb,
    collect_sorted,
    sheet_cells,
    make_table_df,
)
from velotally.models import forecasts, linkage, rider_types, sheet_mappings
from velotally.operators import placing_sheets, result_sheets
from velotally.plans.definitions import definition
from velotally.plans.learning import queries
from velotally.sources.archive import read_table, read_tables


@pytest.fixture
def database(archive):
    connection = open_duckdb(archive)
    connection.execute(
        f"CREATE TABLE people AS SELECT race_id, bib, uci_id FROM ({definition('current_entries')})"
    )
    return connection


def join_one_to_one(actual_df, expected_relation, keys):
    """Join a Spark DataFrame to a DuckDB relation in pandas. ``keys`` must match one-to-one."""
    assert_tables_equal(
        actual_df.select(*keys), expected_relation.to_arrow_table().select(keys)
    )
    return actual_df.toPandas().merge(expected_relation.df(), on=keys, validate="1:1")


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_abandon_forecast_auc_is_comparable_to_rider_rate_baseline(
    spark, archive, database
):
    baseline = database.sql("""
        WITH starts AS (
            SELECT race_id, stage, bib, uci_id, season < 2024 AS known,
                   count(*) FILTER (status = 'DNF') > 0 AS abandoned
            FROM stage_results JOIN races USING (race_id) LEFT JOIN people USING (race_id, bib)
            WHERE status IS DISTINCT FROM 'DNS' GROUP BY ALL),
        records AS (
            SELECT uci_id, count(*) AS n, sum(abandoned::INT) AS k
            FROM starts WHERE known GROUP BY 1)
        SELECT race_id, stage, bib, abandoned,
               (coalesce(k, 0) + 20 * (SELECT avg(abandoned::INT) FROM starts WHERE known))
               / (coalesce(n, 0) + 20) AS rate
        FROM starts LEFT JOIN records USING (uci_id) WHERE NOT known""")
    pdf = join_one_to_one(
        queries.predict_abandons(spark, archive),
        baseline,
        ["race_id", "stage", "bib", "abandoned"],
    )
    assert pdf.abandoned.sum() >= 100 and pdf.probability.between(0, 1).all()
    assert (
        area_under_roc(pdf.probability, pdf.abandoned)
        >= area_under_roc(pdf.rate, pdf.abandoned) - 0.03
    )


def test_rank_forecast_beats_rider_mean_baseline(spark, archive, database):
    baseline = database.sql("""
        WITH shares AS (
            SELECT race_id, stage, category, bib, uci_id, season < 2024 AS known,
                   percent_rank() OVER (
                       PARTITION BY race_id, stage, category ORDER BY min(place)) AS share
            FROM stage_results JOIN races USING (race_id) LEFT JOIN people USING (race_id, bib)
            WHERE place IS NOT NULL GROUP BY race_id, stage, category, bib, uci_id, season
            QUALIFY count(*) OVER (PARTITION BY race_id, stage, category) > 1),
        records AS (SELECT uci_id, avg(share) AS mean_share FROM shares WHERE known GROUP BY 1)
        SELECT race_id, stage, category, bib, share, coalesce(mean_share, 0.5) AS usual
        FROM shares LEFT JOIN records USING (uci_id) WHERE NOT known""")
    pdf = join_one_to_one(
        queries.predict_stage_rank(spark, archive),
        baseline,
        ["race_id", "stage", "category", "bib", "share"],
    )
    assert pdf.predicted.between(0, 1).all()
    assert (pdf.predicted - pdf.share).abs().mean() <= (
        pdf.usual - pdf.share
    ).abs().mean()


@pytest.mark.parametrize(
    "forecast", [forecasts.predict_abandons, forecasts.predict_stage_rank]
)
def test_forecasts_have_no_target_leakage(spark, forecast):
    results_df, roster_df, races_df = read_tables(
        spark, data_folder("sf0.001"), "stage_results", "riders", "races"
    )
    is_held_out = F.col("race_id").isin(
        [row.race_id for row in races_df.where("season >= 2023").collect()]
    )
    inverted_outcomes = {
        "place": 1000 - F.col("place"),
        "status": F.when(F.col("status") == "DNS", "DNS").when(
            F.col("status").isNull(), "DNF"
        ),
    }
    altered_df = results_df.withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in inverted_outcomes.items()
        }
    )
    original_rows, altered_rows = (
        collect_sorted(forecast(df, roster_df, races_df, 2023).rows)
        for df in (results_df, altered_df)
    )
    assert [row[-2] for row in original_rows] != [row[-2] for row in altered_rows]
    assert [row[-1] for row in original_rows] == pytest.approx(
        [row[-1] for row in altered_rows], abs=1e-6
    )


def test_rider_types_have_exact_rates_and_compact_clusters(spark, archive, database):
    expected_rates = database.sql(
        """
        WITH days AS (
            SELECT uci_id, race_id, stage, count(*) FILTER (place BETWEEN 1 AND 3) > 0 AS podium,
                   count(*) FILTER (status = 'DNF') > 0 AS abandon
            FROM stage_results JOIN people USING (race_id, bib)
            WHERE uci_id IS NOT NULL GROUP BY ALL),
        scored AS (
            SELECT uci_id, race_id, stage, list(award_type) AS won
            FROM award_placings JOIN people USING (race_id, bib) GROUP BY ALL)
        SELECT uci_id, count(*) AS stages,
               count(*) FILTER (list_contains(won, 'Sprint')) / stages AS sprint_rate,
               count(*) FILTER (list_contains(won, 'Berg')) / stages AS climb_rate,
               count(*) FILTER (podium) / stages AS podium_rate,
               count(*) FILTER (abandon) / stages AS abandon_rate
        FROM days LEFT JOIN scored USING (uci_id, race_id, stage) GROUP BY 1 HAVING stages >= 10"""
    )
    clustered_df = queries.cluster_rider_types(spark, archive)
    assert_tables_equal(clustered_df.drop("cluster"), expected_rates.to_arrow_table())

    pdf = clustered_df.toPandas()
    points = pdf[rider_types.RATE_COLUMNS].to_numpy()
    centroids = np.array(
        [row[2:] for row in collect_sorted(rider_types.type_profiles(clustered_df))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster]
    assert set(pdf.cluster) == {0, 1, 2, 3}
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_id_recovery_beats_name_and_team_match_baseline(spark, archive, database):
    baseline = database.sql("""
        WITH commonest AS (
            SELECT first_name, last_name, team, uci_id AS usual
            FROM riders WHERE uci_id IS NOT NULL AND entry_id % 10 <> 0 GROUP BY 1, 2, 3, 4
            QUALIFY row_number() OVER (
                PARTITION BY first_name, last_name, team ORDER BY count(*) DESC, uci_id) = 1)
        SELECT entry_id, uci_id IS NOT NULL AS hidden, uci_id, usual
        FROM riders LEFT JOIN commonest USING (first_name, last_name, team)
        WHERE uci_id IS NULL OR entry_id % 10 = 0""")
    pdf = join_one_to_one(
        queries.recover_missing_rider_ids(spark, archive),
        baseline,
        ["entry_id", "hidden"],
    ).query("hidden")
    model_correct, baseline_correct = (
        predicted == pdf.uci_id for predicted in (pdf.suggested_uci_id, pdf.usual)
    )
    assert model_correct.sum() > baseline_correct.sum()
    assert (pdf.suggested_uci_id.notna() & ~model_correct).mean() <= (
        pdf.usual.notna() & ~baseline_correct
    ).mean() + 0.02


def test_held_out_ids_are_never_suggested(spark):
    is_held_out = F.col("entry_id") % 3 == 0
    roster_df = read_table(spark, data_folder("sf0.001"), "riders")
    tagged_df = roster_df.withColumn(
        "uci_id",
        F.when(is_held_out, F.concat(F.lit("hidden "), "uci_id")).otherwise(
            F.col("uci_id")
        ),
    )
    metrics = linkage.recover_rider_ids(tagged_df, is_held_out).quality
    assert metrics["right"] == 0 < metrics["wrong"]


def test_suggested_mappings_repair_sheets_with_renamed_labels(spark, archive):
    cells_df, maps_df, roster_df, stages_df = read_tables(
        spark, archive, "sheet_cells", "category_maps", "riders", "race_stages"
    )
    # These synthetic labels are spelled unlike the real ones, so matching must rely on the data.
    label_renames = {
        "Pos.": "Rang",
        "Name": "Surname",
        "Vorname": "Given",
        "Anz.Rd.": "Tours",
        "Gesamtzeit": "Temps",
        "startnummer": "dossard",
        "rundenanzahl": "tour",
        "Nachwuchs Mädchen": "Girls",
    }
    renamed_df = (
        cells_df.where("race_id > 160")
        .replace(label_renames, subset="cell_text")
        .union(cells_df.where("race_id <= 160"))
    )
    suggestions_df = spark.createDataFrame(
        sheet_mappings.suggest_mappings(renamed_df, maps_df, roster_df).toArrow()
    )
    suggestion_by_label = dict(collect_sorted(suggestions_df, "label suggestion"))
    assert {label: suggestion_by_label[label] for label in label_renames.values()} == {
        new: old for old, new in label_renames.items()
    }
    assert (
        suggestion_by_label["Verein"] is None
        and suggestion_by_label["Tageslizenz"] is None
    )

    def count_invalid_sheets(sheet_cells_df, category_maps_df):
        invalid_results_df = result_sheets.faulty_sheets(
            result_sheets.read_result_sheets(sheet_cells_df, category_maps_df),
            stages_df,
        )
        return (
            invalid_results_df.count()
            + placing_sheets.find_invalid_sheets(
                placing_sheets.read_placing_sheets(sheet_cells_df, roster_df)
            ).count()
        )

    repaired_inputs = (
        sheet_mappings.rename_headers(renamed_df, suggestions_df),
        sheet_mappings.extend_maps(maps_df, suggestions_df),
    )
    assert (
        count_invalid_sheets(*repaired_inputs)
        <= count_invalid_sheets(cells_df, maps_df)
        < count_invalid_sheets(renamed_df, maps_df)
    )


def test_rename_headers_preserves_rider_name_matching_a_header(spark):
    rows = [["Platz", "Nr.", "Name"], [1, 7, "Platz"]]
    cells_df = make_table_df(spark, "sheet_cells", sheet_cells("results", rows))
    suggestions_df = spark.sql(
        "SELECT 'result_columns' map_name, 'Platz' label, 'Pos.' suggestion"
    )
    renamed_df = sheet_mappings.rename_headers(cells_df, suggestions_df).where(
        "cell_text LIKE 'P%'"
    )
    assert collect_sorted(renamed_df, "row_no cell_text") == [(1, "Pos."), (2, "Platz")]
    assert sheet_mappings.build_header_settings(suggestions_df) == {"Platz": "Pos."}


def test_maps_misspelled_sample_labels_to_correct_category(spark, archive):
    category_by_label = {
        (map_name, label.lower()): category
        for map_name, label, category in collect_sorted(
            read_table(spark, archive, "category_maps")
        )
    }
    rows = queries.suggest_sheet_mappings(spark, archive).collect()
    expected_categories = {
        row: category_by_label.get((row.map_name, row.label.strip().lower()))
        for row in rows
    }
    assert any(expected_categories.values())
    assert all(
        row.suggestion == category
        for row, category in expected_categories.items()
        if category
    )
