"""Tests that incremental jobs match a full recomputation, even when they are interrupted."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, expected, open_duckdb, collect_sorted
from velotally.jobs import upkeep
from velotally.operators.standings import individual_standings
from velotally.sources.archive import read_race_data, read_table


@pytest.fixture(scope="module")
def data(spark, awkward_archive):
    return read_race_data(spark, awkward_archive)


@pytest.fixture(scope="module")
def feed(spark, awkward_archive):
    return read_table(spark, awkward_archive, "result_feed")


def test_backfill_resumes_after_mid_season_failure(spark, awkward_archive, data, store):
    races_df = read_table(spark, awkward_archive, "races")
    failing_time_col = F.when(
        F.col("race_id") == 2, F.raise_error("stopped")
    ).otherwise(F.col("time_us"))
    with pytest.raises(Exception, match="stopped"):
        upkeep.backfill_standings(
            data.with_results(data.results.withColumn("time_us", failing_time_col)),
            races_df,
            store,
        )

    assert upkeep.backfill_standings(data, races_df, store) == [2022, 2024, 2025]
    version = store.version
    assert (
        upkeep.backfill_standings(data, races_df, store) == []
        and store.version == version
    )
    season_runs = collect_sorted(
        upkeep.backfill_summary(store), "season finished_in_run"
    )
    assert season_runs == [(2021, 1), (2022, 2), (2024, 2), (2025, 2)]
    assert_tables_equal(
        store.read("season_standings"),
        individual_standings(data).join(
            races_df.select("race_id", "season"), "race_id"
        ),
    )


def test_merge_corrections_handles_late_and_duplicate_messages(
    awkward_archive, data, feed, store
):
    store.replace_table("stage_results", data.results)
    for predicate in ("msg_id >= 200", "msg_id < 200", "true"):
        upkeep.merge_corrections(feed.filter(predicate), store)
    expected_table = expected(open_duckdb(awkward_archive), "merge_result_corrections")
    assert_tables_equal(
        upkeep.read_corrected_results(store).select(*expected_table.column_names),
        expected_table,
    )


def test_refreshed_standings_match_full_recomputation(data, feed, store):
    store.replace_table("stage_results", data.results)
    store.replace_table("individual_standings", individual_standings(data))
    corrections_df = feed.filter("race_id = 1")
    upkeep.merge_corrections(corrections_df, store)
    corrected_data = data.with_results(store.read("stage_results"))

    changes_df = upkeep.refresh_standings(corrected_data, corrections_df, store)
    assert set(collect_sorted(changes_df, "race_id")) == {(1,)}
    assert_tables_equal(
        store.read("individual_standings"), individual_standings(corrected_data)
    )


def test_add_stages_to_totals_handles_overlapping_batches(awkward_archive, data, store):
    for predicate in ("stage = 'B'", "stage <= 'B'", "true"):
        upkeep.add_stages_to_totals(data.results.filter(predicate), store)
    columns = ["race_id", "bib", "results", "total_us"]
    expected_table = expected(
        open_duckdb(awkward_archive), "add_stage_to_totals"
    ).select(columns)
    assert_tables_equal(store.read("rider_totals").select(*columns), expected_table)
