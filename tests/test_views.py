"""Tests for the catalog views: results, visibility across sessions and query plans."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests import worked_race
from tests.support import (
    NO_BROADCAST_CONF,
    SECOND_US,
    assert_tables_equal,
    configured,
    make_df,
    get_physical_plan,
    collect_sorted,
)
from velotally import Rules, schemas
from velotally.operators import times, views
from velotally.sources.archive import read_race_data
from velotally.sources.catalog import Namespace


@pytest.fixture(scope="module")
def awkward_views(spark, awkward_archive):
    views.register_archive_views(spark, awkward_archive, "awkward")


def test_views_match_operators_under_custom_rules(spark, awkward_archive):
    rules = Rules(
        missing_time_s=7, bonus_type="Sprint", match_award_type=True, min_stages=2
    )
    views.register_archive_views(
        spark, awkward_archive, "strict", replace(rules, bonus_type="it's {a}\\")
    )
    assert spark.table("strict.rider_bonus").isEmpty()
    views.register_archive_views(spark, awkward_archive, "strict", rules)
    data = read_race_data(spark, awkward_archive, rules)
    assert_tables_equal(spark.table("strict.gross_totals"), times.gross_totals(data))
    assert_tables_equal(spark.table("strict.overall_times"), times.overall_times(data))


def test_externally_added_files_are_visible_in_all_sessions(spark, tmp_path):
    race = worked_race.make_race_data(spark)
    first_stage_tables = race.with_results(
        race.results.filter("stage = 'A'")
    ).by_table_name()
    quotas = make_df(spark, schemas.TEAM_QUOTAS_SCHEMA, "category quota", ("Elite", 2))
    for name, df in {**first_stage_tables, "team_quotas": quotas}.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.range(1).createOrReplaceTempView("overall_times_with_team")
    views.register_archive_views(spark, str(tmp_path))

    query = "SELECT net_us, counts FROM overall_times_with_team WHERE bib = 1"
    sessions = [spark, spark.newSession()]
    assert [collect_sorted(session.sql(query)) for session in sessions] == [
        [(3594 * SECOND_US, True)]
    ] * 2
    second_stage_results = race.results.filter("stage = 'B'").toArrow()
    pq.write_table(
        second_stage_results, tmp_path / "stage_results.parquet/second day.parquet"
    )
    assert [collect_sorted(session.sql(query)) for session in sessions] == [
        [(5434 * SECOND_US, False)]
    ] * 2
    assert not spark.catalog.getTable("overall_times").isTemporary


@pytest.mark.usefixtures("awkward_views")
def test_view_query_prunes_unused_operators_and_pushes_down_filters(spark):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            spark.sql(
                "SELECT team, net_us FROM awkward.overall_times_with_team WHERE race_id = 1"
            )
        )
    scans = re.findall(r"PushedFilters: .*", plan)
    assert len(scans) == 5 and "Window" not in plan and "laps" not in plan
    assert "EqualTo(race_id,1)" in scans[0]


@pytest.mark.usefixtures("awkward_views")
@pytest.mark.parametrize("view", ["points_totals", "stage_bonus"])
def test_awards_are_not_broadcast_even_when_small_on_disk(spark, view):
    plan = get_physical_plan(spark.table(f"awkward.{view}"))
    assert re.findall(r"\) (\w+Join).*\nLeft keys .*\blap#", plan) == ["SortMergeJoin"]


def test_replace_table_can_read_from_its_target_and_keeps_data_on_failure(
    spark, tmp_path
):
    namespace = Namespace(spark, "replaced")
    original_df = namespace.replace_table("t", spark.range(3), str(tmp_path))
    namespace.replace_table(
        "t", original_df.selectExpr("string(id + 1) AS `a b`"), str(tmp_path)
    )
    with pytest.raises(Exception, match="stopped"):
        namespace.replace_table(
            "t", original_df.selectExpr("int(raise_error('stopped')) x"), str(tmp_path)
        )
    assert collect_sorted(spark.newSession().table("replaced.t")) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert original_df.count() == 3
