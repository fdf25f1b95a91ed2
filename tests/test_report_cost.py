"""Test that report runs avoid needless shuffles. Edge-case text and corrupt files are synthetic."""

import zipfile

import pytest
from pyspark.sql import functions as F

from tests import worked_race
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    configured,
    make_df,
    collect_sorted,
    shuffled_columns,
)
from tests.xlsx import build_workbook_from_xml
from velotally import schemas
from velotally.jobs import reports
from velotally.operators import standings, times
from velotally.operators.grid import cell, group_cells_by_row, with_title
from velotally.sources.workbook_scan import scan_cells

NAMES = ["Ann", " two  words ", "", None, "a\tb\n", "<&>\x01\r", "_x0041_", "𠮷\uffff"]
TITLES = ["Elite", "Juniors", "Masters", "Women"]
LINES = [
    (title, row_no, name)
    for title in TITLES
    for row_no, name in enumerate(NAMES, start=4)
]


def test_scan_by_row_matches_cells_grouped_by_row(spark):
    first_row_xml = '<row r="1"><c><v>1</v></c></row>'
    later_row_xml = (
        '<row r="5"><c r="B5"><v>2.0</v></c><c/><c r="AB5" t="str"><v/></c></row>'
    )
    valid_workbook = build_workbook_from_xml(
        {
            "Titled": first_row_xml + "<row/>" + later_row_xml,
            "Untitled": later_row_xml,
            "Empty": "",
        }
    )
    workbooks = [
        ("sound", valid_workbook),
        ("jumbled", build_workbook_from_xml({"Tab": later_row_xml + first_row_xml})),
    ]
    schema = "race_id long, file_name string, content binary"
    files_df = make_df(spark, schema, "file_name content", *workbooks)
    keep_cols = ["race_id", "file_name"]
    expected_df = with_title(
        group_cells_by_row(scan_cells(files_df, keep_cols), keep_blank=True)
    )
    rows_df = scan_cells(files_df, keep_cols, by_row=True)
    is_valid_file = F.col("file_name") == "sound"
    assert_tables_equal(
        rows_df.filter(is_valid_file).select(*expected_df.columns),
        expected_df.filter(is_valid_file),
    )
    assert collect_sorted(rows_df.filter("error IS NOT NULL"), "file_name") == [
        ("jumbled",)
    ]


def test_lap_penalty_is_applied_once_and_only_when_enabled_for_race(spark):
    data = worked_race.make_race_data(spark)
    lapped_df = data.results.withColumn("laps", (F.col("bib") % 3 + 1).cast("int"))
    results_df = lapped_df.union(lapped_df.withColumn("race_id", F.col("race_id") + 1))
    races_df = make_df(
        spark, schemas.RACES_SCHEMA, "race_id with_laps", (1, True), (2, False)
    )
    expected_df = times.apply_time_basis(results_df, F.col("race_id") == 1)
    with configured(spark, NO_BROADCAST_CONF):
        adjusted_data = standings.apply_race_settings(
            data.with_results(results_df), F.broadcast(races_df)
        )
        assert_tables_equal(
            adjusted_data.results.select(*expected_df.columns), expected_df
        )
        assert collect_sorted(
            adjusted_data.results.filter("charge_us > 0").select("race_id").distinct()
        ) == [(1,)]
        assert shuffled_columns(adjusted_data.results) == []


def test_by_stage_team_standings_include_lap_penalty(spark, store):
    data = worked_race.make_race_data(spark)
    data = data.with_results(
        data.results.withColumn("laps", (F.col("bib") % 3 + 1).cast("int"))
    )
    races_df = make_df(
        spark,
        schemas.RACES_SCHEMA,
        "race_id team_method with_laps",
        (1, "by_stage", True),
    )
    quotas_df = make_df(
        spark, schemas.TEAM_QUOTAS_SCHEMA, "category quota", ("Elite", 2)
    )
    reports.store_standings(data, races_df, quotas_df, store)
    expected_df = standings.team_standings(data, quotas_df, "by_stage", with_laps=True)
    assert (
        collect_sorted(store.read("team_standings"))
        == collect_sorted(expected_df)
        != []
    )


def test_race_settings_join_does_not_shuffle_results(spark, store, shuffles):
    races_df = make_df(
        spark,
        schemas.RACES_SCHEMA,
        "race_id team_method with_laps",
        (1, "by_stage", True),
    )
    quotas_df = make_df(
        spark, schemas.TEAM_QUOTAS_SCHEMA, "category quota", ("Elite", 2)
    )
    reports.store_standings(
        worked_race.make_race_data(spark), races_df, quotas_df, store
    )
    assert sum({"time_us", "_route"} <= columns for columns in shuffles) == 1
