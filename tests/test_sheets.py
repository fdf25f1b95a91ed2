"""Cell-level tests for the result, schedule and placing sheet layouts. All sheets are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests import worked_race
from tests.support import SECOND_US, make_df, collect_sorted, sheet_cells, make_table_df
from velotally import Rules, schemas
from velotally.jobs import load
from velotally.operators import columns, result_sheets
from velotally.operators.placing_sheets import PLACING_HEADERS

HEADER = list(result_sheets.RESULT_HEADERS)
TIMING_SHEET = [
    ["Stage A"],
    [],
    HEADER,
    [None, 99, "L99", "F99", 20, "1:00:00"],
    ["Men"],
    [1, 1, "L1", "F1", 20, "1:00:00"],
    [2, 1000, "L1000", "F1000", 20, "1:00:01"],
    ["DNF"],
    [None, 5, "L5", "F5", 5, "0:15:00"],
    ["DNS", 6, "L6", "F6", "-", " "],
    [None, 8, "L8", "F8"],
    ["DNF", "Girls"],
    [1, 21, "L21", "F21", 12, "00:40:00.900"],
    ["Hobby"],
    [1, 31, "L31", "F31", 8, "0:30:00.5"],
]


@pytest.fixture(scope="module")
def stages(spark):
    rows = [("A", "results.xlsx"), ("B", "other.xlsx")]
    return make_df(
        spark, schemas.RACE_STAGES_SCHEMA, "stage file_name", *rows, race_id=1
    )


@pytest.fixture(scope="module")
def maps(spark):
    rows = [
        ("results", "Men", "Elite"),
        ("results", "Girls", "U19"),
        ("schedule", "Elite race", "Elite"),
    ]
    return make_df(
        spark, schemas.CATEGORY_MAPS_SCHEMA, "map_name label category", *rows
    )


def book(spark, book_kind, *sheets):
    cells = [
        cell
        for sheet_idx, rows in enumerate(sheets, start=1)
        for cell in sheet_cells(book_kind, rows, sheet_idx=sheet_idx)
    ]
    return make_table_df(spark, "sheet_cells", cells)


def test_ingest_results_parses_sections_statuses_and_times_idempotently(
    spark, stages, maps, store
):
    for _ in range(2):
        load.ingest_results(book(spark, "results", TIMING_SHEET), stages, maps, store)
    assert collect_sorted(
        store.read("stage_results"), "bib category place laps status time_us"
    ) == [
        (1, "Elite", 1, 20, None, 3600 * SECOND_US),
        (5, "Elite", None, 5, "DNF", 900 * SECOND_US),
        (6, "Elite", None, None, "DNS", 32400 * SECOND_US),
        (8, "Elite", None, None, "DNS", 32400 * SECOND_US),
        (21, "U19", 1, 12, None, 2400 * SECOND_US),
        (31, "U19", 1, 8, None, 1800_500_000),
    ]


def test_longer_bibs_require_custom_bib_pattern(spark, stages, maps):
    parsed_rows = result_sheets.read_result_sheets(
        book(spark, "results", TIMING_SHEET), maps, Rules(bib_pattern="[0-9]{4}")
    )
    assert collect_sorted(result_sheets.stage_results(parsed_rows, stages), "bib") == [
        (1000,)
    ]


def test_invalid_timing_sheets_are_quarantined(spark, stages, maps, store):
    rider_row = [1, 1, "L", "F", 3, "0:10:00"]
    sheets = [
        [[""]],
        [*[[]] * 10, HEADER, ["Men"], rider_row],
        [HEADER[:-1], ["Men"], rider_row],
        [HEADER, ["Men"], rider_row, [2, 2, "L", "F", 3, "59:30"]],
        [HEADER, [2, 2, "L", "F", 3, "59:30"], ["Men"], rider_row],
    ]
    load.ingest_results(book(spark, "results", *sheets), stages, maps, store)
    expected_problems = ["no_heading", "no_header", "missing_column", "bad_time"]
    assert collect_sorted(store.read("result_quarantine"), "sheet_idx problem") == list(
        enumerate(expected_problems, start=1)
    )
    assert collect_sorted(store.read("stage_results"), "sheet_idx bib") == [(5, 1)]


def test_ingest_schedule_parses_award_matrices_idempotently(spark, stages, maps, store):
    matrix_without_stage_b = [row[:3] for row in worked_race.AWARD_MATRIX]
    for _ in range(2):
        load.ingest_schedule(
            book(spark, "schedule", worked_race.AWARD_MATRIX, matrix_without_stage_b),
            stages,
            maps,
            store,
        )
    assert (
        collect_sorted(
            store.read("award_schedule"), "stage award_type lap place credit"
        )
        == worked_race.SCHEDULE
    )
    assert collect_sorted(
        store.read("schedule_quarantine"), "sheet_idx problem faults"
    ) == [(2, "missing_stage", 1)]


def test_ingest_placings_parses_award_sheets_idempotently(spark, store):
    roster_df = make_df(
        spark,
        schemas.RIDERS_SCHEMA,
        "entry_id bib transponder",
        (1, 4, 55),
        (2, 5, 55),
        (3, None, 56),
        race_id=1,
    )
    placing_rows = [
        [3, "Zeit", place, *rider_ids]
        for place, rider_ids in enumerate(
            [(9, 55), (None, 55), ("?", 56), (None, 57), ()], start=1
        )
    ]
    sheets = [
        [["A_Elite"], [], list(PLACING_HEADERS), *placing_rows],
        [["A"], [], ["position"], *placing_rows],
    ]
    for _ in range(2):
        load.ingest_placings(book(spark, "placings", *sheets), roster_df, store)
    assert collect_sorted(store.read("award_placings"), "place bib") == [
        (1, 9),
        (2, 5),
        (3, None),
    ]
    assert collect_sorted(store.read("unknown_transponders"), "row_no transponder") == [
        (7, 57)
    ]
    assert collect_sorted(
        store.read("placing_quarantine"), "sheet_idx problem faults"
    ) == [
        (1, "unknown_transponder", 1),
        (2, "bad_title", 1),
        (2, "missing_column", 4),
    ]


def test_single_invalid_sheet_blocks_race_reload(spark, stages, maps, store):
    store.replace_table("stage_results", worked_race.make_race_data(spark).results)
    assert load.reload_races(
        book(spark, "results", TIMING_SHEET, [[""]]), stages, maps, store
    ).isEmpty()
    assert store.read("stage_results").count() == len(worked_race.RIDES)
    assert collect_sorted(store.read("result_quarantine"), "problem") == [
        ("no_heading",)
    ]

    for _ in range(2):
        load.reload_races(book(spark, "results", TIMING_SHEET), stages, maps, store)
    assert collect_sorted(store.read("stage_results"), "stage") == [("A",)] * 6
    assert store.read("result_quarantine").isEmpty()


def test_select_rename_raises_on_missing_column(spark):
    with pytest.raises(AnalysisException):
        columns.select_rename(spark.range(1), {"Anz.Rd.": "laps"})
