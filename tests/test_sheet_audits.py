"""Tests for sheet audits, using synthetic sheets and hand-computed expected findings."""

import pytest

from tests.support import make_df, collect_sorted, sheet_cells, make_table_df
from velotally import schemas
from velotally.analysis import sheet_audits


@pytest.fixture(scope="module")
def maps(spark):
    rows = [("results", "Men"), ("schedule", "Elite race"), ("roster", "Amateur")]
    return make_df(
        spark, schemas.CATEGORY_MAPS_SCHEMA, "map_name label", *rows, category="Elite"
    )


def test_skipped_row_is_reported_once_with_first_matching_reason(spark, maps):
    sheet = [
        ["Pos.", "Nr."],
        [1, 1000],
        ["Men"],
        [1, 7],
        [2, " 1001"],
        [3, "8 "],
        [4, "nine"],
    ]
    unlisted_cells = sheet_cells("results", [[1, 1002]], file_name="copy.xlsx")
    cells_df = make_table_df(
        spark, "sheet_cells", 2 * sheet_cells("results", sheet) + unlisted_cells
    )
    stages_df = make_df(
        spark,
        schemas.RACE_STAGES_SCHEMA,
        "stage file_name",
        ("A", "results.xlsx"),
        race_id=1,
    )
    skipped_df = sheet_audits.skipped_result_rows(cells_df, stages_df, maps)
    assert collect_sorted(skipped_df, "file_name row_no bib_text reason") == [
        ("copy.xlsx", 1, "1002", "unlisted_file"),
        ("results.xlsx", 2, "1000", "no_heading_above"),
        ("results.xlsx", 5, " 1001", "long_bib"),
        ("results.xlsx", 6, "8 ", "padded_bib"),
    ]


def test_header_profile_counts_non_blank_cells_below_header_in_any_column(spark):
    standard_sheet = [
        ["Title"],
        ["Pos.", "Nr.", "Time"],
        [1, 7, "01:00:00.000"],
        ["DNF", 8, " "],
    ]
    shifted_sheet = [["Pos.", "Nr.", None, "Time"], [1, 9, "note", "1:00:00"]]
    late_header_sheet = [[]] * 10 + [["Pos.", "Nr.", "Club"], [1, 5, "Alpha"]]
    cells = [
        cell
        for race_id, rows in [
            (1, standard_sheet),
            (1, standard_sheet),
            (2, shifted_sheet),
            (3, late_header_sheet),
        ]
        for cell in sheet_cells("results", rows, race_id=race_id)
    ]
    profile_df = sheet_audits.result_header_profile(
        make_table_df(spark, "sheet_cells", cells)
    )
    columns = (
        "header sheets races first_col last_col text_cells number_cells time_cells"
    )
    assert collect_sorted(profile_df, columns) == [
        ("Nr.", 2, 2, 2, 2, 0, 3, 0),
        ("Pos.", 2, 2, 1, 1, 1, 2, 0),
        ("Time", 2, 2, 3, 4, 1, 0, 1),
    ]


def test_label_is_unmapped_when_missing_from_its_own_map(spark, maps):
    sheet = [
        ["Title"],
        [1, 1],
        ["Men"],
        [1, 2],
        ["DNF"],
        [2, 3],
        ["Mne"],
        [1, 4],
        ["Jury"],
    ]
    cells = [
        *sheet_cells("results", sheet),
        *sheet_cells("results", sheet, race_id=2),
        *sheet_cells("schedule", [["Elite race"]]),
        *sheet_cells("schedule", [["Men"]], sheet_idx=2),
    ]
    rider_classes = enumerate(["Amateur", "Pro", "Pro", " ", None])
    roster_df = make_df(
        spark, schemas.RIDERS_SCHEMA, "entry_id rider_class", *rider_classes, race_id=1
    )
    unmapped_df = sheet_audits.unmapped_labels(
        make_table_df(spark, "sheet_cells", cells), roster_df, maps
    )
    assert collect_sorted(unmapped_df, "map_name label uses races") == [
        ("results", "Mne", 2, 2),
        ("roster", "Pro", 2, 1),
        ("schedule", "Men", 1, 1),
    ]
