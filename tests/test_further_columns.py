"""Tests for loading extra timing sheet columns that scoring does not require."""

import pytest

from tests.support import SECOND_US, make_df, collect_sorted, sheet_cells, make_table_df
from velotally import Rules, schemas
from velotally.jobs import load
from velotally.operators.result_sheets import RESULT_HEADERS

RIDER_ROW = [1, 7, "Last", "First", 20, "1:00:00"]


def load_sheets(spark, store, column_mapping: dict, *race_ids: int) -> None:
    sheets = {
        1: [
            [*RESULT_HEADERS, "Club", "Club", "Ø", "Best lap"],
            ["Elite"],
            [*RIDER_ROW, " Größe ", "other", "81.50", "00:01:20.900"],
            [*RIDER_ROW, "  ", "other", "1,5", "soon"],
        ],
        2: [
            [*RESULT_HEADERS, "club", "Ø"],
            ["Elite"],
            [*RIDER_ROW, "lower case", "12"],
        ],
    }
    cells = [
        cell
        for race_id in race_ids
        for cell in sheet_cells("results", sheets[race_id], race_id=race_id)
    ]
    stage = {"stage": "A", "file_name": "results.xlsx"}
    load.ingest_results(
        make_table_df(spark, "sheet_cells", cells),
        make_df(spark, schemas.RACE_STAGES_SCHEMA, "race_id", (1,), (2,), **stage),
        make_df(
            spark,
            schemas.CATEGORY_MAPS_SCHEMA,
            "label category",
            ("Elite", "E"),
            map_name="results",
        ),
        store,
        Rules(result_columns=column_mapping),
    )


def test_stored_schema_evolves_with_column_mapping(spark, store):
    first_mapping = {
        "Club": {"name": "problem"},
        "Ø": {"name": "mean", "type": "number"},
        "Best lap": {"name": "best_us", "type": "duration"},
    }
    load_sheets(spark, store, first_mapping, 1, 2)
    assert collect_sorted(
        store.read("stage_results"), "race_id row_no problem mean best_us"
    ) == [
        (1, 3, " Größe ", 81.5, 80 * SECOND_US),
        (1, 4, None, None, None),
        (2, 3, None, 12.0, None),
    ]
    assert collect_sorted(store.read(load.ABSENT_HEADERS_TABLE)) == [
        (2, "Best lap"),
        (2, "Club"),
    ]

    second_mapping = {
        "Club": first_mapping["Club"],
        "Ø": {"name": "mean", "type": "integer"},
    }
    load_sheets(spark, store, second_mapping, 2)
    results = store.read("stage_results")
    assert results.columns == [*schemas.LOADED_RESULTS_SCHEMA.names, "problem", "mean"]
    assert collect_sorted(results, "race_id problem mean") == [
        (1, None, None),
        (1, " Größe ", None),
        (2, None, 12),
    ]

    load_sheets(spark, store, {}, 1, 2)
    assert store.read("stage_results").schema == schemas.LOADED_RESULTS_SCHEMA
    assert (
        store.read("stage_results").count() == 3
        and store.read(load.ABSENT_HEADERS_TABLE).isEmpty()
    )


@pytest.mark.parametrize(
    "column",
    [{"name": "Bib"}, {"name": "club"}, {"name": "a.b"}, {"name": "a", "type": "date"}],
)
def test_rejects_invalid_column_mapping(column):
    with pytest.raises(ValueError):
        Rules(result_columns={"Club": {"name": "club"}, "Other": column})
