"""Tests for grouping sheet cells into rows."""

from tests.support import collect_sorted, sheet_cells, shuffled_columns, make_table_df
from velotally.operators import grid


def test_drops_duplicate_and_blank_cells_and_adds_title_in_one_shuffle(spark):
    cells = make_table_df(
        spark, "sheet_cells", 2 * sheet_cells("results", [["T"], [" "], [1, "b"]])
    )
    rows = grid.with_title(grid.group_cells_by_row(cells))
    assert len(shuffled_columns(rows)) == 1
    assert collect_sorted(rows, "row_no title cells") == [
        (1, "T", {1: "T"}),
        (2, "T", {}),
        (3, "T", {1: "1", 2: "b"}),
    ]
