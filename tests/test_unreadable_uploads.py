"""Tests for filtering corrupt workbooks out of a scan."""

from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    collect_sorted,
    shuffled_columns,
)
from velotally.sources.workbook_scan import split_unreadable


def test_corrupt_uploads_are_dropped_without_shuffling_cells(spark):
    # Synthetic scan in which the second upload is truncated after its first cell.
    scanned_df = spark.sql(
        """SELECT id DIV 2 AS upload_id, 1L AS race_id, 'a.xlsx' AS file_name,
                  'results' AS book_kind, timestamp_seconds(0) AS uploaded_at, 1 AS sheet_idx,
                  'Tab' AS sheet_name, int(id) AS row_no, 1 AS col_no, string(id) AS cell_text,
                  'text' AS cell_kind, if(id = 3, 'cut short', NULL) AS error FROM range(4)"""
    )
    with configured(spark, NO_BROADCAST_CONF):
        cells_df, unreadable_df = split_unreadable(scanned_df)
        assert not shuffled_columns(cells_df)
        assert collect_sorted(cells_df, "upload_id cell_text") == [(0, "0"), (0, "1")]
        assert collect_sorted(unreadable_df, "upload_id error") == [(1, "cut short")]
