"""Test the shuffle cost of replicating a workbook's cells to each daily run that uses it."""

from datetime import UTC, date, datetime

from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    make_df,
    collect_sorted,
    shuffled_columns,
)
from velotally.jobs import interim, load


def test_expands_cells_to_runs_without_shuffle(spark):
    uploads_schema = "race_id long, file_name string, path string, upload_id long, uploaded_at timestamp"
    upload = 1, "a.xlsx", "/a.xlsx", 7, datetime(2024, 6, 1, tzinfo=UTC)
    uploads_df = make_df(
        spark, uploads_schema, "race_id file_name path upload_id uploaded_at", upload
    )
    run_rows = ((date(2024, 6, day), day) for day in (1, 2))
    runs_df = make_df(
        spark,
        "race_id long, run_day date, run long",
        "run_day run",
        *run_rows,
        race_id=1
    )
    with configured(spark, NO_BROADCAST_CONF):
        latest_df, file_runs_df = interim._latest_files_per_run(
            uploads_df, runs_df, ["file_name"], load.UPLOAD_ORDER
        )
        cell = 1, latest_df.first().upload_id, "Pos."
        cells_df = spark.createDataFrame(
            [cell], "race_id long, upload_id long, cell_text string"
        )
        expanded_df = interim._expand_to_runs(cells_df, file_runs_df, ["upload_id"])
        assert not shuffled_columns(expanded_df)
        assert collect_sorted(expanded_df, "race_id cell_text") == [
            (1, "Pos."),
            (2, "Pos."),
        ]
