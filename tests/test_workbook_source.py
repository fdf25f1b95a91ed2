"""Tests for the workbook inbox data source. The corrupt and misplaced files are synthetic."""

import json
import os
from functools import partial

import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    configured,
    get_physical_plan,
    collect_sorted,
)
from tests.xlsx import build_workbook_from_xml, build_workbook
from velotally.sources.inbox import Inbox
from velotally.sources.workbook_scan import scan_uploads
from velotally.sources.workbook_source import (
    MISPLACED_ERROR,
    WorkbookSource,
    _WorkbookPushdownReader,
    scan_inbox,
    stream_inbox,
)
from velotally.streaming.sink import StreamingJob

VALID_ROW_XML = '<row r="1"><c r="A1"><v>1</v></c></row>'


@pytest.fixture
def folder(tmp_path):
    files = {
        "1/results/Ziel ü.xlsx": build_workbook([["first"]], [["second"]], [["third"]]),
        "2_schedule_7_100_a%2Fb.xlsx": build_workbook([["plan"]]),
        "3/results/half.xlsx": build_workbook_from_xml(
            {"Sound": VALID_ROW_XML, "Broken": "<row"}
        ),
        "4/results/empty.xlsx": b"",
        "4/csv/riders.csv": b"no workbook",
        "99999999999999999999/results/far.xlsx": b"",
        "stray.xlsx": build_workbook([["whose?"]]),
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return tmp_path / "in"


def test_source_matches_upload_scan_and_reports_misplaced_files(spark, folder):
    source_df = scan_inbox(spark, str(folder))
    expected_df = scan_uploads(Inbox(spark, str(folder)).uploads)
    assert_tables_equal(
        source_df.dropna(subset="race_id").select(*expected_df.columns), expected_df
    )
    assert (
        collect_sorted(source_df.filter("race_id IS NULL"), "error")
        == [(MISPLACED_ERROR,)] * 2
    )


def test_large_workbook_is_split_into_one_partition_per_sheet(spark, folder):
    spark.dataSource.register(WorkbookSource)
    for partition_bytes, expected_partitions in ((10, 3), (10**9, 1)):
        cells = (
            spark.read.format("workbooks")
            .option("partitionBytes", partition_bytes)
            .load(folder.as_uri())
        )
        with_partition_id = cells.withColumn("task", F.spark_partition_id()).filter(
            "race_id = 1"
        )
        rows = collect_sorted(with_partition_id, "sheet_idx cell_text task")
        assert [row[:2] for row in rows] == [(1, "first"), (2, "second"), (3, "third")]
        assert len({partition_id for *_, partition_id in rows}) == expected_partitions


def test_pushed_filters_prune_files_and_sheets_before_parsing(folder):
    reader = _WorkbookPushdownReader({"path": f"file:{folder}"})
    sheet_filter = api.EqualTo(("sheet_name",), "Sound")
    cell_filter = api.EqualTo(("row_no",), 1)
    file_filters = [
        api.In(("race_id",), (1, 3)),
        api.StringEndsWith(("file_name",), "f.xlsx"),
    ]
    assert list(reader.pushFilters([*file_filters, sheet_filter, cell_filter])) == [
        sheet_filter,
        cell_filter,
    ]
    (partition,) = reader.partitions()
    assert [file["file_name"] for file, _ in partition.parts] == ["half.xlsx"]
    (batch,) = reader.read(partition)
    assert batch.select(["cell_text", "error"]).to_pylist() == [
        {"cell_text": "1", "error": None}
    ]


def test_spark_pushes_filters_down_to_source(spark, folder):
    spark.dataSource.register(WorkbookSource)
    with configured(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        cells = (
            spark.read.format("workbooks")
            .option("pushdown", True)
            .load(folder.as_uri())
        )
        filtered_df = cells.filter("race_id = 2")
        assert "EqualTo(race_id,2)" in get_physical_plan(filtered_df)
        assert collect_sorted(filtered_df, "cell_text") == [("plan",)]


def test_pushed_filters_do_not_leak_between_queries(spark, folder):
    cells = scan_inbox(spark, str(folder), "race_id <= 2 AND sheet_idx < 3")
    assert collect_sorted(cells.filter("race_id = 2"), "file_name cell_text") == [
        ("a/b.xlsx", "plan")
    ]
    assert collect_sorted(cells, "cell_text") == [("first",), ("plan",), ("second",)]


def test_stream_reads_each_file_version_once_in_bounded_batches(spark, folder, store):
    read_stream = partial(
        stream_inbox, spark, folder, bookKind="results", maxBytesPerTrigger=1500
    )
    job = StreamingJob(
        "cells", read_stream, lambda batch, commit: commit.append("cells", batch)
    )
    job.start(store).awaitTermination()
    assert store.version > 1
    assert_tables_equal(
        store.read("cells"),
        scan_inbox(spark, str(folder), "NOT book_kind <=> 'schedule'"),
    )

    version_before = store.version
    count_before = store.read("cells").count()
    (folder / "4/results/empty.xlsx").write_bytes(build_workbook([["mended"]]))
    os.utime(folder / "4/results/empty.xlsx", (0, 0))
    job.start(store).awaitTermination()
    assert (store.version, store.read("cells").count()) == (
        version_before + 1,
        count_before + 1,
    )
    journal_entry = json.loads(
        store.folder.read_text(f"_streams/cells/journal/{version_before:08d}.json")
    )
    assert [file["file_name"] for file in journal_entry] == ["empty.xlsx"]
