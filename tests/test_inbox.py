"""Test inbox ingestion against an on-disk directory with synthetic invalid files of each kind."""

import io
import zipfile

import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    configured,
    collect_sorted,
    shuffled_columns,
)
from tests.xlsx import build_workbook
from velotally.jobs import load, rosters
from velotally.schemas import FILE_KEYS, RACE_KEYS
from velotally.sources.inbox import Inbox
from velotally.sources.roster_exports import EXPORT_FIELDS, scan_exports
from velotally.sources.workbook_scan import scan_uploads


def make_corrupt_lzma() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as zip_file:
        zip_file.writestr("_rels/.rels", "<Relationships/>" * 50)
    return buffer.getvalue()[:45] + b"\xff" * 12 + buffer.getvalue()[57:]


@pytest.fixture
def inbox(spark, tmp_path):
    files = {
        "1_results_1_100_a.xlsx": build_workbook([["draft"]]),
        "1_results_2_200_a.xlsx": b"",
        "1_results_3_100_b.xlsx": make_corrupt_lzma(),
        "late/1_results_4_100_c.xlsx": build_workbook([["final"]]),
        "1_csv_5_100_riders.csv": b"superseded",
        "1_csv_6_200_riders.csv": ",".join(EXPORT_FIELDS).encode(),
        "late/Stage 1.xlsx": build_workbook([["whose?"]]),
        "late/.draft": b"",
    }
    (tmp_path / "in/late").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    return Inbox(spark, str(tmp_path / "in"))


def test_reports_empty_corrupt_and_misplaced_files(inbox, store):
    load.ingest_cells(
        rosters.get_latest_files(inbox.uploads, FILE_KEYS, load.UPLOAD_ORDER), store
    )
    assert collect_sorted(store.read("workbook_cells"), "cell_text") == [("final",)]
    errors = collect_sorted(store.read("unreadable_workbooks"), "upload_id error")
    assert {upload_id: error.split(":")[0] for upload_id, error in errors} == {
        2: "BadZipFile",
        3: "LZMAError",
    }
    assert [path.split("/in/")[1] for path, _ in collect_sorted(inbox.misplaced)] == [
        "late/Stage 1.xlsx"
    ]


def test_reads_only_latest_files_without_shuffling_content(spark, inbox, tmp_path):
    for path in (tmp_path / "in").rglob("*.*"):
        if "_6_" not in path.name:
            path.unlink()
    with configured(spark, NO_BROADCAST_CONF):
        records_df = scan_exports(
            rosters.get_latest_files(inbox.exports, RACE_KEYS, rosters.EXPORT_ORDER)
        )
        cells_df = scan_uploads(
            rosters.get_latest_files(inbox.uploads, FILE_KEYS, load.UPLOAD_ORDER)
        )
        shuffled_cols = set().union(
            *shuffled_columns(records_df), *shuffled_columns(cells_df)
        )
        assert "path" in shuffled_cols and not shuffled_cols & {"content", "text"}
        assert collect_sorted(records_df, "export_id problem") == [(6, None)]
