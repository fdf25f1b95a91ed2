"""Tests for registration exports. All personal data and file corruption are synthetic."""

import json
from datetime import UTC, datetime

from tests.support import (
    assert_tables_equal,
    expected,
    make_df,
    open_duckdb,
    collect_sorted,
)
from velotally import schemas
from velotally.jobs import rosters
from velotally.sources import inbox, roster_exports
from velotally.sources.archive import read_table
from velotally.sources.task_files import read_range_content

HEADER = ",".join(roster_exports.EXPORT_FIELDS)


def exports(spark, file_format, *contents):
    metadata = {
        "race_id": 1,
        "file_name": "list",
        "exported_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    return make_df(
        spark,
        schemas.ROSTER_FILES_SCHEMA,
        "export_id content",
        *enumerate(contents),
        file_format=file_format,
        **metadata,
    )


def test_csv_scan_preserves_exact_field_text(spark):
    long_name = 'x""\n' * 50_000
    lines = [
        '"a""","""""","""b",,,,,,,,1,,',
        '" a\r\n,b ",c\\,"",,,,,,,,x,,',
        "",
        "short",
        f'"{long_name}",,,,,,,,,,03,,',
        "a\uffffb,\ufffe1,\uffff,,,,,,,,4,,",
    ]
    scanned_df = roster_exports.roster_csv_scan(
        exports(spark, "csv", "\r\n".join(["\ufeff" + HEADER, *lines]))
    )
    valid_df = roster_exports.get_valid_records(scanned_df)
    assert collect_sorted(valid_df, "record_no first_name last_name team bib") == [
        (1, 'a"', '""', '"b', 1),
        (2, " a\r\n,b ", "c\\", None, None),
        (5, long_name.replace('""', '"'), None, None, 3),
        (6, "a\uffffb", "\ufffe1", "\uffff", 4),
    ]
    assert collect_sorted(
        roster_exports.get_rejects(scanned_df), "record_no problem"
    ) == [(3, "malformed_record"), (4, "malformed_record")]


def test_csv_export_requires_exact_header_on_first_line(spark):
    files_df = exports(
        spark,
        "csv",
        HEADER,
        HEADER.replace(",", ";"),
        "\n" + HEADER,
        HEADER + ",more",
        "",
    )
    scanned_df = roster_exports.roster_csv_scan(files_df)
    assert collect_sorted(scanned_df, "export_id problem") == [
        (0, None),
        *((export_id, "bad_header") for export_id in range(1, 5)),
    ]


def test_json_export_requires_single_array_of_objects(spark):
    valid_json = json.dumps(
        [
            {
                "id": "7",
                "startnummer": 2,
                "transpondernummer": 2.0,
                "lizenz": "",
                "paid": {"sum": 1},
            }
        ]
    )
    invalid_payloads = [
        '{"id": 1}',
        valid_json[:-1],
        valid_json + "]",
        valid_json + ',"x":1',
        valid_json + ',"x":[]',
        valid_json + ',"complete":true}]',
        "[1]",
        "[null]",
        "null",
        "[{'id': 1}]",
        "",
    ]
    scanned_df = roster_exports.roster_json_scan(
        exports(spark, "json", valid_json, " []\n", *invalid_payloads)
    )
    assert collect_sorted(
        roster_exports.get_accepted_exports(scanned_df), "export_id"
    ) == [(0,), (1,)]
    assert collect_sorted(
        roster_exports.get_valid_records(scanned_df), "entry_id bib transponder licence"
    ) == [(7, 2, None, None)]
    assert roster_exports.get_rejects(scanned_df).count() == len(invalid_payloads)


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "1" / "csv").mkdir(parents=True)
    (tmp_path / "1" / "csv" / "list.csv").write_bytes(
        f"{HEADER}\nJörg,,,,,,,,,,1,1,1".encode("latin-1")
    )
    scanned_df = roster_exports.scan_exports(inbox.Inbox(spark, str(tmp_path)).exports)
    assert collect_sorted(scanned_df, "problem") == [("not_utf8",)]


def test_new_export_replaces_roster_unless_rejected(spark, store):
    category_maps_df = make_df(
        spark,
        schemas.CATEGORY_MAPS_SCHEMA,
        "map_name label category",
        ("roster", "Men", "Elite"),
    )

    def ingest_and_collect(content):
        rosters.ingest_roster(exports(spark, "csv", content), category_maps_df, store)
        return (
            collect_sorted(store.read("riders"), "bib category"),
            collect_sorted(store.read("roster_quarantine"), "problem"),
        )

    assert ingest_and_collect(f"{HEADER}\n,,,,,Men,,,,,1,,\n,,,,,men,,,,,2,,") == (
        [(1, "Elite"), (2, "men")],
        [],
    )
    assert ingest_and_collect("a;b") == ([(1, "Elite"), (2, "men")], [("bad_header",)])
    assert ingest_and_collect(f"{HEADER}\n,,,,,,,,,,3,,") == ([(3, None)], [])


def test_upsert_exports_is_idempotent_and_order_independent(
    spark, awkward_archive, store
):
    files_df = read_table(spark, awkward_archive, "roster_files")
    for file_index in (2, 0, 2, 1):
        rosters.upsert_exports(
            files_df.filter(files_df.file_name.contains(f"[{file_index}]")), store
        )
    assert_tables_equal(
        rosters.roster_entries(store),
        expected(open_duckdb(awkward_archive), "upsert_roster_exports"),
    )


def test_inbox_round_trips_file_names_with_special_characters(
    spark, awkward_archive, tmp_path
):
    files_df = read_table(spark, awkward_archive, "roster_files")
    files_df = files_df.union(exports(spark, "csv", "text").replace("list", "ü" * 120))
    inbox.restore_exports(files_df, str(tmp_path / "in 100% ü"))
    listing_df = inbox.Inbox(spark, str(tmp_path / "in 100% ü")).exports
    assert_tables_equal(
        read_range_content(listing_df).select(*files_df.columns), files_df
    )
