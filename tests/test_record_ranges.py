"""Test splitting large exports across tasks. Rider data and file corruption are synthetic."""

import json
import random
from itertools import chain, islice, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, collect_sorted
from velotally.sources.inbox import Inbox
from velotally.sources.record_ranges import iter_json_object_spans, plan_csv_ranges
from velotally.sources.roster_exports import EXPORT_FIELDS, scan_exports
from velotally.sources.task_files import read_range_content

HEADER = ",".join(EXPORT_FIELDS)
TEAMS = [
    "Plain",
    '"two\nlines"',
    '"say ""hi"",\r\n,""\n"',
    'a"b',
    '"ü' + "\n," * 200 + '"',
]


def make_csv_export(seed: int, suffix: str = "") -> str:
    rng = random.Random(seed)
    lines = (
        f"\ufeffF,L,{rng.choice(TEAMS)},,,,,,,Ja,{bib},,{bib}" for bib in range(60)
    )
    return (
        HEADER
        + "".join(rng.choice(["\n", "\r\n", "\n\n"]) + line for line in lines)
        + suffix
    )


def test_split_scan_matches_unsplit_records_numbering_and_errors(spark, tmp_path):
    riders_json = json.dumps(
        [{"id": i, "last_name": TEAMS[i % 5] + "},{"} for i in range(40)]
    )
    files = {
        "csv/sound": "\ufeff" + make_csv_export(1),
        "csv/ends with a line break": make_csv_export(2, "\n"),
        "csv/never closed": make_csv_export(3, '\n"open' + "\nF,L,,,,,,,,Ja,1,,1" * 40),
        "csv/bad header": "x" + make_csv_export(4),
        "csv/bad byte": make_csv_export(5, "\udcff"),
        "json/sound": f"\ufeff {riders_json}\n",
        "json/nobody": "[" + " " * 400 + "]",
        "json/cut off": riders_json[:-1],
        "json/trailing text": riders_json + "x",
        "json/a number among them": riders_json[:-1] + ", 1]",
        "json/bad byte": riders_json.replace("Plain", "\udcff"),
    }
    for name, text in files.items():
        (tmp_path / "1" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "1" / name).write_bytes(text.encode(errors="surrogateescape"))
    exports_df = Inbox(spark, str(tmp_path)).exports

    unsplit_table = scan_exports(exports_df).toArrow()
    assert len(set(unsplit_table["problem"].to_pylist())) == 5
    assert_tables_equal(scan_exports(exports_df, split_bytes=150), unsplit_table)
    ranges_df = read_range_content(
        plan_csv_ranges(
            exports_df.filter("path LIKE '%csv/sound'"), f"{HEADER}\r?", 150
        )
    )
    assert (
        len(set(collect_sorted(ranges_df.select(F.spark_partition_id().alias("task")))))
        > 4
    )


JSON_OBJECTS = st.lists(
    st.dictionaries(
        st.text(max_size=4),
        st.none()
        | st.booleans()
        | st.floats(-1e20, 1e20)
        | st.text()
        | st.lists(st.just({})),
    )
)


@given(JSON_OBJECTS, st.integers(1, 9), st.data())
def test_finds_json_objects_for_any_block_size_and_detects_truncation(
    objects, block_size, data
):
    text = json.dumps(objects, indent=data.draw(st.sampled_from([None, 1])))

    def get_spans(payload: str) -> list[tuple[int, int]]:
        return list(
            iter_json_object_spans(
                payload[i : i + block_size] for i in range(0, len(payload), block_size)
            )
        )

    assert [json.loads(text[start:end]) for start, end in get_spans(text)] == objects
    with pytest.raises(ValueError):
        get_spans(text[: data.draw(st.integers(0, len(text) - 1))])


def test_unbounded_json_stream_is_split_or_rejected_incrementally():
    assert (
        len(
            list(islice(iter_json_object_spans(chain("[", repeat('{"id": 1},'))), 1000))
        )
        == 1000
    )
    for prefix in ('{"error": ', '[{"id": NaN}', '[{"id": ?'):
        with pytest.raises(ValueError):
            list(iter_json_object_spans(chain([prefix], repeat(',{"id": 1}'))))
