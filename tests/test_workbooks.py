"""Tests for reading and writing xlsx files. The corrupt files are synthetic."""

import re
import zipfile
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from tests import worked_race
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted,
    sheet_cells,
    make_table_df,
)
from tests.xlsx import build_workbook_from_xml, build_workbook
from velotally import schemas
from velotally.jobs import load, reports
from velotally.operators import placing_sheets
from velotally.operators.grid import cell
from velotally.operators.standings import individual_standings
from velotally.sources.workbook_scan import scan_cells, workbook_cells


def test_string_cells_are_preserved_exactly():
    shared_strings = (
        "<si><r><t>ri</t></r><r><t> ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows = (
        '<row r="2"><c r="AB2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c s="1"/>'
        '<c t="inlineStr"><is><t>a_x000D_&amp;_x005F_x0041_</t></is></c></row>'
        '<row><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>2.0</v></c><c t="e"><v>#N/A</v></c></row>'
    )
    assert list(
        workbook_cells(
            build_workbook_from_xml({"Ä b": rows, "Empty": ""}, shared_strings)
        )
    ) == [
        (1, "Ä b", 2, 28, "ri ch ", "text"),
        (1, "Ä b", 2, 29, "", "text"),
        (1, "Ä b", 2, 31, "a\r&_x0041_", "text"),
        (1, "Ä b", 3, 1, "1", "text"),
        (1, "Ä b", 3, 2, "2.0", "text"),
        (1, "Ä b", 3, 3, "#N/A", "text"),
        (2, "Empty", 1, 1, None, "text"),
    ]


@pytest.mark.parametrize(
    ("number_format", "stored", "wanted"),
    [
        (0, "12.0", ("12", "number")),
        (0, "1.2E3", ("1200", "number")),
        (0, "-2.50", ("-2.50", "number")),
        (0, "90000000000000001", ("90000000000000001", "number")),
        (14, "45000", ("45000", "number")),
        (21, "0.5", ("12:00:00.000", "time")),
        (22, "45000.25", ("06:00:00.000", "time")),
        (46, "0.9999999999", ("00:00:00.000", "time")),
        ("[h]:mm", "2.7788194444444445E-2", ("00:40:00.900", "time")),
        ("MM:SS.0", "0", ("00:00:00.000", "time")),
        ("0.0 &quot;km/h&quot;", "41.5", ("41.5", "number")),
        ("[White]0\\s", "3", ("3", "number")),
    ],
)
def test_numeric_cells_are_parsed_by_number_format(number_format, stored, wanted):
    is_custom = isinstance(number_format, str)
    styles = (
        f'<numFmts><numFmt numFmtId="164" formatCode="{number_format}"/></numFmts>'
        f'<cellXfs><xf/><xf numFmtId="{164 if is_custom else number_format}"/></cellXfs>'
    )
    content = build_workbook_from_xml(
        {"Tab": f'<row><c s="1"><v>{stored}</v></c></row>'}, styles=styles
    )
    assert [parsed_cell[4:] for parsed_cell in workbook_cells(content)] == [wanted]


def test_partially_or_fully_corrupt_workbook_yields_no_cells(spark, store):
    valid_file = build_workbook([["a"]])
    valid_row = "<row><c><v>1</v></c></row>"
    corrupt_files = [
        b"",
        valid_file[:-30],
        build_workbook_from_xml({"A": valid_row, "B": "<row>"}),
        build_workbook_from_xml({"A": valid_row + '<row><c t="s"><v>4</v></c></row>'}),
    ]
    uploads = make_df(
        spark,
        schemas.WORKBOOK_FILES_SCHEMA,
        "upload_id content",
        *enumerate([*corrupt_files, valid_file]),
    )
    load.ingest_cells(uploads, store)
    assert collect_sorted(store.read("workbook_cells"), "upload_id cell_text") == [
        (4, "a")
    ]
    assert collect_sorted(store.read("unreadable_workbooks"), "upload_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_filled_template_round_trips_to_source_schedule(spark, store):
    stages = make_df(
        spark, schemas.RACE_STAGES_SCHEMA, "stage", ("A",), ("B",), race_id=1
    )
    category_maps = make_df(
        spark,
        schemas.CATEGORY_MAPS_SCHEMA,
        "map_name label category",
        ("schedule", "Elite race", "Elite"),
    )
    matrix = make_table_df(
        spark, "sheet_cells", sheet_cells("schedule", worked_race.AWARD_MATRIX)
    )
    reports.publish_templates(
        matrix, stages, category_maps.replace("Elite", "Old name"), store
    )
    folder = reports.publish_templates(matrix, stages, category_maps, store)
    files = spark.read.format("binaryFile").load(f"{folder}/1")

    cells = scan_cells(files.withColumnRenamed("path", "file_name"), ["file_name"])
    template_cells = cells.withColumns(
        {"race_id": F.lit(1), "book_kind": F.lit("placings")}
    )
    bib_cells = template_cells.filter("row_no > 3 AND col_no = 3").withColumn(
        "col_no", F.lit(4)
    )
    rows = placing_sheets.read_placing_sheets(
        template_cells.union(bib_cells), make_table_df(spark, "riders", [])
    )
    loaded = collect_sorted(
        placing_sheets.award_placings(rows), "stage award_type lap place category"
    )
    assert loaded == [(*place[:4], "Elite") for place in worked_race.SCHEDULE]


def test_publish_atomically_replaces_only_included_races(spark, store):
    one_race_df = individual_standings(worked_race.make_race_data(spark)).filter(
        "pos = 1"
    )
    two_races_df = one_race_df.union(one_race_df.withColumn("race_id", F.lit(2)))
    reports.publish_csv(two_races_df, two_races_df, store)
    reports.publish_csv(
        one_race_df.withColumn("category", F.lit("Renamed")), one_race_df, store
    )
    with pytest.raises(Exception, match="stopped"):
        reports.publish_csv(
            two_races_df.withColumn("bib", F.raise_error("stopped").cast("long")),
            two_races_df,
            store,
        )
    records = reports.read_published_csv(store)
    assert collect_sorted(records, "race_id category bib") == [
        (1, "Renamed", 7),
        (2, "Elite", 7),
    ]
    assert "Window" not in get_physical_plan(records)
    for race_id, category in ((1, "Renamed"), (2, "Elite")):
        folder = Path(
            store.folder.read_text(f"{race_id}/csv.txt").strip().removeprefix("file:")
        )
        assert [path.name for path in folder.iterdir()] == [f"category={category}"]
