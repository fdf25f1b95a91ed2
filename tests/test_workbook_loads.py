"""Test the xlsx ingestion jobs against reference SQL over independently parsed cells."""

import pytest
from pyspark.sql.types import StructType

from tests.support import arrow_table, assert_tables_equal, open_duckdb
from tests.xlsx import parse_cells_with_regex
from velotally import schemas
from velotally.plans.definitions import definition
from velotally.plans.live.queries import stream_workbook_uploads
from velotally.plans.publishing.queries import interim_race_load, workbooks_to_standings
from velotally.plans.sheets.queries import (
    award_sheet_titles,
    ingest_race_workbooks,
    recover_rejected_sheets,
    scan_workbook_cells,
)
from velotally.plans.sheets.steps import workbook_cell_scan
from velotally.plans.upkeep.queries import consolidate_archive

LATEST_UPLOAD_FILTER = """QUALIFY row_number() OVER (
    PARTITION BY race_id, file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1"""
LOAD_JOB_BY_TABLE = {
    "stage_results": "ingest_results",
    "award_schedule": "ingest_schedule",
    "award_placings": "ingest_placings",
}


@pytest.fixture
def database(archive):
    return register_upload_cells(open_duckdb(archive))


def register_upload_cells(database):
    """Register the cells of all uploads and rebuild ``sheet_cells`` from the latest uploads."""
    schema = StructType(
        [schemas.WORKBOOK_FILES_SCHEMA["upload_id"], *schemas.SHEET_CELLS_SCHEMA[3:]]
    )
    uploads = database.sql("SELECT upload_id, content FROM workbook_files").fetchall()
    cells = [
        dict(zip(schema.names, (upload_id, *cell)))
        for upload_id, content in uploads
        for cell in parse_cells_with_regex(content)
    ]
    database.register("upload_cells", arrow_table(schema, cells))
    database.execute(f"CREATE TABLE used AS FROM workbook_files {LATEST_UPLOAD_FILTER}")
    columns = ", ".join(schemas.SHEET_CELLS_SCHEMA.names)
    replace_table(
        database,
        "sheet_cells",
        f"SELECT {columns} FROM upload_cells JOIN used USING (upload_id)",
    )
    return database


def replace_table(database, table: str, query: str) -> None:
    rows = database.sql(query).to_arrow_table()
    database.execute(f"DROP VIEW IF EXISTS {table}")
    database.register(table, rows)


def run_reference_load(database, in_progress: bool = False) -> None:
    membership_op, join_type = ("NOT IN", "SEMI") if in_progress else ("IN", "ANTI")
    replace_table(database, "riders", definition("ingest_roster_csv"))
    replace_table(
        database,
        "outcomes",
        f"""
        SELECT race_id, CASE
            WHEN bool_or(upload_id NOT IN (SELECT upload_id FROM upload_cells)) THEN 'unreadable'
            WHEN NOT list_has_all(list(book_kind), ['schedule', 'placings']) OR race_id {membership_op} (
                SELECT race_id FROM race_stages
                {join_type} JOIN (FROM used WHERE book_kind = 'results') USING (race_id, file_name)
            ) THEN 'missing_file'
            WHEN race_id NOT IN (SELECT race_id FROM riders) THEN 'no_roster'
            WHEN race_id IN (SELECT race_id FROM ({definition("validate_result_sheets")}))
              OR race_id IN (SELECT race_id FROM ({definition("validate_award_sheets")}))
            THEN 'invalid' ELSE 'loaded' END AS outcome
        FROM used GROUP BY race_id
        """,
    )
    for table, job_name in LOAD_JOB_BY_TABLE.items():
        loaded_races = "(FROM outcomes WHERE outcome = 'loaded')"
        replace_table(
            database,
            table,
            f"FROM ({definition(job_name)}) SEMI JOIN {loaded_races} USING (race_id)",
        )


def test_scans_cells_of_all_uploads(spark, archive, database):
    assert_tables_equal(
        scan_workbook_cells(spark, archive),
        database.sql("FROM upload_cells").to_arrow_table(),
    )


def test_scans_cells_of_latest_uploads(spark, archive, database):
    assert_tables_equal(
        workbook_cell_scan(spark, archive),
        database.sql("FROM sheet_cells").to_arrow_table(),
    )


def test_extracts_titles_of_all_award_sheets(spark, archive, database):
    expected_sql = """
        SELECT race_id, file_name, sheet_idx, upload_id,
               max(cell_text) FILTER (row_no = 1 AND col_no = 1 AND trim(cell_text) <> '') AS title
        FROM upload_cells JOIN workbook_files USING (upload_id)
        WHERE book_kind <> 'results' GROUP BY ALL"""
    assert_tables_equal(
        award_sheet_titles(spark, archive), database.sql(expected_sql).to_arrow_table()
    )


def test_recovered_sheets_match_sheets_with_standard_headers(spark, archive):
    database = open_duckdb(archive)
    sheet_keys = "race_id, file_name, sheet_idx"
    replace_table(database, "quarantined", definition("validate_result_sheets"))
    normalized_text = (
        "coalesce(MAP {'Platz': 'Pos.', 'Runden': 'Anz.Rd.'}[cell_text], cell_text)"
    )
    replace_table(
        database,
        "sheet_cells",
        f"SELECT * REPLACE ({normalized_text} AS cell_text) FROM sheet_cells",
    )
    expected = database.sql(f"""
        SELECT {sheet_keys}, quarantined.problem AS old_problem, still.problem AS new_problem,
               count(bib) AS result_rows, coalesce(sum(place), 0)::BIGINT AS place_sum,
               coalesce(sum(laps), 0)::BIGINT AS laps, coalesce(sum(time_us), 0)::BIGINT AS time_us
        FROM quarantined LEFT JOIN ({definition("validate_result_sheets")}) still USING ({sheet_keys})
        LEFT JOIN (FROM ({definition("ingest_results")}) JOIN race_stages USING (race_id, stage))
            USING ({sheet_keys})
        GROUP BY ALL
        """).to_arrow_table()
    assert 0 < expected["new_problem"].null_count < expected.num_rows
    assert_tables_equal(recover_rejected_sheets(spark, archive), expected)


def test_stream_uses_latest_valid_upload_per_stage(spark, archive, database):
    # Substitute upload_id for race_id so the SQL validates and loads each upload independently.
    database.execute("CREATE TABLE calendar AS FROM race_stages")
    uploads = "(FROM workbook_files WHERE book_kind = 'results')"
    select_as_race = "SELECT * REPLACE (upload_id AS race_id)"
    replace_table(
        database,
        "sheet_cells",
        f"{select_as_race} FROM upload_cells JOIN {uploads} USING (upload_id)",
    )
    replace_table(
        database,
        "race_stages",
        f"{select_as_race} FROM calendar JOIN {uploads} USING (race_id, file_name)",
    )
    expected = database.sql(f"""
        WITH in_force AS (
            FROM {uploads}
            WHERE upload_id IN (SELECT upload_id FROM upload_cells)
              AND upload_id NOT IN (SELECT race_id FROM ({definition("validate_result_sheets")}))
            {LATEST_UPLOAD_FILTER}
        )
        SELECT c.race_id, c.stage, upload_id, count(bib) AS result_rows,
               count(status) AS non_finishers, coalesce(sum(time_us), 0)::BIGINT AS time_us
        FROM calendar c JOIN in_force USING (race_id, file_name)
        LEFT JOIN ({definition("ingest_results")}) r ON r.race_id = upload_id AND r.stage = c.stage
        GROUP BY ALL
        """)
    assert_tables_equal(
        stream_workbook_uploads(spark, archive), expected.to_arrow_table()
    )
