"""Helpers for building small test tables and comparing DataFrames with DuckDB results."""

import io
import os
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velotally.operators.ordered import SLICE_ROWS
from velotally.plans.definitions import definition
from velotally.sources.archive import TABLE_SCHEMAS

SECOND_US = 1_000_000
# Lower the per-task row limit so that even small groups are split into slices.
SMALL_SLICES_CONF = {SLICE_ROWS: "3"}
# Disable automatic broadcast joins to get the plans that large tables would use.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    columns: str,
    *rows: tuple,
    **defaults,
) -> DataFrame:
    """Build a DataFrame with ``columns`` from ``rows``; other columns use ``defaults`` or null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]
    return spark.createDataFrame(arrow_table(schema, records), schema)


def collect_sorted(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns.split()).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def open_duckdb(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet'")
    return connection


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.13g}") if isinstance(value, float) else value


def _normalise_table(table: pa.Table) -> tuple[list[str], Counter]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    dtypes = [
        "nested" if pa.types.is_nested(column.type) else column.type
        for column in columns
    ]
    values = (map(_to_hashable, column.to_pylist()) for column in columns)
    return (
        [f"{name} {dtype}" for name, dtype in zip(table.column_names, dtypes)],
        Counter(zip(*values)),
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, as do the rows, counting duplicates."""
    (columns, rows), (expected_columns, expected_rows) = (
        _normalise_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} are not {expected_columns}"
    extra = list(rows - expected_rows)
    missing = list(expected_rows - rows)
    message = f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    assert not extra and not missing, message


def sheet_cells(book_kind: str, rows: list[list], **sheet_fields) -> list[dict]:
    """Build one sheet's cell records from rows of values. ``HH:MM:SS.mmm`` becomes a time cell."""
    sheet_fields = {
        "race_id": 1,
        "file_name": f"{book_kind}.xlsx",
        "sheet_idx": 1,
        "sheet_name": "Tab",
        **sheet_fields,
    }

    def infer_cell_kind(text: str) -> str:
        if re.fullmatch(r"\d\d:\d\d:\d\d\.\d{3}", text):
            return "time"
        return "number" if text.isdigit() else "text"

    return [
        {
            **sheet_fields,
            "book_kind": book_kind,
            "row_no": row_no,
            "col_no": col_no,
            "cell_text": str(text),
            "cell_kind": infer_cell_kind(str(text)),
        }
        for row_no, row in enumerate(rows, start=1)
        for col_no, text in enumerate(row, start=1)
        if text is not None
    ]


def make_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named archive table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def expected(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the named query's SQL definition in DuckDB and return the result."""
    return connection.sql(definition(name)).to_arrow_table()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override the Spark session config and restore it on exit."""
    original_conf = spark.conf.getAll
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in settings:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]
