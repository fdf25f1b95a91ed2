"""Read cell values from xlsx workbooks (ECMA-376) in parallel.

Spark has no xlsx reader, so tasks unzip each file and stream its cells as Arrow batches. The cells
are interpreted downstream, in DataFrame operators.
"""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice
from string import ascii_uppercase, digits
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from velotally.operators.joins import attach, materialize_lookup
from velotally.parallel import repartition_for_file_io
from velotally.sources.scratch import materialize
from velotally.sources.task_files import Batches, TaskFileSystem, contents

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UPLOAD_COLUMNS = ["upload_id", "race_id", "file_name", "book_kind", "uploaded_at"]

# Session config key and default for the split size, in bytes, when a file is scanned by row.
SHARE_BYTES = "spark.velotally.workbookShareBytes"
_DEFAULT_SHARE_BYTES = "524288"

_BATCH_CELLS, _BATCH_ROWS = 50_000, 5_000
_BLOCK_BYTES = 1 << 16
SCANNED_CELLS_SCHEMA = pa.schema(
    {
        "sheet_idx": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_text": pa.string(),
        "cell_kind": pa.string(),
        "error": pa.string(),
    }
)
_SCANNED_ROWS_SCHEMA = pa.schema(
    {
        "sheet_idx": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.map_(pa.int32(), pa.string()),
        "title": pa.string(),
        "error": pa.string(),
    }
)
# IDs of the built-in xlsx number formats that display hours or seconds.
_TIME_FORMAT_IDS = {18, 19, 20, 21, 22, 45, 46, 47}
# Matches quoted text, escaped characters and bracketed colours or locales in a number format.
_FORMAT_DECORATION_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_ESCAPED_CHAR_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_DAY_MS = 86_400_000
_MAX_POSITION = 2**31 - 1
_COLUMN_NUMBER_BY_LETTER = {
    letter: number for number, letter in enumerate(ascii_uppercase, start=1)
}

# Takes a sheet's index and name, and returns whether to read the sheet.
SheetPredicate = Callable[[int, str], bool]


def scan_cells(
    files_df: DataFrame, keep_columns: Sequence[str], by_row: bool = False
) -> DataFrame:
    """Return one row per non-empty cell, along with the ``keep_columns`` of its file.

    Files are parsed from the ``content`` column if present, and otherwise read from ``path`` by the
    parsing task. A corrupt file yields the cells read so far, followed by a row with an ``error``.
    :func:`read_workbooks` separates those files from the readable ones.

    With ``by_row``, return one record per sheet row instead: ``cells`` maps column numbers to text
    and ``title`` holds the text of A1. This needs no shuffle, since xlsx stores cells in row order.
    In this mode, the sheets of a large file read from ``path`` are split across several tasks.
    """
    scan_schema = _SCANNED_ROWS_SCHEMA if by_row else SCANNED_CELLS_SCHEMA

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            if by_row:
                yield from iter_cell_batches(
                    batch.select(keep_columns),
                    _iter_file_rows(batch),
                    scan_schema,
                    _BATCH_ROWS,
                )
            else:
                yield from iter_cell_batches(
                    batch.select(keep_columns), map(cells_or_error, contents(batch))
                )

    if "content" in files_df.columns:
        input_df = files_df.select(*keep_columns, "content")
    else:
        paths_df = files_df.select(*dict.fromkeys([*keep_columns, "path"]))
        input_df = (
            _distribute_file_splits(paths_df)
            if by_row
            else repartition_for_file_io(paths_df, "path")
        )
    schema = StructType(
        [*files_df.select(*keep_columns).schema, *from_arrow_schema(scan_schema)]
    )
    return input_df.mapInArrow(scan_batches, schema)


def scan_uploads(uploads_df: DataFrame) -> DataFrame:
    """Run :func:`scan_cells`, keeping each upload's metadata columns."""
    return scan_cells(uploads_df, UPLOAD_COLUMNS)


def read_workbooks(uploads_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse uploads once and return (cells of readable uploads, unreadable uploads with their error)."""
    return split_unreadable(materialize(scan_uploads(uploads_df)))


def split_unreadable(scanned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scan output into the cells of readable uploads and one error row per unreadable upload."""
    errors_by_upload = scanned_df.where(F.col("error").isNotNull()).groupBy(
        *UPLOAD_COLUMNS
    )
    # Materialize first so that its size is known, to avoid shuffling the cells for a few corrupt files.
    unreadable_df = materialize_lookup(
        errors_by_upload.agg(F.min("error").alias("error"))
    )
    cells_df = (
        scanned_df.select(*UPLOAD_COLUMNS, *SCANNED_CELLS_SCHEMA.names)
        .where(F.col("error").isNull())
        .drop("error")
    )
    return attach(cells_df, unreadable_df, ["upload_id"], "left_anti"), unreadable_df


def iter_cell_batches(
    files: pa.RecordBatch,
    cells_by_file: Iterable[Iterable[tuple]],
    schema: pa.Schema = SCANNED_CELLS_SCHEMA,
    batch_size: int = _BATCH_CELLS,
) -> Batches:
    """Yield batches of up to ``batch_size`` cells, each prefixed with its file's columns from ``files``."""
    indexed_cells = (
        (index, *cell)
        for index, file_cells in enumerate(cells_by_file)
        for cell in file_cells
    )
    while chunk := list(islice(indexed_cells, batch_size)):
        file_indexes, *columns = zip(*chunk)
        metadata = files.take(pa.array(file_indexes))
        arrays = [
            pa.array(column, data_type)
            for column, data_type in zip(columns, schema.types)
        ]
        yield pa.record_batch(
            [*metadata.columns, *arrays], [*files.schema.names, *schema.names]
        )


def cells_or_error(
    content: bytes, wanted: SheetPredicate | None = None
) -> Iterator[tuple]:
    """Yield a workbook's cells, ending with an error row if parsing fails.

    All exceptions are caught: each decompressor and parser raises its own types, and one corrupt
    file must not stop the others from being read.
    """
    try:
        for cell in workbook_cells(content, wanted):
            yield *cell, None
    except Exception as error:
        yield None, None, None, None, None, None, f"{type(error).__name__}: {error}"


def read_sheet_sizes(location: str) -> list[tuple[int, str, int]] | None:
    """Return each sheet's index, name and compressed size, reading only the file's metadata.

    Returns None if the metadata is unreadable. The task that reads the whole file reports the error.
    """
    try:
        with TaskFileSystem().open(location) as stream, zipfile.ZipFile(
            stream
        ) as package:
            _, sheets = _read_workbook_index(package)
            return [
                (sheet_idx, name, package.getinfo(part).compress_size)
                for sheet_idx, name, part in sheets
            ]
    except Exception:
        return None


def workbook_cells(
    content: bytes, wanted: SheetPredicate | None = None
) -> Iterator[tuple[int, str, int, int, str | None, str]]:
    """Yield (sheet index, sheet name, row, column, text, kind) for each non-empty cell.

    An empty sheet yields one null cell, so that downstream validation still sees the sheet.
    """
    for sheet_idx, name, row_no, cells in _iter_workbook_rows(content, wanted):
        for col_no, text, kind in cells:
            yield sheet_idx, name, row_no, col_no, text, kind


def _iter_workbook_rows(
    content: bytes | BinaryIO, wanted: SheetPredicate | None
) -> Iterator[tuple[int, str, int, list[tuple]]]:
    with zipfile.ZipFile(
        content if hasattr(content, "seek") else io.BytesIO(content)
    ) as package:
        parts, sheets = _read_workbook_index(package)
        shared_strings = list(
            map(
                _extract_text,
                _iter_child_elements(package, parts.get("sharedStrings"), "{*}sst"),
            )
        )
        time_style_ids = _read_time_style_ids(package, parts.get("styles"))
        for sheet_idx, name, part in sheets:
            if wanted is None or wanted(sheet_idx, name):
                rows = _iter_sheet_rows(package, part, shared_strings, time_style_ids)
                yield sheet_idx, name, *next(rows, (1, [(1, None, "text")]))
                for row_no, cells in rows:
                    yield sheet_idx, name, row_no, cells


def _distribute_file_splits(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per split (``share`` of ``shares``) and repartition. Small files get one split."""
    split_bytes = int(files_df.sparkSession.conf.get(SHARE_BYTES, _DEFAULT_SHARE_BYTES))

    def count_splits(batches: Batches) -> Batches:
        storage = TaskFileSystem()
        for batch in batches:
            split_counts = [
                storage.size(path) // split_bytes + 1
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("shares", pa.array(split_counts, pa.int64()))

    split_counts_df = files_df.mapInArrow(
        count_splits, StructType([*files_df.schema]).add("shares", "long")
    )
    split_idx = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    return repartition_for_file_io(
        split_counts_df.withColumn("share", split_idx), "path", "share"
    )


def _iter_file_rows(files: pa.RecordBatch) -> Iterator[Iterator[tuple]]:
    """Return an iterator of sheet rows per file or split. A corrupt file's rows end with an error row."""
    if "content" in files.schema.names:
        return map(_iter_rows_or_error, contents(files))
    storage = TaskFileSystem()

    def read_split(path: str, split_idx: int, num_splits: int) -> Iterator[tuple]:
        with storage.open(path) as file:
            content = file.read() if num_splits == 1 else file
            yield from _iter_rows_or_error(
                content, lambda sheet_idx, _: sheet_idx % num_splits == split_idx
            )

    return map(
        read_split, *files.select(["path", "share", "shares"]).to_pydict().values()
    )


def _iter_rows_or_error(
    content: bytes | BinaryIO, wanted: SheetPredicate | None = None
) -> Iterator[tuple]:
    prev_sheet_idx, prev_row_no, title = 0, 0, None
    try:
        for sheet_idx, name, row_no, cells in _iter_workbook_rows(content, wanted):
            text_by_column = {col_no: text for col_no, text, _ in cells}
            if sheet_idx != prev_sheet_idx:
                title = text_by_column.get(1) if row_no == 1 else None
            elif row_no <= prev_row_no:
                raise ValueError(f"the rows of sheet {name} are out of order")
            prev_sheet_idx, prev_row_no = sheet_idx, row_no
            yield sheet_idx, name, row_no, text_by_column, title, None
    except Exception as error:
        yield None, None, None, None, None, f"{type(error).__name__}: {error}"


def _read_workbook_index(
    package: zipfile.ZipFile,
) -> tuple[dict[str, str], list[tuple[int, str, str]]]:
    """Return the part paths by relationship type, and the (index, name, path) of each sheet."""
    workbook_part = dict(_read_relationships(package, "").values())["officeDocument"]
    relationships = _read_relationships(package, workbook_part)
    sheets = []
    for sheet in ElementTree.fromstring(package.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    ):
        attributes = {_strip_namespace(name): value for name, value in sheet.items()}
        sheets.append(
            (len(sheets) + 1, attributes["name"], relationships[attributes["id"]][1])
        )
    if not sheets:
        raise ValueError("the workbook has no sheets")
    return dict(relationships.values()), sheets


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping from ID to (type, target path)."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_child_elements(
    package: zipfile.ZipFile, part: str | None, xpath: str
) -> Iterator:
    """Stream the children of the element at ``xpath``, holding only one block of them in memory."""
    if part is None:
        return
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while block := stream.read(_BLOCK_BYTES):
            parser.feed(block)
            if (parent := document.find(xpath)) is not None:
                # The last child may be only partially parsed.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{xpath}/*")


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's text, including rich text runs but excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" in text:
        return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _read_time_style_ids(package: zipfile.ZipFile, part: str | None) -> set[str]:
    """Return the IDs of the cell styles whose number format displays hours or seconds."""
    if part is None:
        return set()
    styles = ElementTree.fromstring(package.read(part))
    is_time_format = dict.fromkeys(_TIME_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_DECORATION_PATTERN.sub(
            "", custom_format.attrib["formatCode"]
        ).lower()
        is_time_format[int(custom_format.attrib["numFmtId"])] = (
            "h" in format_code or "s" in format_code
        )
    return {
        str(style_id)
        for style_id, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_time_format.get(int(style.get("numFmtId", 0)))
    }


def _iter_sheet_rows(
    package: zipfile.ZipFile,
    part: str,
    shared_strings: list[str],
    time_style_ids: set[str],
) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
    """Yield the row number and the (column, text, kind) cells of each non-empty row."""
    row_no, row_tag = 0, None
    for row in _iter_child_elements(package, part, "*/{*}sheetData"):
        if row.tag != row_tag:
            row_tag = row.tag
            namespace = row.tag.removesuffix("row")
            cell_tag = namespace + "c"
            inline_tag = namespace + "is"
            value_tag = namespace + "v"
        row_no = int(row.get("r") or row_no + 1)
        col_no = 0
        cells = []
        for cell in row.findall(cell_tag):
            letters = cell.get("r", "").rstrip(digits)
            col_no = (
                _COLUMN_NUMBER_BY_LETTER.get(letters)
                or _parse_column_letters(letters)
                or col_no + 1
            )
            if not (0 < row_no <= _MAX_POSITION and 0 < col_no <= _MAX_POSITION):
                raise ValueError(f"{part} has a cell outside the sheet")
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr" and (item := cell.find(inline_tag)) is not None:
                cells.append((col_no, _extract_text(item), "text"))
            elif (raw_value := cell.findtext(value_tag)) is None or (
                raw_value == "" and cell_type != "str"
            ):
                continue
            elif cell_type == "s":
                cells.append((col_no, shared_strings[int(raw_value)], "text"))
            elif cell_type != "n":
                cells.append((col_no, raw_value, "text"))
            elif cell.get("s", "0") in time_style_ids:
                cells.append((col_no, _format_excel_time(raw_value), "time"))
            else:
                cells.append((col_no, _format_number(raw_value), "number"))
        if cells:
            yield row_no, cells


def _parse_column_letters(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_number(raw_value: str) -> str:
    if raw_value.isdecimal():
        return str(int(raw_value))
    number = Decimal(raw_value)
    is_integer = (
        number.is_finite()
        and number.adjusted() <= 308
        and number == number.to_integral()
    )
    return str(int(number)) if is_integer else raw_value


def _format_excel_time(days: str) -> str:
    milliseconds = int((Decimal(days) * _DAY_MS).to_integral(ROUND_HALF_UP)) % _DAY_MS
    return (
        (datetime.min + timedelta(milliseconds=milliseconds))
        .time()
        .isoformat("milliseconds")
    )
