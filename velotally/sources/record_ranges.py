"""Split large CSV and JSON files into record-aligned byte ranges for parallel parsing.

A newline ends a CSV record only outside quotes, and a task that starts mid-file does not know the
quote state. Each task therefore summarizes its split for both states, and a sequential pass over
the summaries, one small row per split, resolves the actual state. A JSON array is scanned by a
single task, one object at a time.

Input files have ``path`` and ``length`` columns. Each range has its file's columns, its own
``offset`` and ``length``, and the index of its ``first_record``, where the header or the opening
bracket is 0. A file found to be invalid here produces a single empty range with ``problem`` set.
"""

import codecs
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velotally.parallel import repartition_for_file_io
from velotally.sources.task_files import Batches, TaskFileSystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 << 20
_BLOCK_BYTES = 1 << 16

_QUOTE_CASE_DDL = "struct<records long, end long, quoted boolean>"
_SPLIT_SUMMARY_DDL = (
    f"summary struct<start long, problem string, cases array<{_QUOTE_CASE_DDL}>>"
)
_COMPLETE_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_COMPLETE_RECORD_PATTERN = re.compile(
    _COMPLETE_FIELD_PATTERN + rb"(?:," + _COMPLETE_FIELD_PATTERN + rb")*+\n"
)

# JSON is decoded as Latin-1, one character per byte, so that string positions are byte offsets.
_BLANKS = r"[ \t\r\n]*"
_MARK = f"(?:{codecs.BOM_UTF8.decode('latin-1')})?"
_ARRAY_START_PATTERN = re.compile(rf"{_MARK}{_BLANKS}\[{_BLANKS}(?=\{{)")
_OBJECT_SEPARATOR_PATTERN = re.compile(rf"{_BLANKS},{_BLANKS}(?=\{{)")
_INCOMPLETE_DELIMITER_PATTERN = re.compile(rf"{_MARK}[][, \t\r\n]*")
_ARRAY_END_PATTERN = re.compile(rf"{_BLANKS}\]{_BLANKS}")
_EMPTY_ARRAY_PATTERN = re.compile(rf"{_MARK}{_BLANKS}\[{_ARRAY_END_PATTERN.pattern}")
# A JSON error this close to the end of a block may just be a truncated literal or escape sequence.
_MAX_TOKEN_LENGTH = 12


def plan_whole_file_ranges(files_df: DataFrame) -> DataFrame:
    """Return a single range covering each file."""
    zero = F.lit(0).cast("long")
    null_string = F.lit(None).cast("string")
    return files_df.withColumns(
        {"offset": zero, "first_record": zero, "problem": null_string}
    )


def plan_csv_ranges(
    files_df: DataFrame, header_pattern: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split CSV files into ranges of about ``split_bytes``.

    The first line of each file must match ``header_pattern``.
    """
    whole_files_df = plan_whole_file_ranges(files_df)
    is_large = F.col("length") > split_bytes
    if files_df.where(is_large).isEmpty():
        return whole_files_df

    def summarize_split(split: dict) -> Iterator[dict]:
        yield {
            "summary": _summarize_csv_split(
                split["path"], split["offset"], split_bytes, header_pattern
            )
        }

    def resolve_ranges(file: dict) -> Iterator[dict]:
        return _summaries_to_ranges(file["summaries"], file["length"])

    offsets = F.sequence("offset", F.col("length") - 1, F.lit(split_bytes))
    splits_df = whole_files_df.where(is_large).withColumn("offset", F.explode(offsets))
    summary_schema = StructType(
        [*whole_files_df.schema, *StructType.fromDDL(_SPLIT_SUMMARY_DDL)]
    )
    summaries_df = (
        _flat_map_rows(
            repartition_for_file_io(splits_df, "path", "offset"),
            summarize_split,
            summary_schema,
        )
        .groupBy(*files_df.columns)
        .agg(F.sort_array(F.collect_list("summary")).alias("summaries"))
    )
    return whole_files_df.where(~is_large).union(
        _flat_map_rows(summaries_df, resolve_ranges, whole_files_df.schema)
    )


def plan_json_ranges(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Split JSON array files into ranges of about ``split_bytes``.

    Ranges with a nonzero offset do not include the enclosing array brackets.
    """
    whole_files_df = plan_whole_file_ranges(files_df)
    is_large = F.col("length") > split_bytes
    if files_df.where(is_large).isEmpty():
        return whole_files_df

    def split_file(file: dict) -> list[dict]:
        with TaskFileSystem().open(file["path"]) as stream:
            try:
                return list(
                    _group_objects_into_ranges(
                        iter_json_object_spans(_iter_text_blocks(stream)), split_bytes
                    )
                )
            except UnicodeDecodeError:
                return [{"length": 0, "problem": "not_utf8"}]
            except (ValueError, RecursionError):
                return [{"length": 0, "problem": "bad_payload"}]

    large_files_df = repartition_for_file_io(whole_files_df.where(is_large), "path")
    return whole_files_df.where(~is_large).union(
        _flat_map_rows(large_files_df, split_file, whole_files_df.schema)
    )


def iter_json_object_spans(blocks: Iterable[str]) -> Iterator[tuple[int, int]]:
    """Yield the start and end offset of each object in a JSON array.

    Buffers at most one block and one object. Raises ``ValueError`` as soon as the input is found
    to be truncated or not an array of objects.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(parse_constant=reject_constant)
    buffer = ""
    base_offset = 0
    pos = 0
    delimiter = _ARRAY_START_PATTERN
    for block in blocks:
        buffer = buffer[pos:] + block
        base_offset = base_offset + pos
        pos = 0
        try:
            while match := delimiter.match(buffer, pos):
                pos, delimiter = (
                    decoder.raw_decode(buffer, match.end())[1],
                    _OBJECT_SEPARATOR_PATTERN,
                )
                yield base_offset + match.end(), base_offset + pos
        except json.JSONDecodeError as error:
            if (
                error.pos + _MAX_TOKEN_LENGTH < len(buffer)
                and "Unterminated" not in error.msg
            ):
                raise
        else:
            if not _INCOMPLETE_DELIMITER_PATTERN.fullmatch(buffer, pos):
                break
    if not (
        _EMPTY_ARRAY_PATTERN
        if delimiter is _ARRAY_START_PATTERN
        else _ARRAY_END_PATTERN
    ).fullmatch(buffer, pos):
        raise ValueError("not one complete array of objects")


def _flat_map_rows(
    df: DataFrame, get_updates: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Emit a copy of each row for every dict returned by ``get_updates``, with that dict merged in."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def expand_batches(batches: Batches) -> Batches:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield pa.RecordBatch.from_pylist(
                [row | update for update in get_updates(row)], arrow_schema
            )

    return df.mapInArrow(expand_batches, schema.toNullable())


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        if (newline_pos := file.read_at(_BLOCK_BYTES, offset - 1).find(b"\n")) >= 0:
            return offset + newline_pos
        offset += _BLOCK_BYTES
    return min(offset, file.size())


def _summarize_csv_split(
    path: str, offset: int, split_bytes: int, header_pattern: str
) -> dict:
    """Summarize the lines that start in a split for both initial states: outside and inside quotes.

    Each case holds the number of records that end in those lines, the end offset of the last
    record, and whether a quote is left open.
    """
    with TaskFileSystem().open(path) as file:
        start = _find_line_start(file, offset)
        lines = file.read_at(
            _find_line_start(file, offset + split_bytes) - start, start
        )

    def scan_records(quote_prefix: bytes) -> dict:
        content = quote_prefix + lines
        num_records = 0
        pos = 0
        while match := _COMPLETE_RECORD_PATTERN.match(content, pos):
            num_records, pos = num_records + 1, match.end()
        return {
            "records": num_records,
            "end": start + pos - len(quote_prefix),
            "quoted": pos < len(content),
        }

    try:
        text = lines.decode("utf-8-sig")
        problem = (
            None
            if offset or re.fullmatch(header_pattern, text.partition("\n")[0])
            else "bad_header"
        )
    except UnicodeDecodeError:
        problem = "not_utf8"
    return {
        "start": offset,
        "problem": problem,
        "cases": [scan_records(b""), scan_records(b'"')],
    }


def _summaries_to_ranges(summaries: list[dict], file_size: int) -> Iterator[dict]:
    """Convert split summaries to ranges. After an unclosed quote, the rest of the file is one range."""
    if problems := {summary["problem"] for summary in summaries} - {None}:
        yield {"offset": 0, "length": 0, "first_record": 0, "problem": max(problems)}
        return
    offset, record_no, in_quotes = 0, 0, False
    for summary in summaries:
        num_records, end, in_quotes = summary["cases"][in_quotes].values()
        if num_records:
            yield {"offset": offset, "length": end - offset, "first_record": record_no}
            offset, record_no = end, record_no + num_records
    if offset < file_size:
        yield {
            "offset": offset,
            "length": file_size - offset,
            "first_record": record_no,
        }


def _iter_text_blocks(stream: pa.NativeFile) -> Iterator[str]:
    utf8_validator = codecs.getincrementaldecoder("utf-8")()
    while block := stream.read(_BLOCK_BYTES):
        utf8_validator.decode(block)
        yield block.decode("latin-1")
    utf8_validator.decode(b"", final=True)


def _group_objects_into_ranges(
    spans: Iterator[tuple[int, int]], split_bytes: int
) -> Iterator[dict]:
    offset, end = next(spans, (1, 1))
    first_record = 0
    for record_no, (start, next_end) in enumerate(spans, start=2):
        if end - offset >= split_bytes:
            yield {
                "offset": offset,
                "length": end - offset,
                "first_record": first_record,
            }
            offset, first_record = start, record_no
        end = next_end
    yield {"offset": offset, "length": end - offset, "first_record": first_record}
