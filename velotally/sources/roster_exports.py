"""Parse CSV and JSON registration exports with Spark's built-in functions.

Records are numbered within each file because deduplication keeps the last occurrence. Listed files
larger than ``split_bytes`` are read in parallel as byte ranges, which does not change the result.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions.text import whole_number
from velotally.operators.columns import select_rename, union_sources
from velotally.sources.record_ranges import (
    SPLIT_BYTES,
    plan_csv_ranges,
    plan_json_ranges,
    plan_whole_file_ranges,
)
from velotally.sources.task_files import read_range_content

# Maps export fields, in CSV column order, to roster column names.
EXPORT_FIELDS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "verein_team": "team",
    "lizenz": "licence",
    "uci_id": "uci_id",
    "fahrer_kategorie": "rider_class",
    "birthday": "birthday",
    "email": "email",
    "mailing_list": "mailing_list",
    "approved": "approved",
    "startnummer": "bib",
    "transpondernummer": "transponder",
    "id": "entry_id",
}
NUMBER_COLUMNS = ("bib", "transponder", "entry_id")
EXPORT_COLUMNS = ["race_id", "export_id", "exported_at", "file_name"]

_RECORD_DDL = ", ".join(f"{name} string" for name in EXPORT_FIELDS)
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_CSV_RECORD_PATTERN = (
    rf"(?!\z)({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\n|\z)"
)
_CSV_HEADER_PATTERN = (
    ",".join(f'(?:{name}|"{name}")' for name in EXPORT_FIELDS) + r"\r?"
)
# Spark's CSV parser treats U+FFFF as end of input and strips U+FEFF from the first record in each
# task, so both are escaped before parsing and restored afterwards.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1", "\ufeff": "\ufffe2"}


def scan_exports(exports: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Parse both CSV and JSON exports. See :func:`roster_csv_scan` for the output."""
    scan_fns = (roster_csv_scan, roster_json_scan)
    return union_sources(*(scan_fn(exports, split_bytes) for scan_fn in scan_fns))


def roster_csv_scan(exports: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Parse CSV exports into one row per record, plus a file-level row with ``record_no`` 0.

    ``problem`` holds the reason a record or an entire export was rejected. A rejected export
    produces only its file-level row.
    """
    ranges_df = _decode_exports(
        exports, "csv", lambda df: plan_csv_ranges(df, _CSV_HEADER_PATTERN, split_bytes)
    )
    has_bad_header = (F.col("offset") == 0) & ~F.col("text").rlike(
        rf"\A{_CSV_HEADER_PATTERN}(?:\n|\z)"
    )
    problem = F.coalesce("problem", F.when(has_bad_header, "bad_header"))
    lines = F.regexp_extract_all("text", F.lit(_CSV_RECORD_PATTERN), 1)
    records_df = _explode_records(ranges_df.withColumn("problem", problem), lines).hint(
        "rebalance"
    )

    line = F.regexp_replace("record", r"\r\z", "")
    options = {"escape": '"', "columnNameOfCorruptRecord": "unparsed"}
    is_parsable = (F.col("record_no") > 0) & (line != "")
    escaped_line = _apply_replacements(line, _ESCAPES.items())
    fields = F.when(
        is_parsable,
        F.from_csv(escaped_line, f"{_RECORD_DDL}, unparsed string", options),
    )
    is_malformed = (F.col("record_no") > 0) & (
        F.col("fields").isNull() | F.col("fields.unparsed").isNotNull()
    )
    parsed_df = records_df.withColumn("fields", fields).withColumn(
        "problem", F.coalesce("problem", F.when(is_malformed, "malformed_record"))
    )
    unescapes = [(escaped, plain) for plain, escaped in reversed(_ESCAPES.items())]
    string_cols = (
        name for name in EXPORT_FIELDS.values() if name not in NUMBER_COLUMNS
    )
    return _cast_records(parsed_df).withColumns(
        {name: _apply_replacements(F.col(name), unescapes) for name in string_cols}
    )


def roster_json_scan(exports: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Parse JSON exports like :func:`roster_csv_scan`. Each must be a single array of objects."""
    # Spark's parser would otherwise accept a bare object and ignore text after the array. Only a
    # single JSON value parses both as an object member and as an array element.
    wrapped_json = F.concat(F.lit('{"riders":'), "text", F.lit(',"complete":true}'))
    schema = f"riders array<struct<{_RECORD_DDL}>>, complete boolean, unparsed string"
    options = {
        "columnNameOfCorruptRecord": "unparsed",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    riders = F.col("payload.riders")
    is_valid = (
        F.col("payload.complete")
        & F.col("payload.unparsed").isNull()
        & (F.json_array_length(F.concat(F.lit("["), "text", F.lit("]"))) == 1)
        & F.forall(riders, lambda rider: rider.isNotNull())
    )
    bracketed_text = F.when(
        F.col("offset") > 0, F.concat(F.lit("["), "text", F.lit("]"))
    )
    ranges_df = (
        _decode_exports(exports, "json", lambda df: plan_json_ranges(df, split_bytes))
        .withColumn("text", F.coalesce(bracketed_text, "text"))
        .withColumn("payload", F.from_json(wrapped_json, schema, options))
        .withColumn(
            "problem",
            F.coalesce("problem", F.when(is_valid, None).otherwise("bad_payload")),
        )
    )
    riders_with_file_row = F.when(
        F.col("first_record") == 0, F.array_prepend(riders, F.lit(None))
    )
    records_df = _explode_records(ranges_df, F.coalesce(riders_with_file_row, riders))
    return _cast_records(records_df.withColumnRenamed("record", "fields"))


def get_valid_records(scanned_df: DataFrame) -> DataFrame:
    """Return the valid registration records from a scan."""
    return scanned_df.filter((F.col("record_no") > 0) & F.col("problem").isNull()).drop(
        "problem"
    )


def get_accepted_exports(scanned_df: DataFrame) -> DataFrame:
    """Return the accepted exports from a scan, including those with no records."""
    return scanned_df.filter(
        (F.col("record_no") == 0) & F.col("problem").isNull()
    ).select(*EXPORT_COLUMNS)


def get_rejects(scanned_df: DataFrame) -> DataFrame:
    """Return the rejected exports and records from a scan, excluding personal data."""
    return scanned_df.filter(F.col("problem").isNotNull()).select(
        *EXPORT_COLUMNS, "record_no", "problem"
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _decode_exports(
    exports: DataFrame, file_format: str, plan_ranges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    files_df = exports.filter(F.col("file_format") == file_format)
    if "content" in files_df.columns:
        ranges_df = plan_whole_file_ranges(files_df)
    else:
        ranges_df = read_range_content(
            plan_ranges(files_df.select(*EXPORT_COLUMNS, "path", "length"))
        )
    without_bom = F.when(
        F.col("offset") == 0, F.regexp_replace("content", "\\A\ufeff", "")
    )
    return ranges_df.select(
        *EXPORT_COLUMNS,
        "offset",
        "first_record",
        F.coalesce(without_bom, "content").alias("text"),
        F.coalesce("problem", F.when(~F.is_valid_utf8("content"), "not_utf8")).alias(
            "problem"
        ),
    )


def _explode_records(ranges_df: DataFrame, records: Column) -> DataFrame:
    """Explode each range's record array into numbered rows. ``record_no`` 0 is the file-level row."""
    accepted_records = F.when(F.col("problem").isNull(), records)
    exploded_df = ranges_df.select(
        "*", F.posexplode_outer(accepted_records).alias("place", "record")
    )
    record_no = (F.col("first_record") + F.coalesce("place", F.lit(0))).cast("int")
    return exploded_df.select(
        *EXPORT_COLUMNS, "problem", record_no.alias("record_no"), "record"
    )


def _cast_records(records_df: DataFrame) -> DataFrame:
    metadata_cols = [*EXPORT_COLUMNS, "record_no", "problem"]
    renamed_df = select_rename(
        records_df.select(*metadata_cols, "fields.*"), EXPORT_FIELDS, keep=metadata_cols
    )
    return renamed_df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in EXPORT_FIELDS.values()}
        | {name: whole_number(F.col(name), "long", 18) for name in NUMBER_COLUMNS}
    )
