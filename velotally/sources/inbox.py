"""Landing directories for incoming roster exports and workbooks.

A file's path encodes its race and kind. ``kind`` is ``results``, ``schedule`` or ``placings`` for
workbooks, and ``csv`` or ``json`` for roster exports::

    <race_id>/<kind>/<file name>                              added manually
    <race_id>_<kind>_<id>_<epoch microseconds>_<file name>    stamped by an upload service

Manually added files use their modification time as their timestamp. In stamped names, characters
that the storage does not support are percent-encoded. Spaces and umlauts need no encoding.

A load filters the file listing first and opens only the selected files.
"""

import hashlib
import re
import sys
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from velotally.sources.files import Folder
from velotally.sources.scratch import materialize
from velotally.sources.task_files import Batches, list_files, write_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Table in which loads record the files that match neither path layout.
MISPLACED_FILES = "misplaced_files"
ROSTER_FORMATS = ("csv", "json")
MAX_BATCH_BYTES = 64 << 30

_STAMPED_PATH_PATTERN = re.compile(
    r"/(-?[0-9]+)_([^_/]*)_(-?[0-9]+)_(-?[0-9]+)(?:_|_/)([^/]*)\Z"
)
_MANUAL_PATH_PATTERN = re.compile(r"/(-?[0-9]+)/([^/]+)/([^/]+)\Z")
_LISTING_SCHEMA = pa.schema(
    {
        "race_id": pa.int64(),
        "kind": pa.string(),
        "file_id": pa.int64(),
        "moment": pa.timestamp("us", "UTC"),
        "file_name": pa.string(),
        "path": pa.string(),
        "length": pa.int64(),
    }
)
_PERCENT_ENCODED_CHARS = "%/:\\*?[]{}+\x00"
_MAX_NAME_BYTES = 255

# Column names for a file's kind, ID and timestamp.
_UPLOAD_COLUMN_NAMES = ("book_kind", "upload_id", "uploaded_at")
_EXPORT_COLUMN_NAMES = ("file_format", "export_id", "exported_at")


def build_stream_options(max_bytes: int) -> dict:
    """Return file stream options that cap the micro-batch size and never skip old files."""
    return {"maxBytesPerTrigger": max_bytes, "maxFileAge": "36500d"}


class Inbox:
    """A snapshot of the files in a directory and its subdirectories, each with its ``path``.

    Attributes:
        uploads, exports: The workbooks and the roster exports, including empty files.
        misplaced: The files that match neither path layout.
        races: The races with at least one file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        listing_df = list_files(spark, folder)
        files_df = materialize(
            listing_df.mapInArrow(
                _parse_listing_batches, from_arrow_schema(_LISTING_SCHEMA)
            )
        )
        valid_df = files_df.dropna(subset="race_id")
        self.uploads = _select_uploads(valid_df)
        self.exports = _rename_metadata_columns(
            valid_df.where(F.col("kind").isin(*ROSTER_FORMATS)), _EXPORT_COLUMN_NAMES
        )
        self.misplaced = files_df.where(F.col("race_id").isNull()).select(
            "path", "length"
        )
        self.races = valid_df.select("race_id").distinct()


def parse_inbox_path(path: str, modified_at: int) -> tuple:
    """Parse a path into its race ID, kind, file ID, timestamp and file name.

    All values are None if the path matches neither layout or a number overflows int64.
    Timestamps are microseconds since the epoch.
    """
    if stamped_match := _STAMPED_PATH_PATTERN.search(path):
        race_id, kind, file_id, timestamp, name = stamped_match.groups()
        metadata = (
            int(race_id),
            unquote(kind),
            int(file_id),
            int(timestamp),
            unquote(name),
        )
    elif manual_match := _MANUAL_PATH_PATTERN.search(path):
        digest = hashlib.blake2b(
            f"{path} {modified_at}".encode(), digest_size=8
        ).digest()
        race_id, kind, name = manual_match.groups()
        metadata = (
            int(race_id),
            kind,
            int.from_bytes(digest, signed=True),
            modified_at,
            name,
        )
    else:
        metadata = ()
    fits_int64 = all(
        -(2**63) <= value < 2**63 for value in metadata if isinstance(value, int)
    )
    return metadata if metadata and fits_int64 else (None,) * 5


def restore_uploads(workbook_files: DataFrame, folder: str) -> None:
    """Restore archived workbooks to a directory, using stamped file names."""
    _restore_files(workbook_files, folder, *_UPLOAD_COLUMN_NAMES)


def restore_exports(roster_files: DataFrame, folder: str) -> None:
    """Restore archived roster exports to a directory, using stamped file names."""
    _restore_files(roster_files, folder, *_EXPORT_COLUMN_NAMES)


def _rename_metadata_columns(
    files_df: DataFrame, new_names: tuple[str, str, str]
) -> DataFrame:
    return files_df.withColumnsRenamed(
        dict(zip(("kind", "file_id", "moment"), new_names))
    )


def _select_uploads(files_df: DataFrame) -> DataFrame:
    return _rename_metadata_columns(
        files_df.where(~F.col("kind").isin(*ROSTER_FORMATS)), _UPLOAD_COLUMN_NAMES
    )


def _parse_listing_batches(listing: Batches) -> Batches:
    for batch in listing:
        rows = (
            (
                *parse_inbox_path(entry["path"], entry["modified_at"]),
                entry["path"],
                entry["length"],
            )
            for entry in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows], _LISTING_SCHEMA
        )


def _percent_encode(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text


def _restore_files(
    files_df: DataFrame, folder: str, kind_col: str, id_col: str, timestamp_col: str
) -> None:
    prefix = F.concat_ws(
        "_",
        "race_id",
        _percent_encode(F.col(kind_col), _PERCENT_ENCODED_CHARS + "_"),
        id_col,
        F.unix_micros(timestamp_col),
    )
    target = Folder(files_df.sparkSession, folder)
    encoded_name = _percent_encode(F.col("file_name"), _PERCENT_ENCODED_CHARS)
    prefixed_name = F.concat_ws("_", prefix, encoded_name)
    # If the prefixed name exceeds the file name limit, use the prefix as a directory instead.
    name = F.when(
        F.octet_length(prefixed_name) <= _MAX_NAME_BYTES, prefixed_name
    ).otherwise(F.concat_ws("_/", prefix, encoded_name))
    write_files(files_df.withColumn("name", name), target.uri)
