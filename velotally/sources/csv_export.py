"""Partitioned CSV export with one sorted file per partition and a manifest.

Spark's built-in file source has the driver rename each partition directory after a write and list
it before a read. Here, tasks write the files directly and record them in a manifest of *blocks*:
contiguous ranges of complete records, each with a file offset and a checksum. Readers use the
manifest to avoid directory listings, prune partitions, and split large files across tasks by block.
"""

import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from velotally.parallel import repartition_for_file_io
from velotally.schemas import conform_to_schema
from velotally.sources.files import Folder
from velotally.sources.task_files import Batches, TaskFileSystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_PATH = "_export/manifest"
_FILE_NAME = "records.csv"
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ["offset", "length", "checksum", "first_record", "records"], pa.int64()
        ),
    }
)
# Use Hive-style partition directories so that other tools can read an export as a table.
_NULL_KEY = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_KEY = '""'
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]|\A_""")
_NEEDS_QUOTES_PATTERN = '\\A\\z|[",\r\n\ufeff]'


def write_partitioned(
    df: DataFrame,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    export_dir: str,
) -> DataFrame:
    """Write one CSV file per partition to an empty directory and return the saved manifest.

    Files are UTF-8 with RFC 4180 quoting. Nulls are written as empty fields and empty strings as
    ``""``. The manifest is written last, so an export without one is incomplete. Each file is
    written by a single task, whose sort spills to disk if the partition is large.
    """
    target = Folder(df.sparkSession, export_dir)
    base_uri = target.uri
    data_fields = [field for field in df.schema if field.name not in partition_cols]
    header = f"{','.join(field.name for field in data_fields)}\n".encode()
    arrow_schema = pa.schema(
        [*((name, pa.string()) for name in partition_cols), *_BLOCK_SCHEMA]
    )

    def write_batches(batches: Batches) -> Batches:
        fs = TaskFileSystem()
        for keys, chunks in groupby(
            _iter_group_lines(batches, partition_cols), itemgetter(0)
        ):
            path = _build_partition_path(keys)
            offset = len(header)
            record_no = 1
            blocks = []
            with fs.create(f"{base_uri}/{path}") as stream:
                stream.write(header)
                for _, lines in chunks:
                    content = b"".join(lines)
                    stream.write(content)
                    block = (
                        path,
                        offset,
                        len(content),
                        zlib.crc32(content),
                        record_no,
                        len(lines),
                    )
                    blocks.append(keys | dict(zip(_BLOCK_SCHEMA.names, block)))
                    offset, record_no = offset + len(content), record_no + len(lines)
            yield pa.RecordBatch.from_pylist(blocks, arrow_schema)

    # Sort by every column so that the output is deterministic if a task runs twice.
    sorted_df = repartition_for_file_io(df, *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols, *df.columns
    )
    line = F.concat(
        F.concat_ws(",", *map(_format_csv_field, data_fields)), F.lit("\n")
    ).cast("binary")
    lines_df = sorted_df.select(
        *(F.col(name).cast("string") for name in partition_cols), line.alias("_line")
    )
    schema = _manifest_schema(df.schema, partition_cols)
    manifest_df = conform_to_schema(
        lines_df.mapInArrow(write_batches, from_arrow_schema(arrow_schema)), schema
    )
    manifest_df.write.parquet(target.path(MANIFEST_PATH))
    return df.sparkSession.read.schema(schema).parquet(target.path(MANIFEST_PATH))


def read_partitioned(
    spark: SparkSession,
    schema: str,
    partition_cols: Sequence[str],
    export_dir: str,
    where: str = "true",
) -> DataFrame:
    """Read an export, optionally pruning partitions with a ``where`` predicate on their keys."""
    reader = spark.read.schema(
        _manifest_schema(StructType.fromDDL(schema), partition_cols)
    )
    blocks_df = reader.parquet(f"{export_dir}/{MANIFEST_PATH}").where(where)
    return read_blocks(blocks_df, schema, partition_cols, export_dir)


def read_blocks(
    blocks_df: DataFrame, schema: str, partition_cols: Sequence[str], export_dir: str
) -> DataFrame:
    """Read the given manifest blocks, adding each record's position in its file as ``record_no``.

    Partition values are parsed from the file path. The read fails if a block is missing or does
    not match its checksum.
    """
    base_uri = Folder(blocks_df.sparkSession, export_dir).uri
    target_schema = StructType.fromDDL(schema)
    data_cols = [name for name in target_schema.names if name not in partition_cols]
    arrow_schema = pa.schema(
        {
            **dict.fromkeys([*data_cols, *partition_cols], pa.string()),
            "record_no": pa.int64(),
        }
    )

    def read_batches(batches: Batches) -> Batches:
        fs = TaskFileSystem()
        for block in (block for batch in batches for block in batch.to_pylist()):
            path = f"{base_uri}/{block['file']}"
            content = fs.read_range(path, block["offset"], block["length"])
            if zlib.crc32(content) != block["checksum"]:
                raise ValueError(f"{path} was changed after its export")
            keys, num_records = _parse_partition_path(block["file"]), block["records"]
            columns = [
                *_parse_csv(content, data_cols).columns,
                *(
                    pa.repeat(pa.scalar(keys[name], pa.string()), num_records)
                    for name in partition_cols
                ),
                block["first_record"] + np.arange(num_records),
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    repartitioned_df = repartition_for_file_io(
        blocks_df.select(*_BLOCK_SCHEMA.names), "file", "offset"
    )
    raw_df = repartitioned_df.mapInArrow(read_batches, from_arrow_schema(arrow_schema))
    return conform_to_schema(raw_df, target_schema.add("record_no", "integer"))


def _manifest_schema(
    data_schema: StructType, partition_cols: Sequence[str]
) -> StructType:
    return StructType(
        [
            *(data_schema[name] for name in partition_cols),
            *from_arrow_schema(_BLOCK_SCHEMA),
        ]
    )


def _format_csv_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if field.dataType == StringType():
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def _parse_csv(content: bytes, column_names: list[str]) -> pa.Table:
    return csv.read_csv(
        pa.BufferReader(content),
        csv.ReadOptions(
            column_names=column_names, block_size=len(content) + 1, use_threads=False
        ),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
            check_utf8=False,
        ),
    )


def _iter_group_lines(
    batches: Batches, partition_cols: Sequence[str]
) -> Iterator[tuple[dict, list[bytes]]]:
    """Yield the partition keys and CSV lines of each partition within each batch."""
    for batch in batches:
        codes = [
            batch[name].dictionary_encode("encode").indices.to_numpy()
            for name in partition_cols
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        keys, lines = (
            batch.select(partition_cols).take(starts).to_pylist(),
            batch["_line"].to_pylist(),
        )
        yield from zip(
            keys, (lines[start:end] for start, end in pairwise([*starts, len(lines)]))
        )


def _build_partition_path(keys: dict[str, str | None]) -> str:
    def escape_value(value: str | None) -> str:
        if value is None:
            return _NULL_KEY
        return (
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            or _EMPTY_KEY
        )

    return "/".join(
        [*(f"{name}={escape_value(value)}" for name, value in keys.items()), _FILE_NAME]
    )


def _parse_partition_path(path: str) -> dict[str, str | None]:
    sentinels = {_NULL_KEY: None, _EMPTY_KEY: ""}
    segments = (segment.partition("=") for segment in path.split("/"))
    return {name: sentinels.get(value, unquote(value)) for name, _, value in segments}
