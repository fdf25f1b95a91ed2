"""List, read and write whole files from within Spark tasks.

Spark's built-in file source is not suitable here: it skips empty files, cannot read only the
files selected by a query, and cannot write xlsx.
"""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from velotally.parallel import repartition_for_file_io, small_batches
from velotally.sources.files import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BATCH_ENTRIES = 5_000
_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified_at": pa.int64()}
)

Batches = Iterator[pa.RecordBatch]


class TaskFileSystem:
    """Access to shared storage from within a task. Files are addressed by fully qualified Hadoop paths."""

    def __init__(self):
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, path = location.split(":", 1)
        host, _, path = path.removeprefix("//").partition("/")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(host, safe=':@')}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._roots[root_uri]
        return filesystem, f"{base_path.rstrip('/')}/{path}"

    def entries(self, folder: str, recursive: bool) -> Iterator[dict]:
        """Yield a folder's entries, skipping hidden ones. ``length`` is None for subfolders."""
        filesystem, path = self._resolve(folder)
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            relative_path = entry.path.removeprefix(path)
            if "/." not in relative_path:
                mtime_us = (entry.mtime_ns or 0) // 1000
                yield {
                    "path": folder + relative_path,
                    "length": entry.size,
                    "modified_at": mtime_us,
                }

    def exists(self, location: str) -> bool:
        filesystem, path = self._resolve(location)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def size(self, location: str) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        filesystem, path = self._resolve(location)
        return filesystem.get_file_info(path).size or 0

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._resolve(location)
        return filesystem.open_input_file(path)

    def read_range(self, location: str, offset: int, length: int) -> bytes:
        with self.open(location) as file:
            return file.read_at(length, offset)

    def move(self, location: str, new_location: str) -> None:
        """Move a file, overwriting the destination if it exists."""
        filesystem, target_path = self._resolve(new_location)
        filesystem.create_dir(target_path.rpartition("/")[0])
        filesystem.move(self._resolve(location)[1], target_path)

    def read(self, location: str) -> bytes:
        filesystem, path = self._resolve(location)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.readall()

    @contextmanager
    def create(self, location: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so that tasks can be retried safely."""
        filesystem, target_path = self._resolve(location)
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent_dir)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        filesystem.move(temp_path, target_path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``length`` and ``modified_at`` for every file under a folder, without opening any.

    The top-level entries are repartitioned so that subfolders are listed in parallel.
    """

    def expand_folders(batches: Batches, recursive: bool) -> Batches:
        storage = TaskFileSystem()
        for batch in batches:
            yield batch.filter(batch["length"].is_valid()).cast(_FILE_ENTRY_SCHEMA)
            for path in batch["path"].filter(batch["length"].is_null()).to_pylist():
                entries = storage.entries(path, recursive)
                while chunk := list(islice(entries, _BATCH_ENTRIES)):
                    yield pa.RecordBatch.from_pylist(chunk, _FILE_ENTRY_SCHEMA)

    schema = from_arrow_schema(_FILE_ENTRY_SCHEMA)
    root_df = spark.range(1, numPartitions=1).select(
        F.lit(Folder(spark, folder).uri).alias("path"),
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in schema.fields[1:]
        ),
    )
    top_level_df = repartition_for_file_io(
        root_df.mapInArrow(partial(expand_folders, recursive=False), schema), "path"
    )
    return top_level_df.mapInArrow(
        partial(expand_folders, recursive=True), schema
    ).dropna(subset="length")


def contents(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Iterate over each file's bytes, taken from the ``content`` column if present, else read from ``path``."""
    if "content" in batch.schema.names:
        return (content.as_py() for content in batch["content"])
    return map(TaskFileSystem().read, batch["path"].to_pylist())


def read_range_content(ranges_df: DataFrame) -> DataFrame:
    """Add a string ``content`` column with ``length`` bytes read from ``path`` at ``offset`` (default 0)."""
    if "offset" not in ranges_df.columns:
        ranges_df = ranges_df.withColumn("offset", F.lit(0))

    def read_ranges(batches: Batches) -> Batches:
        storage = TaskFileSystem()
        for batch in batches:
            for index, row in enumerate(
                batch.select(["path", "offset", "length"]).to_pylist()
            ):
                content = pa.array([storage.read_range(*row.values())])
                yield batch.slice(index, 1).append_column("content", content)

    schema = StructType([*ranges_df.schema]).add("content", "binary")
    content_df = repartition_for_file_io(ranges_df, "path", "offset").mapInArrow(
        read_ranges, schema
    )
    return content_df.withColumn("content", F.col("content").cast("string"))


def write_files(files: DataFrame, location: str) -> None:
    """Write one file per row from the ``name`` and ``content`` columns, in batches of a few MB."""

    def write_batches(batches: Batches) -> Batches:
        storage = TaskFileSystem()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), contents(batch)):
                with storage.create(f"{location}/{name}") as stream:
                    stream.write(content)
            yield batch.select(["name"])

    output_df = files.select("name", F.col("content").cast("binary"))
    with small_batches(files.sparkSession):
        output_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
            "append"
        ).save()
