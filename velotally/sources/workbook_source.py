"""A Spark data source for batch and streaming reads of the workbook cells in an inbox.

Small workbooks are packed into shared partitions, and large ones are split by sheet. Filters on
file metadata or on sheet index and name are applied before parsing. Unlike Spark's file sources,
this one does not skip bad files: an empty, corrupt or misplaced file produces an ``error`` row.

A stream records the files it discovers in a *journal*, one page per micro-batch, and its offset is
the page count. A micro-batch therefore covers the same files after a restart, and only new files
are processed. An overwritten file is ingested again.
"""

import json
import operator
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from velotally.sources.files import Folder
from velotally.sources.inbox import MAX_BATCH_BYTES, ROSTER_FORMATS, parse_inbox_path
from velotally.sources.scratch import materialize
from velotally.sources.task_files import Batches, TaskFileSystem
from velotally.sources.workbook_scan import (
    SCANNED_CELLS_SCHEMA,
    iter_cell_batches,
    cells_or_error,
    read_sheet_sizes,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Compressed XML is slow to parse, so partitions are much smaller than they would be for Parquet.
PARTITION_BYTES = 4 << 20
MISPLACED_ERROR = "the location names no race"

_FILE_METADATA_SCHEMA = pa.schema(
    {
        "race_id": pa.int64(),
        "book_kind": pa.string(),
        "upload_id": pa.int64(),
        "uploaded_at": pa.timestamp("us", "UTC"),
        "file_name": pa.string(),
        "path": pa.string(),
        "length": pa.int64(),
    }
)
_FILE_FILTER_COLUMNS = {"race_id", "book_kind", "upload_id", "file_name"}
_SHEET_FILTER_COLUMNS = {"sheet_idx", "sheet_name"}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def scan_inbox(
    spark: SparkSession, folder: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Parse and materialize the inbox cells that match the ``where`` condition.

    Spark reuses the filters pushed down for one query in later queries on the same loaded source.
    Materializing ensures that the source is queried only once, and avoids parsing the files again.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    return materialize(
        _load(spark, spark.read, folder, pushdown=True, **options).where(where)
    )


def stream_inbox(
    spark: SparkSession, folder: str, journal: str, **options: object
) -> DataFrame:
    """Stream the cells of workbooks as they arrive in an inbox. Keep the journal with the checkpoint."""
    return _load(
        spark, spark.readStream, folder, journal=Folder(spark, journal).uri, **options
    )


def _load(spark: SparkSession, reader, folder: str, **options: object) -> DataFrame:
    spark.dataSource.register(WorkbookSource)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    return (
        reader.format(WorkbookSource.name())
        .options(**options)
        .load(Folder(spark, folder).uri)
    )


class WorkbookSource(api.DataSource):
    """The ``workbooks`` data source. Its path must be the fully qualified URI of an inbox.

    Options:
        bookKind: Read only workbooks of this kind, plus any misplaced files.
        partitionBytes, minPartitions: Control how files are split into partitions.
        pushdown: Enable filter pushdown. The source must then be reloaded for each query.
        journal: Streaming only. The fully qualified URI of the journal.
        maxBytesPerTrigger: Streaming only. A soft limit on the size of a micro-batch.
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> StructType:
        return from_arrow_schema(
            pa.unify_schemas([_FILE_METADATA_SCHEMA, SCANNED_CELLS_SCHEMA])
        )

    def reader(self, schema: StructType) -> api.DataSourceReader:
        return (
            _WorkbookPushdownReader
            if self.options.get("pushdown") == "true"
            else _WorkbookReader
        )(self.options)

    def streamReader(self, schema: StructType) -> api.DataSourceStreamReader:
        return _WorkbookStreamReader(self.options)


@dataclass
class _WorkbookPartition(api.InputPartition):
    """Files to read, each with its sheet indexes, or None for all sheets that match the filters."""

    parts: list[tuple[dict, list[int] | None]] = field(default_factory=list)
    size: int = 0

    def add(self, file: dict, sheet_idx: int | None, size: int) -> None:
        self.size += size
        if self.parts and self.parts[-1][0] is file:
            self.parts[-1][1].append(sheet_idx)
        else:
            self.parts.append((file, sheet_idx and [sheet_idx]))


class _WorkbookReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.options = options
        self.conditions: list[api.Filter] = []

    def files(self) -> Iterator[dict]:
        """Yield the metadata of each file that matches the filters, without opening it."""
        for entry in TaskFileSystem().entries(self.options["path"], recursive=True):
            path, length = entry["path"], entry["length"]
            file = dict(
                zip(
                    _FILE_METADATA_SCHEMA.names,
                    (*parse_inbox_path(path, entry["modified_at"]), path, length),
                )
            )
            kind = file["book_kind"]
            matches_kind = kind is None or kind == self.options.get("bookKind", kind)
            if (
                length is not None
                and matches_kind
                and kind not in ROSTER_FORMATS
                and self._wants(file)
            ):
                yield file

    def partitions(self) -> Sequence[_WorkbookPartition]:
        return self.deal(list(self.files()))

    def deal(self, files: Sequence[dict]) -> Sequence[_WorkbookPartition]:
        """Pack files into partitions, splitting oversized files by sheet."""
        max_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        avg_bytes = sum(file["length"] for file in files) // int(
            self.options.get("minPartitions", 1)
        )
        partitions = [_WorkbookPartition()]
        for file in files:
            sheets = self._sheets(file) if file["length"] > max_bytes else None
            for sheet_idx, size in (
                [(None, file["length"])] if sheets is None else sheets
            ):
                if partitions[-1].size > min(max_bytes, avg_bytes):
                    partitions.append(_WorkbookPartition())
                partitions[-1].add(file, sheet_idx, size)
        return partitions

    def read(self, partition: _WorkbookPartition) -> Batches:
        storage = TaskFileSystem()
        metadata = pa.RecordBatch.from_pylist(
            [file for file, _ in partition.parts], _FILE_METADATA_SCHEMA
        )
        return iter_cell_batches(
            metadata, (self._cells(storage, *part) for part in partition.parts)
        )

    def _wants(self, values: dict) -> bool:
        """Return whether ``values`` satisfies all pushed filters on its columns. Nulls never match."""
        return all(
            values[column] is not None
            and _COMPARISONS[type(predicate)](values[column], predicate.value)
            for predicate in self.conditions
            if (column := predicate.attribute[0]) in values
        )

    def _sheets(self, file: dict) -> list[tuple[int, int]] | None:
        """Return the index and compressed size of each matching sheet, or None if the file cannot be split."""
        if file["race_id"] is None:
            return None
        sheets = read_sheet_sizes(file["path"])
        return sheets and [
            (sheet_idx, size)
            for sheet_idx, name, size in sheets
            if self._wants({"sheet_idx": sheet_idx, "sheet_name": name})
        ]

    def _cells(
        self, storage: TaskFileSystem, file: dict, sheet_indexes: list[int] | None
    ) -> Iterable[tuple]:
        def should_read_sheet(sheet_idx: int, name: str) -> bool:
            in_partition = sheet_indexes is None or sheet_idx in sheet_indexes
            return in_partition and self._wants(
                {"sheet_idx": sheet_idx, "sheet_name": name}
            )

        null_cell = [None] * (len(SCANNED_CELLS_SCHEMA) - 1)
        if file["race_id"] is None:
            return [(*null_cell, MISPLACED_ERROR)]
        try:
            return cells_or_error(storage.read(file["path"]), should_read_sheet)
        except FileNotFoundError:
            return [(*null_cell, "the file was removed before it was read")]


class _WorkbookPushdownReader(_WorkbookReader):
    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        """Push down file and sheet filters. Spark re-evaluates sheet filters, because error rows have no sheet."""
        for predicate in filters:
            column = predicate.attribute[0] if type(predicate) in _COMPARISONS else None
            if column in _FILE_FILTER_COLUMNS | _SHEET_FILTER_COLUMNS:
                self.conditions.append(predicate)
            if column not in _FILE_FILTER_COLUMNS:
                yield predicate


class _WorkbookStreamReader(api.DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._reader = _WorkbookReader(options)
        self._journal = options["journal"]
        self._batch_bytes = int(options.get("maxBytesPerTrigger", MAX_BATCH_BYTES))
        self._pages, self._seen = 0, set()

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        """List the inbox once and write the oldest unseen files, up to the batch size, to a new journal page."""
        storage = TaskFileSystem()
        self._catch_up(storage)
        new_files = (
            file
            for file in self._reader.files()
            if self._version(file) not in self._seen
        )
        page, page_bytes = [], 0
        for file in sorted(
            new_files, key=lambda file: (file["uploaded_at"] or 0, file["path"])
        ):
            if page_bytes < self._batch_bytes:
                page.append(file)
                page_bytes += file["length"]
        if page:
            with storage.create(self._location(self._pages)) as stream:
                stream.write(json.dumps(page).encode())
            self._catch_up(storage)
        return {"pages": self._pages}

    def partitions(self, start: dict, end: dict) -> Sequence[_WorkbookPartition]:
        storage = TaskFileSystem()
        pages = (
            self._page(storage, page_no)
            for page_no in range(start["pages"], end["pages"])
        )
        latest_by_path = {file["path"]: file for page in pages for file in page}
        return self._reader.deal(list(latest_by_path.values()))

    def read(self, partition: _WorkbookPartition) -> Batches:
        return self._reader.read(partition)

    def _catch_up(self, storage: TaskFileSystem) -> None:
        while storage.exists(self._location(self._pages)):
            self._seen.update(map(self._version, self._page(storage, self._pages)))
            self._pages += 1

    def _location(self, page_no: int) -> str:
        return f"{self._journal}/{page_no:08d}.json"

    def _page(self, storage: TaskFileSystem, page_no: int) -> list[dict]:
        return json.loads(storage.read(self._location(page_no)))

    @staticmethod
    def _version(file: dict) -> tuple:
        return file["path"], file["length"], file["uploaded_at"]
