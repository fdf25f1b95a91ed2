"""Parquet tables with atomic multi-table commits, stored in a plain directory.

A load must replace a race in several tables at once and may be interrupted at any time, which
``mode("overwrite")`` cannot handle. Commits are therefore append-only: Spark writes the new rows
and the keys they supersede to a new folder, and a small manifest then publishes them atomically.
Readers drop superseded rows with an anti join (merge-on-read). The cost of a change scales with
the rows it touches rather than the table size, and a large race is written by many tasks.

This module never deletes files. Table subfolders not returned by :meth:`Store.live_folders` belong
to old versions and can be expired by the operator. A store supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotally.operators.columns import union_sources
from velotally.parallel import run_concurrently
from velotally.sources.catalog import identifier
from velotally.sources.files import Folder
from velotally.sources.scratch import create_scratch_folder

# Number of same-generation parts that are compacted into one part of the next generation. Tiered
# compaction keeps the part count low for frequently updated tables and limits write amplification.
FOLD_PARTS = 8

# Listener name -> (store location, callback run after each commit this process makes to that store).
_commit_listeners: dict[str, tuple[str, Callable[["Snapshot"], object]]] = {}


@dataclass(frozen=True)
class TablePart:
    """The rows from a single write, and the (folder, key columns) identifying the rows they supersede."""

    rows: str
    supersedes: list[tuple[str, list[str]]] = field(default_factory=list)
    generation: int = 0


class Snapshot:
    """A view of all tables at one version, with the job progress markers stored in ``marks``."""

    def __init__(self, folder: Folder, version: int):
        self._folder = folder
        self.version = version
        manifest = (
            json.loads(folder.read_text(_manifest_path(version))) if version else {}
        )
        self.marks: dict = manifest.get("marks", {})
        tables = manifest.get("tables", {}).items()
        self._schemas = {
            name: StructType.fromJson(table["schema"]) for name, table in tables
        }
        self._parts = {
            name: [TablePart(**part) for part in table["parts"]]
            for name, table in tables
        }

    def __contains__(self, table: str) -> bool:
        return table in self._parts

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it does not exist and ``like`` is given, return an empty DataFrame with that schema."""
        if table in self:
            return self._resolve(self._schemas[table], self._parts[table])
        if like is None:
            raise KeyError(f"no table {table!r} in {self._folder.uri}")
        return like.limit(0)

    def folders(self) -> set[str]:
        """Return the paths of all folders referenced by this snapshot."""
        parts = [part for table_parts in self._parts.values() for part in table_parts]
        names = {part.rows for part in parts} | {
            name for part in parts for name, _ in part.supersedes
        }
        return set(map(self._folder.path, names))

    def _load(
        self, name: str, schema: StructType, columns: Sequence[str] = ()
    ) -> DataFrame:
        read_schema = StructType([schema[column] for column in columns or schema.names])
        df = self._folder.spark.read.schema(read_schema).parquet(
            self._folder.path(name)
        )
        return df.select(*map(identifier, read_schema.names))

    def _superseded(
        self, schema: StructType, parts: Sequence[TablePart], first: int = 0
    ) -> dict[tuple, DataFrame]:
        """Map each set of key columns to its superseded keys, tagged with the superseding part's index."""
        dfs_by_key = defaultdict(list)
        for index, part in enumerate(parts[first:], first):
            for name, key in part.supersedes:
                keys = self._load(name, schema, key)
                dfs_by_key[tuple(key)].append(keys.withColumn("_by", F.lit(index)))
        return {key: union_sources(*dfs) for key, dfs in dfs_by_key.items()}

    def _resolve(self, schema: StructType, parts: Sequence[TablePart]) -> DataFrame:
        """Union the parts and drop rows superseded by a later part."""
        part_dfs = (
            self._load(part.rows, schema).withColumn("_part", F.lit(index))
            for index, part in enumerate(parts)
        )
        rows = union_sources(*part_dfs)
        for key, keys in self._superseded(schema, parts, first=1).items():
            key_conditions = [
                F.col(f"old.{column}") == F.col(f"new.{column}") for column in key
            ]
            is_newer = F.col("_by") > F.col("_part")
            rows = rows.alias("old").join(
                keys.alias("new"), [*key_conditions, is_newer], "left_anti"
            )
        return rows.drop("_part")


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to others until published.

    Write methods return the rows as stored, so that later steps do not recompute them.
    """

    def __init__(self, folder: Folder, version: int):
        super().__init__(folder, version)
        self.version = version + 1

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table's schema and contents."""
        self._parts.pop(table, None)
        return self.append(table, rows)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._add_and_load(table, TablePart(self._write_rows(table, rows)))

    def append_partitioned(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Append partitioned rows. They are not read back, since that would list every partition."""
        self._add(
            table, TablePart(self._write_rows(table, rows, partition_by)), partition_by
        )

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert rows, replacing all existing rows with a matching key."""
        name = self._write_rows(table, rows)
        return self._add_and_load(table, TablePart(name, [(name, list(key))]))

    def replace(self, table: str, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Delete all existing rows that match ``keys``, and insert ``rows``."""
        return self.replace_all({table: rows}, keys)[0]

    def replace_all(
        self, tables: Mapping[str, DataFrame], keys: DataFrame
    ) -> list[DataFrame]:
        """Like :meth:`replace`, but apply the same keys to several tables and write them concurrently."""
        superseded_keys = []
        if any(table in self for table in tables):
            superseded_keys = [
                (self._write("superseded_keys", keys.distinct()), keys.columns)
            ]

        def write_table(table: str) -> DataFrame:
            return self._add_and_load(
                table,
                TablePart(self._write_rows(table, tables[table]), superseded_keys),
            )

        return run_concurrently(
            self._folder.spark, *(partial(write_table, table) for table in tables)
        )

    def new_folder(self, prefix: str) -> str:
        """Generate a unique folder name under ``prefix``, relative to the store root."""
        return f"{prefix}/v{self.version:08d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, prefix: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        name = self.new_folder(prefix)
        if "race_id" in rows.columns:
            # Cluster rows by race so that queries for a few races can skip most of each file.
            rows = rows.sortWithinPartitions(*partition_by, "race_id")
        rows.write.partitionBy(*partition_by).parquet(self._folder.path(name))
        return name

    def _write_rows(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        if table not in self:
            self._schemas[table] = rows.schema.toNullable()
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in self._schemas[table]
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{table} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        return self._write(table, rows, partition_by)

    def _add_and_load(self, table: str, part: TablePart) -> DataFrame:
        self._add(table, part)
        return self._load(part.rows, self._schemas[table])

    def _add(
        self, table: str, part: TablePart, partition_by: Sequence[str] = ()
    ) -> None:
        schema = self._schemas[table]
        parts = self._parts.setdefault(table, [])
        parts.append(part)
        # Exclude the first part from compaction, because it usually holds most of the table.
        while (
            len(parts) > FOLD_PARTS
            and parts[-FOLD_PARTS].generation == parts[-1].generation
        ):
            recent_parts = parts[-FOLD_PARTS:]
            superseded_keys = [
                (
                    self._write("superseded_keys", keys.select(*key).distinct()),
                    list(key),
                )
                for key, keys in self._superseded(schema, recent_parts).items()
            ]
            merged_df = self._resolve(schema, recent_parts).hint(
                "rebalance", *partition_by
            )
            merged_folder = self._write(table, merged_df, partition_by)
            parts[-FOLD_PARTS:] = [
                TablePart(
                    merged_folder, superseded_keys, recent_parts[0].generation + 1
                )
            ]

    def _publish(self) -> None:
        tables = {
            name: {
                "schema": self._schemas[name].jsonValue(),
                "parts": list(map(asdict, parts)),
            }
            for name, parts in self._parts.items()
        }
        manifest = json.dumps({"tables": tables, "marks": self.marks})
        self._folder.create_text(_manifest_path(self.version), manifest)


class Store:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._seen = 0

    @property
    def version(self) -> int:
        """The latest committed version. Manifests are listed only if the cached version's is missing."""
        if not self.folder.exists(_manifest_path(self._seen)):
            self._seen = int(
                (self.folder.last("_commits/*.json") or "0").removesuffix(".json")
            )
        while self.folder.exists(_manifest_path(self._seen + 1)):
            self._seen += 1
        return self._seen

    def follow(self, name: str, listener: Callable[[Snapshot], object]) -> None:
        """Call ``listener`` with a snapshot now and after each commit. Replaces any listener of the same name."""
        listener(self.snapshot())
        _commit_listeners[name] = self.folder.uri, listener

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest version, isolated from later commits."""
        return Snapshot(self.folder, self.version)

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and publish its writes atomically if the block exits without an error."""
        commit = Commit(self.folder, self.version)
        yield commit
        commit._publish()
        for location, listener in list(_commit_listeners.values()):
            if location == self.folder.uri:
                listener(commit)

    def replace_table(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace one table's schema and contents, and return it as stored."""
        with self.commit() as commit:
            return commit.overwrite(table, rows)

    def replace_all(self, tables: Mapping[str, DataFrame], keys: DataFrame) -> None:
        """In one commit, replace the rows that match ``keys`` in each of the tables."""
        with self.commit() as commit:
            commit.replace_all(tables, keys)

    def compact(self, table: str) -> None:
        """Rewrite a table without its superseded rows, range-partitioned by race.

        This is worthwhile once much of a table has been replaced. A large race spans several files.
        """
        with self.commit() as commit:
            rows = commit.read(table)
            commit.overwrite(
                table, rows.repartitionByRange("race_id", F.xxhash64(*rows.columns))
            )

    def live_folders(self) -> set[str]:
        """Return the paths of all folders referenced by the latest version."""
        return self.snapshot().folders()


def remove_commit_listener(name: str) -> None:
    """Unregister the named commit listener, if it exists."""
    _commit_listeners.pop(name, None)


def _manifest_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store on shared storage for the lifetime of the application."""
    return Store(spark, create_scratch_folder(spark, "store"))
