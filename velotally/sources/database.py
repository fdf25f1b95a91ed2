"""Read and write SQL database tables over JDBC."""

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from velotally.sources.key_ranges import quantile_keys, range_conditions

JDBC_CONFIG_PREFIX = "spark.velotally.jdbc."


@dataclass(frozen=True)
class Database:
    """Connection settings for a JDBC database.

    Attributes:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: The maximum number of tasks that connect to the database concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a ``Database`` from the session's ``spark.velotally.jdbc.*`` settings.

        If ``url`` is not set, a local session falls back to a temporary in-memory database.
        Cluster executors cannot reach an in-process database, so ``url`` is required on a cluster.
        """
        options = {
            name.removeprefix(JDBC_CONFIG_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONFIG_PREFIX)
        }
        if "url" in options:
            return cls(options.pop("url"), options)
        # Despite its name, ``local-cluster[...]`` runs its executors in separate processes.
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def replace_table(
        self, table: str, df: DataFrame, index_cols: Sequence[str] = ()
    ) -> None:
        """Overwrite a table's schema and data, and index ``index_cols`` for partitioned reads.

        The index is created after the load to avoid index maintenance during the inserts.
        """
        options = {"batchsize": 10_000, **self.options, "truncate": False}
        writer = df.repartition(self.connections).write.format("jdbc").mode("overwrite")
        writer.options(**options).options(url=self.url, dbtable=table).save()
        if index_cols:
            spark = df.sparkSession
            index_suffix = re.sub(r"\W", "", table)
            index_key = ", ".join(self._quoted(spark, index_cols))
            self._execute(
                spark, f"CREATE INDEX ranges_of_{index_suffix} ON {table} ({index_key})"
            )

    def sql_table_scan(
        self,
        spark: SparkSession,
        table: str,
        partition_cols: Sequence[str],
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Read the selected columns of a table in parallel over multiple connections.

        Each connection reads one range of the integer columns ``partition_cols``. Range boundaries
        are quantiles, so partitions stay balanced on skewed data, and an index on those columns
        avoids full table scans. Numeric filters are pushed down to the database. String filters
        are evaluated in Spark, because a collation may ignore case or trailing spaces.
        """
        properties = {"fetchsize": "10000", **self._properties()}

        def run_query(query: str) -> list[Row]:
            result_df = spark.read.jdbc(
                self.url, f"({query}) asked", properties=properties
            )
            return result_df.collect()

        key_cols = self._quoted(spark, partition_cols)
        predicates = range_conditions(
            key_cols, quantile_keys(run_query, table, key_cols, self.connections)
        )
        df = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        # Spark only pushes down predicates on bare columns, so a no-op concat prevents pushdown.
        string_cols = (name for name, dtype in df.dtypes if dtype == "string")
        no_pushdown_cols = {
            name: F.concat(F.col(f"`{name}`"), F.lit("")) for name in string_cols
        }
        return df.withColumns(no_pushdown_cols).select(*columns)

    def _properties(self) -> dict[str, str]:
        return {name: str(value) for name, value in self.options.items()}

    def _quoted(self, spark: SparkSession, identifiers: Sequence[str]) -> list[str]:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return [dialect.quoteIdentifier(name) for name in identifiers]

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows, which Spark's JDBC source has no API for."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.createStatement().executeUpdate(statement)
