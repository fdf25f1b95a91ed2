"""Register views in the Spark catalog for SQL access from any session on the same metastore."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velotally.sources.files import Folder

_DEFINITION_HASH_PROPERTY = "velotally.definition"


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A catalog database, created if missing. Defaults to the session's current database.

    This class creates only views, so it can never drop a table or its files.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")

    def __getitem__(self, name: str) -> str:
        """Return a relation's qualified name, which a temporary view cannot shadow."""
        return f"{identifier(self.database)}.{identifier(name)}"

    def define(self, name: str, query: str, comment: str) -> None:
        """Create or replace a view, dropping any temporary view that would shadow it.

        A view with an unchanged definition is not replaced, which avoids a metastore write.
        """
        digest = hashlib.sha256(f"{comment}\n{query}".encode()).hexdigest()
        if self._properties(name).get(_DEFINITION_HASH_PROPERTY) != digest:
            view_clauses = f"COMMENT {quote_sql_string(comment)} TBLPROPERTIES ('{_DEFINITION_HASH_PROPERTY}' = '{digest}')"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self[name]} {view_clauses} AS {query}"
            )
        if self.database == self.spark.catalog.currentDatabase():
            self.spark.catalog.dropTempView(name)

    def link(self, name: str, location: str, schema: StructType) -> None:
        """Expose a Parquet file or folder as a view with the given schema.

        A session caches the file listing of a ``CREATE TABLE ... LOCATION`` table until it is
        refreshed. A view over the path lists files on every query, so it sees external writes.
        """
        uri = Folder(self.spark, location).uri
        columns = ", ".join(
            "CAST({0} AS {1}) AS {0}".format(
                identifier(field.name), field.dataType.simpleString()
            )
            for field in schema
        )
        self.define(
            name,
            f"SELECT {columns} FROM parquet.{identifier(uri)}",
            f"The rows in {uri}",
        )

    def replace_table(self, name: str, df: DataFrame, folder: str) -> DataFrame:
        """Replace a table's schema and data, and return the stored table.

        Data is written to a new subfolder, and the view is repointed only once the write completes.
        This lets ``df`` be derived from the table itself and leaves running queries unaffected.
        """
        location = f"{folder}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(location)
        self.link(name, location, df.schema)
        return self.spark.table(self[name])

    def _properties(self, name: str) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self[name]):
            return {}
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self[name]}").collect())
