"""Directory operations on the cluster's shared storage: HDFS, an object store or a mounted disk."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.uri}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def last(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob pattern, or None."""
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.uri)
        matches = self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make(self, name: str) -> str:
        """Create a subdirectory and return its path."""
        self._fs.mkdirs(self._at(name))
        return self.path(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting an existing destination."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot move {name} to {self.path(new_name)}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._own_path = self._hadoop_path(self.uri)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def keep(self) -> None:
        """Cancel the deletion of the directory on exit."""
        self._fs.cancelDeleteOnExit(self._own_path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._own_path, True)
        self._fs.cancelDeleteOnExit(self._own_path)
