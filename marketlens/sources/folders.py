"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._new_path(location)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves identically in every session."""
        return self.file_system.makeQualified(self.path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the entry names matching a glob, or an empty list if the directory is missing."""
        entries = self.file_system.globStatus(self._new_path(self.path, pattern))
        return [entry.getPath().getName() for entry in entries or ()]

    def has(self, relative_path: str) -> bool:
        """Return whether the path exists under this directory."""
        return self.file_system.exists(self._new_path(self.path, relative_path))

    def touch(self, relative_path: str) -> None:
        """Create an empty file under this directory, failing if it exists."""
        self.create(relative_path, b"")

    def create(self, relative_path: str, content: bytes) -> None:
        """Write a small file under this directory, failing if it exists."""
        with closing(
            self.file_system.create(self._new_path(self.path, relative_path), False)
        ) as stream:
            stream.write(content)

    def read(self, relative_path: str) -> bytes:
        """Return the contents of a small file under this directory."""
        with closing(
            self.file_system.open(self._new_path(self.path, relative_path))
        ) as stream:
            return bytes(stream.readAllBytes())
