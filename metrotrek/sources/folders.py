"""File operations that DataFrame readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._files.makeQualified(self._root).toString()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it can never be partially written."""
        self._files.create(self._hadoop_path(self._root, name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, overwriting any existing one."""
        with closing(
            self._files.create(self._hadoop_path(self._root, name), True)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._hadoop_path(self._root, name))) as stream:
            return stream.readAllBytes().decode()

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and register it for deletion on application exit."""
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    @contextmanager
    def for_a_while(self) -> Iterator[str]:
        """Create the folder, which must not already exist, yield its path and delete it when the context exits."""
        self.create_temporary()
        try:
            yield self.path
        finally:
            self._files.delete(self._root, True)
