"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark

    # Both properties are lazy: each costs several JVM calls, and many locations are only used to
    # build a child path.
    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def holds_parquet_directly(self) -> bool:
        """Return whether this is a file, or a folder with top-level Parquet files."""
        files = self._file_system.globStatus((self / "*.parquet")._hadoop_path)
        return bool(files) or self._file_system.isFile(self._hadoop_path)

    def children(self) -> list[Location]:
        """Return the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [Location(self._spark, entry.getPath().toString()) for entry in entries]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def remove(self) -> None:
        """Delete the path recursively. Use only on unique paths that the caller just created."""
        self._file_system.delete(self._hadoop_path, True)
