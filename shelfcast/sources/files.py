"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: object) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._system.exists(self._as_path(self.path))

    def has(self, name: str) -> bool:
        return self._system.exists(self._as_path(self / name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = (
            self._system.listStatus(self._as_path(self.path)) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str) -> str:
        self._system.mkdirs(self._as_path(self / name))
        return self / name

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a temporary subdirectory and delete it recursively on exit."""
        path = self.make(f"temporary-{uuid4().hex}")
        try:
            yield path
        finally:
            self._system.delete(self._as_path(path), True)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._as_path(self / name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._as_path(self / name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._as_path(self / name))) as stream:
            return stream.readAllBytes().decode()

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory here from the same file system, failing if the target already exists."""
        target = self._as_path(self / name)
        if self._system.exists(target):
            raise FileExistsError(self / name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._as_path(source), target):
            raise OSError(f"could not move {source} to {self / name}")
