"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage."""

    def __init__(self, spark: SparkSession, path: str, fs: Any = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._hadoop("Path", self.path)
        self._system = fs or self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self._system)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves the same on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def rename(self, name: str) -> None:
        """Rename the directory within its parent. The target must not exist."""
        target = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/{name}", self._system
        )
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {name}")

    def move_to(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matching(pattern))

    def _matching(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        return self._system.listStatus(self._path, self._hadoop("GlobFilter", pattern))

    def _hadoop(self, class_name: str, argument: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")(argument)


class ManagedFolder(Folder):
    """A directory created by this run. No other directories are ever deleted.

    Unless moved to a permanent location, it is deleted when Spark exits at the latest.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._path)

    def move_to(self, target: Folder) -> None:
        """Move the directory to a permanent location, which must not exist."""
        super().move_to(target)
        self.follow(target)

    def follow(self, target: Folder) -> None:
        """Update the path and cancel delete-on-exit after this directory or a parent has moved."""
        self._system.cancelDeleteOnExit(self._path)
        self.path, self._path = target.path, target._path

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
