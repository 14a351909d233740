"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the relative path exists in this folder."""
        return self._fs.exists(self._hadoop_path(f"{self.path}/{name}"))

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern. Return 0 if the folder is missing."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the path segment at the first wildcard for each match of a glob pattern."""
        parts = pattern.split("/")
        wildcard_index = next(i for i, part in enumerate(parts) if "*" in part) - len(
            parts
        )
        return [
            status.getPath().toString().split("/")[wildcard_index]
            for status in self._matches(pattern)
        ]

    def values(self, pattern: str) -> list[str]:
        """Extract partition values from the `column=value` segments returned by `names`."""
        return [name.partition("=")[2] for name in self.names(pattern)]

    def mean_file_bytes(self, pattern: str) -> float:
        """Return the mean size in bytes of files matching a glob pattern, or 0 if none match."""
        sizes = [status.getLen() for status in self._matches(pattern)]
        return sum(sizes) / max(1, len(sizes))

    def create(self, name: str = "") -> str:
        """Create this folder or a subfolder and return its path."""
        path = f"{self.path}/{name}".rstrip("/")
        self._fs.mkdirs(self._hadoop_path(path))
        return path

    def create_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        path = self.create(name)
        self._fs.deleteOnExit(self._hadoop_path(path))
        return path

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new staging subfolder, deleting it on exit unless it was renamed."""
        name = f"_staged-{uuid.uuid4().hex}"
        staging_path = self._hadoop_path(self.create(name))
        try:
            yield name
        finally:
            self._fs.delete(staging_path, True)

    def rename(self, old: str, new: str) -> None:
        """Move an entry within this folder. The target path must not already exist."""
        source, target = (
            self._hadoop_path(f"{self.path}/{name}") for name in (old, new)
        )
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"cannot rename {old} to {new} in {self.path}")

    def _matches(self, pattern: str) -> Sequence:
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
