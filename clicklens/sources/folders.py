"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import itertools
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def _visible(self, statuses, levels: int) -> list[str]:
        # Concatenate paths in the JVM, because one Py4J call per entry is slow for a long commit history.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        relative_parts = (path.split("/")[-levels:] for path in listing.splitlines())
        return sorted(
            "/".join(parts)
            for parts in relative_parts
            if not parts[-1].startswith(("_", "."))
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        return (
            self._visible(self._files.listStatus(self._path), 1)
            if self._files.exists(self._path)
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of non-hidden entries matching a wildcard glob, such as ``a*/*``."""
        return self._visible(
            self._files.globStatus(self._child(pattern)), pattern.count("/") + 1
        )

    def absolute(self) -> str:
        """Return the fully qualified path, as required by a catalog."""
        return self._files.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Count the path components from the file system root, stopping before the first one with a wildcard."""
        parts = self._files.makeQualified(self._path).toUri().getPath().split("/")
        return sum(
            map(
                bool,
                itertools.takewhile(lambda part: not set(part) & set("*?[{"), parts),
            )
        )

    def usage(self, name: str) -> StorageUsage:
        """Return the file count and total bytes under an entry, as reported by the file system."""
        summary = self._files.getContentSummary(self._child(name))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def remove(self, name: str | None = None) -> bool:
        """Recursively delete an entry, or the directory itself if no name is given. Return whether it existed."""
        return self._files.delete(self._child(name) if name else self._path, True)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_{name}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise OSError(f"could not publish {target_path.toString()}")
