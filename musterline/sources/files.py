"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        if not uri:
            raise ValueError("a location is required")
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def stamp(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_number(self) -> int:
        """Return the highest numeric entry name in this directory, or 0 if there is none."""
        return max((int(name) for name in self.names() if name.isdecimal()), default=0)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this file or directory, failing if `target` already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target.uri}; is another writer at work?"
            )

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only on paths the application created."""
        self._system.deleteOnExit(self._path)


def files_digest(spark: SparkSession, urls: Iterable[str]) -> str:
    """Return a digest that changes when any of the files is added, removed or rewritten."""
    file_stats = [(url, Location(spark, unquote(url)).stamp()) for url in sorted(urls)]
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()
