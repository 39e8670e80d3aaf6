"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they support the same URI schemes and credentials as the
Parquet jobs.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but a local disk does not, so threads need a lock.
_PUBLISH_LOCK = threading.Lock()


class FileStatus(NamedTuple):
    """A file's size in bytes and last modification time."""

    size: int
    modified_ms: int


class Folder:
    """A folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._make_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The path as a URI, with special characters escaped."""
        return self._make_path(self.path).toUri().toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._make_path(self.path))

    def child(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._system.exists(self._make_path(self.child(name)))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder."""
        listing = self._system.listStatus(self._make_path(self.child(subfolder)))
        return sorted(status.getPath().getName() for status in listing)

    def files(self, suffix: str) -> dict[str, FileStatus]:
        """Return the status of each file ending in ``suffix``, including hidden and empty files."""
        if not self.has(""):
            raise FileNotFoundError(f"there is no folder {self.path}")
        statuses = {}
        for status in self._system.listStatus(self._make_path(self.path)):
            name = status.getPath().getName()
            if name.endswith(suffix) and not status.isDirectory():
                statuses[name] = FileStatus(
                    status.getLen(), status.getModificationTime()
                )
        return statuses

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._make_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Write a small file atomically. Return ``False`` if it already exists."""
        target_path = self._make_path(self.child(name))
        temp_path = self._make_path(self.child(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _PUBLISH_LOCK:
            published = not self._system.exists(target_path) and self._system.rename(
                temp_path, target_path
            )
        if not published:
            self._system.delete(temp_path, False)
            if not self._system.exists(target_path):
                raise OSError(f"could not create {self.child(name)}")
        return published

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder, deleted on application exit, and return its path."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._make_path(path))
        self._system.deleteOnExit(self._make_path(path))
        return path

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[str]:
        """Like :meth:`temporary_child`, but delete the subfolder when the context exits."""
        path = self.temporary_child(prefix)
        try:
            yield path
        finally:
            self._system.delete(self._make_path(path), True)
