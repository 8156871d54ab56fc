"""File listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, supporting local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_type = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching ``pattern``, or an empty list if the folder does not exist."""
        depth = pattern.count("/") + 1
        if not (statuses := self._fs.globStatus(self._child(pattern))):
            return []
        # Fetch all paths as one string to avoid several Py4J round trips per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def head(self, name: str, length: int) -> bytes:
        """Read the first ``length`` bytes of a file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getLen()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer has made {self.path}/{name}")

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._child(name), False).close()

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted on application exit. It must not already exist."""
        child = self._child(name)
        if self._fs.exists(child) or not self._fs.mkdirs(child):
            raise OSError(f"cannot create a new folder {self.path}/{name}")
        self._fs.deleteOnExit(child)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a subfolder that is deleted when the ``with`` block exits. It must not already exist."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._fs.delete(self._child(name), True)
            self._fs.cancelDeleteOnExit(self._child(name))

    def signature(self, name: str) -> str:
        """Fingerprint a file or subfolder by size, file count and modification time, for change detection."""
        child = self._child(name)
        summary = self._fs.getContentSummary(child)
        mtime = self._fs.getFileStatus(child).getModificationTime()
        return f"{name}:{summary.getLength()}:{summary.getFileCount()}:{mtime}"

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
