"""Path utilities for Hadoop-compatible file systems (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """Hadoop path wrapper for file operations that the DataFrame reader and writer do not offer."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority that Spark would use."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not publish {self._path.toString()}")

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the path. Only use this on paths created by this application."""
        self._files.delete(self._path, True)
