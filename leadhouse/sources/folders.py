"""Directory listing and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# By default a file stream ignores files over a week older than the newest, which could drop late arrivals.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """A directory on a Hadoop-compatible file system. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def file_stamps(self) -> dict[str, dict[str, int]]:
        """Return each entry's `size` and `modified` time (epoch milliseconds), keyed by absolute path."""
        return {
            status.getPath()
            .toUri()
            .getPath(): {
                "size": status.getLen(),
                "modified": status.getModificationTime(),
            }
            for status in self._files.listStatus(self._at("."))
        }

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches `pattern`."""
        return [
            status.getLen()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def remove(self, pattern: str) -> None:
        """Recursively delete matching paths. Use only on paths that the caller created in the same run."""
        for status in self._files.globStatus(self._at(pattern)) or []:
            self._files.delete(status.getPath(), True)

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")
