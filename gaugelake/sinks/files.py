"""File utilities for any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path`` (HDFS, object store or local disk)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop = self.hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self.hadoop.exists(self.hadoop_path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` with its scheme and authority, in the format ``glob`` returns."""
        return self.hadoop.makeQualified(self.hadoop_path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, sorted."""
        statuses = self.hadoop.globStatus(self.hadoop_path(pattern)) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self, path: str) -> str:
        """Return the content of a small text file."""
        stream = self.hadoop.open(self.hadoop_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self.hadoop.create(self.hadoop_path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = TempPath(self, posixpath.dirname(path), "_draft").path
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they are missing."""
        self.hadoop.mkdirs(self.hadoop_path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file to ``target``, which must not already exist."""
        self.hadoop.mkdirs(self.hadoop_path(target).getParent())
        if not self.hadoop.rename(self.hadoop_path(source), self.hadoop_path(target)):
            raise OSError(f"could not move {source} to {target}")


class TempPath:
    """A unique path under ``parent`` for a temporary file or directory owned by this run.

    The random suffix prevents collisions with existing data. Only these paths are ever deleted.
    """

    def __init__(self, fs: FileSystem, parent: str, prefix: str) -> None:
        self._files = fs
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the path recursively."""
        self._files.hadoop.delete(self._files.hadoop_path(self.path), True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._files.hadoop.deleteOnExit(self._files.hadoop_path(self.path))
