"""File operations for table storage on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the pattern, relative to this folder."""
        statuses = self._files.globStatus(self._path_class(self._root, pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def last_first(self, pattern: str) -> Iterator[str]:
        """Iterate over the `glob` results in reverse order, fetching each path lazily from the JVM."""
        statuses = self._files.globStatus(self._path_class(self._root, pattern)) or []
        return (
            statuses[i].getPath().toString()[len(self.path) + 1 :]
            for i in reversed(range(len(statuses)))
        )

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        path = self._path_class(self._root, name)
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path, final_path = (
            self._path_class(self._root, name + suffix) for suffix in (".draft", "")
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, final_path):
            raise OSError(f"{self.path}/{name} could not be created")


class TemporaryFolder(HadoopFolder):
    """A newly created folder with a random name. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def release(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
