"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or ``[]`` if the directory doesn't exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._resolve(""))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        if self.exists(name):
            raise FileExistsError(self.path_of(name))
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            for line in lines:
                stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        if not self._files.rename(self._resolve(temp_name), self._resolve(name)):
            raise OSError(f"could not create {self.path_of(name)}")

    def _resolve(self, name: str):
        return self._hadoop.Path(self.path_of(name))
