"""Small-file I/O on any file system supported by Spark (HDFS, object stores, local)."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    path: str
    size: int
    changed_millis: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Folder:
    """Hadoop FileSystem wrapper that resolves paths relative to a base directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        base_path = self._new_path(str(location))
        self.file_system = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self.file_system.makeQualified(base_path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def hadoop_path(self, name: str):
        return self._new_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self.file_system.getContentSummary(
            self._new_path(self.location)
        ).getLength()

    def files(self) -> Iterator[File]:
        """Yield this folder's files, including hidden ones. The location may be a file or glob."""
        for match in self.file_system.globStatus(self._new_path(self.location)) or []:
            for status in self.file_system.listStatus(match.getPath()):
                if status.isFile():
                    path = status.getPath().toString()
                    yield File(path, status.getLen(), status.getModificationTime())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of `names(pattern)` without fetching the others from the JVM."""
        statuses = self._matching(pattern)
        return statuses[-1].getPath().getName() if len(statuses) else None

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        self.write_bytes(temp_name, text.encode())
        temp_path = self.hadoop_path(temp_name)
        if self.exists(name) or not self.file_system.rename(
            temp_path, self.hadoop_path(name)
        ):
            raise FileExistsError(self.path(name))

    def _matching(self, pattern: str):
        return self.file_system.globStatus(self.hadoop_path(pattern)) or []
