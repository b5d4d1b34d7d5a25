"""Small-file I/O and directory listing on any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name.strip('/')}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories, or an empty list if this path does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in file_system.listStatus(path)
            if status.isDirectory()
        )

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Raises an error if the file already exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator["Location"]:
        """Create a temporary subdirectory and delete it when the ``with`` block exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = temp_dir._resolve()
        file_system.mkdirs(path)
        try:
            yield temp_dir
        finally:
            file_system.delete(path, True)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
