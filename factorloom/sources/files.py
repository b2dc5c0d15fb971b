"""Lightweight file utilities built on the Hadoop FileSystem API."""

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory at any path or URI supported by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses or ())

    def read_head(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of the file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_json(self) -> dict | None:
        """Parse a small JSON file. Return None if it is missing or malformed, e.g. after an interrupted write."""
        if not self.exists():
            return None
        try:
            return json.loads(self.read_head(self.size()))
        except ValueError:
            return None

    def write_json(self, content: dict, overwrite: bool = True) -> None:
        """Write a small JSON file. Fails if the file exists and ``overwrite`` is False."""
        text = json.dumps(content, ensure_ascii=False, indent=1, default=str)
        stream = self._file_system.create(self._hadoop_path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def draft(self) -> "Location":
        """Return a unique hidden sibling path for staging writes to this location."""
        parent, separator, name = self.path.rpartition("/")
        return Location(
            self.spark, f"{parent}{separator}_{name}.{uuid.uuid4().hex}.draft"
        )

    def move_to(self, target: "Location") -> None:
        """Atomically rename this file or directory. A file overwrites any existing file at ``target``."""
        target._file_system.mkdirs(target._hadoop_path.getParent())
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        fs = target._file_system
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(self._hadoop_path, target._hadoop_path, options)


class TemporaryFolder(Location):
    """A directory created and owned by this object, deleted by ``discard`` or on application exit."""

    def __init__(self, place: Location):
        super().__init__(place.spark, place.path)
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
