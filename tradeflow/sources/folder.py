"""A directory on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A thin wrapper around the Hadoop FileSystem operations that the jobs need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    def move_to(self, target: Folder) -> None:
        """Rename this directory. Raise OSError if the target exists or the rename fails."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only if the caller created it in this run."""
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory on application exit. Use only if the caller created it."""
        self._files.deleteOnExit(self._location)

    def write_json(self, name: str, value: Any) -> None:
        """Write a new, small JSON file atomically."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        output_stream = self._files.create(temp_file._location, False)
        try:
            output_stream.write(bytearray(json.dumps(value), "utf-8"))
        finally:
            output_stream.close()
        temp_file.move_to(self / name)

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        input_stream = self._files.open(file._location)
        try:
            return json.loads(bytes(input_stream.readAllBytes()))
        finally:
            input_stream.close()
