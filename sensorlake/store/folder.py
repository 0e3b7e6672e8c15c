"""File operations on any file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from sensorlake.session import make_work_path


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet. Names may be nested relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of non-hidden files and directories in this directory or in `subdir`."""
        return sorted(self._entries(subdir))

    def files(self, subdir: str) -> dict[str, int]:
        """Recursively list the non-hidden files in `subdir`, mapping each path to its size in bytes."""
        file_sizes = {}
        for name, status in sorted(self._entries(subdir).items()):
            file_sizes |= (
                self.files(f"{subdir}/{name}")
                if status.isDirectory()
                else {f"{subdir}/{name}": status.getLen()}
            )
        return file_sizes

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path_of(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path_of(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Atomically create a file. An existing file is never overwritten."""
        target = self._path_of(name)
        temp_path = self._new_path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. This is a no-op if it has already been renamed."""
        source = self._path_of(name)
        target = self._path_of(new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not (
            self._files.exists(source) and self._files.rename(source, target)
        ) and not self._files.exists(target):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}")

    def _entries(self, subdir: str) -> dict[str, Any]:
        dir_path = self._path_of(subdir)
        statuses = (
            self._files.listStatus(dir_path) if self._files.exists(dir_path) else []
        )
        return {
            name: status
            for status in statuses
            if not (name := status.getPath().getName()).startswith((".", "_"))
        }

    def _path_of(self, name: str) -> Any:
        return self._new_path(self._location, name) if name else self._location


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    folder = Folder(spark, make_work_path(spark, purpose))
    folder._files.mkdirs(folder._location)
    try:
        yield folder
    finally:
        folder._files.delete(folder._location, True)
