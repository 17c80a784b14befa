"""File and directory operations through the Hadoop FileSystem API that Spark uses for I/O."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def literal_path(path: StoragePath | str) -> str:
    """Escape glob characters in a path so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class StoragePath:
    """A path on any file system the session can access. `str()` returns it fully qualified."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names matching a glob. Intended for small listings, such as a commit log."""
        statuses = self._system.globStatus(
            self._path_class(f"{literal_path(self)}/{pattern}")
        )
        return [status.getPath().getName() for status in statuses or []]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        if not self._system.createNewFile(self._path):
            raise FileExistsError(str(self))

    def write_new_file(self, content: bytes) -> None:
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, target: StoragePath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a unique subfolder path without creating the folder."""
        return ManagedFolder(self._spark, str(self), prefix)


class ManagedFolder(StoragePath):
    """A folder with a unique random name. This is the only path type that supports deletion.

    As a context manager, it creates the folder on entry and deletes it on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def __enter__(self) -> ManagedFolder:
        self.make_folder()
        return self

    def __exit__(self, *_) -> None:
        self.remove()
