"""Folders on any file system that Spark supports: local disk, HDFS or an object store.

This module handles only small metadata files; table data is always read and written by Spark.
"""

import uuid
from contextlib import closing
from functools import cached_property
from typing import Self
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Supports adding content, but not deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        # Qualify relative paths, or the catalog would resolve them against its warehouse directory.
        if not path.startswith("/") and not urlsplit(path).scheme:
            self.path = self._file_system.makeQualified(self._hadoop_path).toString()

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.path!r})"

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._file_system.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def new_folder(self, prefix: str) -> "OwnedFolder":
        """Create a uniquely named subfolder."""
        folder = OwnedFolder(
            self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex[:16]}"
        )
        folder.create()
        return folder

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Write a small file atomically, without overwriting an existing file."""
        temp_path = self._child(f".pending-{uuid.uuid4().hex}")
        target_path = self._child(name)
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path.suffix(f"/{name}")


class OwnedFolder(Folder):
    """A folder this process created with ``new_folder``. Only owned folders can be deleted.

    When used as a context manager, the folder is deleted on exit.
    """

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the driver JVM shuts down."""
        self._file_system.deleteOnExit(self._hadoop_path)
