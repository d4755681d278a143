"""Small-file I/O and folder listings on any file system Spark is configured to access."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ManagedFolder(NamedTuple):
    """A folder allocated and written by this process. Only managed folders are ever deleted."""

    name: str
    path: str
    discard: Callable[[], object]


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a uniquely named managed folder inside `parent`, without creating it."""
        name = f"{prefix}{uuid.uuid4().hex}"
        return self._own(name, f"{parent.rstrip('/')}/{name}")

    def partitions(self, folder: ManagedFolder) -> list[ManagedFolder]:
        """List the subfolders that a partitioned write created in a managed folder."""
        names = (name for name in self.names(folder.path) if "=" in name)
        return [
            self._own(f"{folder.name}/{name}", f"{folder.path}/{name}")
            for name in names
        ]

    def _own(self, name: str, path: str) -> ManagedFolder:
        return ManagedFolder(
            name, path, discard=lambda: self._system.delete(self._path(path), True)
        )
