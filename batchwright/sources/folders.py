"""Folder operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. ``path`` is absolute and includes the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(raw_path)
        self.path: str = self._root.toString()

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Return the folder for a percent-encoded location URI, as reported by the catalog."""
        return cls(spark, unquote(uri))

    def create(self, subfolder: str = ".") -> None:
        """Create this folder or a subfolder if it does not exist."""
        self._files.mkdirs(self._child(subfolder))

    def is_directory(self) -> bool:
        return self._files.getFileStatus(self._root).isDirectory()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of the non-hidden entries in this folder or a subfolder."""
        entries = self._files.listStatus(self._child(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a hidden temporary file. Never overwrites."""
        target = self._child(name)
        temp_path = self._hadoop_path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            error_type = FileExistsError if self._files.exists(target) else OSError
            raise error_type(f"cannot create {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class SequentialJsonLog:
    """A log of write-once JSON files in a subfolder, numbered consecutively from 1."""

    def __init__(self, root: Folder, subfolder: str):
        self._root, self._subfolder = root, subfolder

    def count(self, lower_bound: int = 0) -> int:
        """Find the latest sequence number by exponential search, avoiding a directory listing."""
        number, step = lower_bound, 1
        while step:
            if self._root.has(self._name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def read(self, number: int) -> str:
        return self._root.read_text(self._name(number))

    def add(self, number: int, text: str) -> None:
        """Write log entry ``number``. Raises ``FileExistsError`` if it already exists."""
        self._root.create_file(self._name(number), text.encode())

    def _name(self, number: int) -> str:
        return f"{self._subfolder}/{number:010d}.json"


class ExclusiveFolder(Folder):
    """A uniquely named folder that is not shared, so its contents are safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove_all_but(self, retained_paths: Collection[str]) -> None:
        """Delete subfolders with no ``retained_paths``, or the whole folder if it contains none."""
        relative_paths = {
            path.removeprefix(self.path)
            for path in retained_paths
            if path.startswith(self.path)
        }
        if not relative_paths:
            self._files.delete(self._root, True)
        elif "" not in relative_paths:
            for name in set(self.names()) - {
                path.split("/")[1] for path in relative_paths
            }:
                self._files.delete(self._child(name), True)


class TemporaryFolder(ExclusiveFolder):
    """A folder that is deleted by ``remove`` or, at the latest, on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, f"{label}-")
        self.create()
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
