"""Helpers for folders and small metadata files on any file system configured in Spark."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, which Spark and Hadoop would otherwise treat as wildcards."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(
        self, spark: SparkSession, location: str, parent: Folder | None = None
    ):
        """If ``parent`` is given, resolve ``location`` relative to it and reuse its file system handle."""
        self.spark = spark
        if parent:
            self._new_path = parent._new_path
            self._files = parent._files
            self.uri = f"{parent.uri.removesuffix('/')}/{location}"
        else:
            self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            path = self._new_path(str(location))
            self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
            self.uri = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, name, parent=self)

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._files.isFile(self._path)

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this folder. The target must not exist, so two writers cannot mix their files."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_file = self / f"_{name}.{self.count(f'_{name}.*')}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    @property
    def _path(self):
        return self._new_path(self.uri)

    def _matches(self, pattern: str):
        # Hadoop returns glob matches sorted by path.
        return (
            self._files.globStatus(self._new_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )


class TemporaryFolder(Folder):
    """A uniquely named subfolder that is deleted when the application exits. Other folders are never deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{prefix}_{uuid.uuid4().hex}", parent)
        self._files.deleteOnExit(self.create()._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
