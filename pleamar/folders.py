"""Directory access on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory that may not exist yet. Intended for listings and small files, not bulk data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory with the given name."""
        return self._file_system.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        if not len(entries):
            return []
        # Fetch all paths as one "{a,b}" string; a JVM call per path would be much slower.
        jvm = self.spark._jvm
        parent = entries[0].getPath().toString().rpartition("/")[0]
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def data_files(self) -> dict[str, int]:
        """Return byte sizes by path for non-hidden direct children, or for this path if a file."""
        entries = self._file_system.listStatus(self._location)
        sizes = {entry.getPath().toString(): entry.getLen() for entry in entries}
        return {
            path: size
            for path, size in sizes.items()
            if path.rpartition("/")[2][0] not in "._"
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file via a temp file and rename, so it is never seen incomplete."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._locate(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _location(self):
        return self._path_class(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._path_class(self._location, name)
