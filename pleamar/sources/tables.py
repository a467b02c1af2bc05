"""Parquet and CSV tables with atomic writes.

High-water marks are read from the target, so a partial append containing later dates would cause
earlier ones to be skipped permanently. Each write therefore goes to its own numbered folder, and
readers only see folders with Spark's ``_SUCCESS`` marker. Data is never moved or deleted, which
makes this as safe on an object store as on HDFS. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pleamar.folders import Folder
from pleamar.functions.dates import ISO_DATE
from pleamar.scratch import MaterializedBatch, write_counted

_DEFINITION = "_table.json"
# Commit marker for a replace write; lists the existing paths that remain live.
_RETAINED_MANIFEST = "_kept.json"
_APPEND = "append"
_OVERWRITE = "overwrite"
_REPLACE = "replace"
_WRITE_FOLDER = re.compile(rf"(\d+)-({_APPEND}|{_OVERWRITE}|{_REPLACE})(?:-(.+))?")

# Summarize failed writes at this interval, so readers only check commit markers of later writes.
_WRITES_PER_SUMMARY = 16
_SUMMARY = re.compile(r"_broken-before-(\d+)\.json")


class _Write(NamedTuple):
    number: int
    kind: str
    batch: str | None
    folder: str


class FileTable(ABC):
    """A table with a declared schema, stored as one subfolder per atomic write.

    A write with a batch name is idempotent: repeating it changes nothing and returns the rows
    originally stored, so a job that only uses named writes can safely be rerun after a crash.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._ddl = schema

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self._ddl)

    def create_if_missing(self, starting_from: str | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        ``starting_from`` is the path to existing files that seed the new table. They are read in
        place and are neither copied nor modified.
        """
        if self.folder.has(_DEFINITION):
            return False
        definition = {"created_with": self._ddl, "starting_from": starting_from}
        self.folder.write_text(_DEFINITION, json.dumps(definition))
        return True

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the returned DataFrame."""
        return self._scan(self._live_paths())

    def read_batch(self, batch: str) -> DataFrame | None:
        """Read a named batch, or return None if it has not been committed."""
        for write in self._writes():
            if write.batch == batch and self._is_finished(write):
                return self._scan([(self.folder / write.folder).path])
        return None

    def read_batches(self, batches: Collection[str]) -> DataFrame:
        """Read the named batches, skipping any that have not been committed."""
        writes = [write for write in self._finished_writes() if write.batch in batches]
        return self._scan([(self.folder / write.folder).path for write in writes])

    def append(self, df: DataFrame, batch: str | None = None) -> MaterializedBatch:
        """Append rows, matching columns by name."""
        return self._commit(df, _APPEND, batch)

    def append_missing(
        self, df: DataFrame, key_columns: Sequence[str]
    ) -> MaterializedBatch:
        """Append only the rows whose key is not already in the table."""
        return self.append(df.join(self.read(), list(key_columns), "left_anti"))

    def overwrite(self, df: DataFrame, batch: str | None = None) -> MaterializedBatch:
        """Overwrite the table. Existing rows remain visible until the write commits."""
        return self._commit(df, _OVERWRITE, batch)

    def version(self) -> int:
        """Return the sequence number of the latest committed write, or 0 if there is none."""
        return max((write.number for write in self._finished_writes()), default=0)

    def batches(self) -> list[str]:
        """List the names of committed batches, oldest first."""
        return [write.batch for write in self._finished_writes() if write.batch]

    def unused_folders(self) -> list[str]:
        """List the folders of failed and superseded writes, which a retention job may delete."""
        in_use = {name for path in self._live_paths() for name in path.split("/")[-2:]}
        return [
            (self.folder / w.folder).path
            for w in self._writes()
            if w.folder not in in_use
        ]

    def arrange(self, df: DataFrame, n_files: int | None) -> DataFrame:
        """Repartition into ``n_files`` partitions, if given. Each partition becomes a file."""
        return df.repartition(n_files) if n_files else df

    @abstractmethod
    def write_files(self, df: DataFrame, path: str) -> int:
        """Write one new folder and return its row count."""

    @abstractmethod
    def read_files(self, paths: list[str]) -> DataFrame:
        """Read one or more folders with the declared schema."""

    def _commit(
        self,
        df: DataFrame,
        mode: str,
        batch: str | None,
        retained_paths: Sequence[str] = (),
        n_files: int | None = None,
    ) -> MaterializedBatch:
        if batch and (committed := self.read_batch(batch)) is not None:
            return MaterializedBatch(committed, committed.count())
        folder = self.folder / "-".join(
            filter(None, [f"{self._next_number():08d}", mode, batch])
        )
        n_rows = self.write_files(
            self.arrange(conform_to_schema(df, self.schema), n_files), folder.path
        )
        if mode == _REPLACE:
            folder.write_text(_RETAINED_MANIFEST, json.dumps(retained_paths))
        return MaterializedBatch(self._scan([folder.path]), n_rows)

    def _next_number(self) -> int:
        """Return the next sequence number, writing a summary of failed writes if one is due.

        With a single writer, every earlier write has already committed or failed.
        """
        names = self.folder.names()
        writes = self._writes(names)
        number = max((write.number for write in writes), default=0) + 1
        if number - _latest_summary_cutoff(names) > _WRITES_PER_SUMMARY:
            failed = sorted(
                write.number for write in {*writes} - {*self._finished_writes()}
            )
            self.folder.write_text(f"_broken-before-{number}.json", json.dumps(failed))
        return number

    def _live_paths(self) -> list[str]:
        """List the folders and individual files in the current snapshot."""
        paths = []
        for write in reversed(self._finished_writes()):
            folder = self.folder / write.folder
            paths.insert(0, folder.path)
            if write.kind == _OVERWRITE:
                return paths
            if write.kind == _REPLACE:
                return json.loads(folder.read_text(_RETAINED_MANIFEST)) + paths
        return self._starting_paths() + paths

    def _writes(self, names: Sequence[str] | None = None) -> list[_Write]:
        names = self.folder.names() if names is None else names
        matches = filter(None, map(_WRITE_FOLDER.fullmatch, names))
        return [
            _Write(int(match[1]), match[2], match[3], match[0]) for match in matches
        ]

    def _finished_writes(self) -> list[_Write]:
        names, failed = self.folder.names(), set()
        if cutoff := _latest_summary_cutoff(names):
            failed = set(
                json.loads(self.folder.read_text(f"_broken-before-{cutoff}.json"))
            )
        return [
            write
            for write in self._writes(names)
            if (
                write.number not in failed
                if write.number < cutoff
                else self._is_finished(write)
            )
        ]

    def _is_finished(self, write: _Write) -> bool:
        return self.folder.has(
            f"{write.folder}/{_RETAINED_MANIFEST if write.kind == _REPLACE else '_SUCCESS'}"
        )

    def _starting_paths(self) -> list[str]:
        if not self.folder.has(_DEFINITION):
            return []
        starting_from = json.loads(self.folder.read_text(_DEFINITION))["starting_from"]
        return [starting_from] if starting_from else []

    def _scan(self, paths: list[str]) -> DataFrame:
        return (
            self.read_files(paths)
            if paths
            else empty_dataframe(self.folder.spark, self.schema)
        )


class ParquetTable(FileTable):
    """A Parquet table. Columns added to the schema are read as null from older files."""

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str] = ()):
        super().__init__(folder, schema)
        self._partition_by = list(partition_by) or None

    def write_files(self, df: DataFrame, path: str) -> int:
        """Write one folder, with a subfolder per partition value if the table is partitioned."""
        return write_counted(df, path, format="parquet", partitionBy=self._partition_by)

    def read_files(self, paths: list[str]) -> DataFrame:
        """Read the given paths. Filters on a partition column use partition pruning."""
        reader = self.folder.spark.read.schema(self.schema)
        if not self._partition_by:
            return reader.parquet(*paths)
        # Spark discovers partitions under one root at a time.
        return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
            *self.schema.names
        )

    def rewrite_matching(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite the files containing any of ``keys``, applying ``transform`` to all their rows.

        Only the key columns are scanned to find those files. All other files are left untouched.
        """
        self._replace(self._files_holding(keys), transform, batch)

    def remove(self, keys: DataFrame, batch: str | None = None) -> None:
        """Delete rows matching ``keys``. If none match, write only when ``batch`` is given."""
        if (file_names := self._files_holding(keys)) or batch:
            self._replace(
                file_names, lambda df: df.join(keys, keys.columns, "left_anti"), batch
            )

    def compact(self, file_bytes: int = 128 << 20) -> None:
        """Compact files smaller than half of ``file_bytes`` until at most one remains.

        Merging removes per-file overhead, so the output can still be small and may need several
        passes. Each pass commits atomically.
        """
        while True:
            file_sizes = [
                item for files in self._live_files().values() for item in files.items()
            ]
            small_files = {
                _name(path): size for path, size in file_sizes if 2 * size < file_bytes
            }
            if len(small_files) < 2:
                return
            n_files = math.ceil(sum(small_files.values()) / file_bytes)
            self._replace(small_files, lambda df: df, n_files=n_files)

    def _files_holding(self, keys: DataFrame) -> set[str]:
        if not (paths := self._live_paths()):
            return set()
        stored_keys = self.read_files(paths).select(
            *keys.columns, "_metadata.file_name"
        )
        files = (
            stored_keys.join(keys, keys.columns, "left_semi")
            .select("file_name")
            .distinct()
        )
        return {unquote(row.file_name) for row in files.collect()}

    def _replace(
        self,
        names: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
        n_files: int | None = None,
    ) -> None:
        retained_paths, replaced_paths = [], []
        for path, files in self._live_files().items():
            retained_files = [file for file in files if _name(file) not in names]
            retained_paths += (
                [path] if len(retained_files) == len(files) else retained_files
            )
            replaced_paths += files.keys() - retained_files
        self._commit(
            transform(self._scan(replaced_paths)),
            _REPLACE,
            batch,
            retained_paths,
            n_files,
        )

    def _live_files(self) -> dict[str, dict[str, int]]:
        if self._partition_by:
            raise ValueError(
                "a partitioned table can only be appended to or overwritten"
            )
        return {
            path: Folder(self.folder.spark, path).data_files()
            for path in self._live_paths()
        }


class CsvTable(FileTable):
    """A table stored as CSV files with headers. Values round-trip losslessly."""

    def write_files(self, df: DataFrame, path: str) -> int:
        """Write doubles at full precision and nulls as empty fields, distinct from NaN."""
        return write_counted(df, path, format="csv", header=True, dateFormat=ISO_DATE)

    def read_files(self, paths: list[str]) -> DataFrame:
        """Read the given paths, failing on any header or record that does not match the schema."""
        return self.folder.spark.read.csv(
            paths,
            schema=self.schema,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            dateFormat=ISO_DATE,
            positiveInf="Infinity",
            negativeInf="-Infinity",
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    casts = [
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return df.selectExpr(*casts)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it can be eliminated."""
    nulls = spark.range(1).selectExpr(*[f"NULL AS `{name}`" for name in schema.names])
    return conform_to_schema(nulls, schema).limit(0)


def _name(path: str) -> str:
    return path.rpartition("/")[2]


def _latest_summary_cutoff(names: Sequence[str]) -> int:
    return max(
        (int(match[1]) for match in map(_SUMMARY.fullmatch, names) if match), default=0
    )
