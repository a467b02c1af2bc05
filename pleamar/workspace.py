"""Access to a job's read-only data directory and writable home directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pleamar import schemas
from pleamar.catalog import Catalog
from pleamar.folders import Folder
from pleamar.scratch import scratch_folder
from pleamar.sources.tables import ParquetTable
from pleamar.sources.targets import PanelTable

_CATALOG = "series_catalog"
_PANEL = "panel_target"
_TARGET = "target"


class Workspace:
    """A job's input tables, at ``<data_dir>/<name>.parquet``, and output tables, under ``home``.

    The data directory is never modified. Without a ``home``, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, data_dir: str, home: str | None = None):
        self.spark = spark
        self._data_dir = data_dir.rstrip("/")
        self._home = home

    @cached_property
    def home(self) -> Folder:
        """The directory where the job writes its tables."""
        return (
            Folder(self.spark, self._home)
            if self._home
            else scratch_folder(self.spark, "home")
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The input series catalog, including any series added under ``home``."""
        if self._keeps(_CATALOG):
            return Catalog.from_frame(self.open_catalog().read())
        return Catalog.from_frame(self._read(_CATALOG, schemas.SERIES_CATALOG))

    def feeds(self) -> DataFrame:
        """Read the feeds: one row per source, with its API and report URLs."""
        return self._read("feeds", schemas.FEEDS)

    def load_runs(self) -> DataFrame:
        """Read the load runs: one row per execution of a feed's load."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    def payloads(self) -> DataFrame:
        """Read the raw landed responses."""
        return self._read("payloads", schemas.PAYLOADS)

    def observations(self) -> DataFrame:
        """Read the decoded records of every snapshot."""
        return self._read("observations", schemas.OBSERVATIONS)

    def snapshot_manifest(self) -> DataFrame | None:
        """Return each snapshot's expected distinct row count, or None if there is no manifest."""
        if not self._has("snapshot_manifest"):
            return None
        return self._read("snapshot_manifest", schemas.SNAPSHOT_SIZES)

    def last_run_id(self) -> int:
        """Return the highest run ID in the input load runs and payloads, or 0 if there is none."""
        tables = filter(self._has, ("load_runs", "payloads"))
        max_ids = [
            self._read(name, "run_id bigint").groupBy().max().first()[0]
            for name in tables
        ]
        return max([0, *filter(None, max_ids)])

    def staged_files(self) -> DataFrame:
        """Read the text of each run's staging CSV."""
        return self._read("staged_files", schemas.STAGED_FILES)

    def run_log(self) -> DataFrame:
        """Read the log entries from previous runs."""
        return self._read("run_log", schemas.RUN_LOG)

    def panel(self, measures: Sequence[str] | None = None) -> DataFrame:
        """Read the loaded panel with the given measures (all by default).

        Uses the target under ``home`` if it exists, otherwise the panel in the data directory.
        """
        if self._keeps(_TARGET):
            return self.open_target(measures).read()
        if measures is None:
            return self.spark.read.parquet(self._path(_PANEL))
        return self._read(_PANEL, schemas.panel_schema(measures))

    def open_target(self, measures: Sequence[str] | None = None) -> PanelTable:
        """Open the writable target under ``home``, seeding a new one from any input panel."""
        seed_path = self._path(_PANEL) if self._has(_PANEL) else None
        if measures is None and seed_path and not self._keeps(_CATALOG):
            measures = schemas.measure_columns(self.spark.read.parquet(seed_path))
        elif measures is None:
            measures = self.catalog.names
        target = PanelTable(self.home / _TARGET, measures)
        target.create_if_missing(starting_from=seed_path)
        return target

    def open_catalog(self) -> ParquetTable:
        """Open the writable catalog under ``home``, seeding a new one from the input catalog."""
        table = ParquetTable(self.home / _CATALOG, schemas.SERIES_CATALOG)
        table.create_if_missing(starting_from=self._path(_CATALOG))
        return table

    def payload_stream(self, files_per_batch: int = 0) -> DataFrame:
        """Read the raw responses as a file stream."""
        return self._stream("payloads", schemas.PAYLOADS, files_per_batch)

    def observation_stream(self, files_per_batch: int = 0) -> DataFrame:
        """Read the decoded records as a file stream."""
        return self._stream("observations", schemas.OBSERVATIONS, files_per_batch)

    def _keeps(self, table: str) -> bool:
        return bool(self._home) and self.home.has(table)

    def _has(self, table: str) -> bool:
        return Folder(self.spark, self._data_dir).has(f"{table}.parquet")

    def _path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _stream(self, table: str, schema: str, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream rejects a literal path to one file, but a glob matches a file or directory.
        return reader.parquet(self._path(f"{{{table}}}"))
