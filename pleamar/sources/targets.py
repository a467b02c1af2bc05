"""Target tables for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pleamar.folders import Folder
from pleamar.operators.incremental import high_water_marks
from pleamar.operators.ordering import cluster_by_date
from pleamar.schemas import panel_schema
from pleamar.scratch import MaterializedBatch, materialize
from pleamar.sources.tables import ParquetTable, conform_to_schema


class Target(Protocol):
    """Storage-independent interface for a load's target table."""

    def create_if_missing(self) -> bool:
        """Create the table if it does not exist, and return whether it was created."""

    def marks(self) -> DataFrame:
        """Return each feed's high-water mark (latest loaded date) as ``feed_id`` and ``hwm``."""

    def append(self, df: DataFrame, batch: str | None = None) -> MaterializedBatch:
        """Append rows atomically. Appending a named batch is idempotent."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""


class PanelTable(ParquetTable):
    """A Parquet panel table. Each write is clustered by date, so date filters skip most files."""

    def __init__(
        self, folder: Folder, measures: Sequence[str], extra_columns: str = ""
    ):
        super().__init__(
            folder, ", ".join(filter(None, [panel_schema(measures), extra_columns]))
        )
        self.measures = list(measures)

    def marks(self) -> DataFrame:
        """Return each feed's high-water mark, scanning only two columns."""
        return high_water_marks(self.read())

    def arrange(self, df: DataFrame, n_files: int | None) -> DataFrame:
        """Cluster rows by date so that each file holds one sorted date range."""
        return cluster_by_date(df, n_files)


class MetastoreTable:
    """A panel table registered in the Spark catalog, queryable by name from SQL.

    Each row records the ``batch`` that inserted it, so retrying a named append inserts only the
    missing rows. An unnamed append is atomic only with a transactional ``provider``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        measures: Sequence[str],
        provider: str = "parquet",
    ):
        self._spark = spark
        self._name = name
        self._provider = provider
        self._schema = StructType.fromDDL(panel_schema(measures))

    def create_if_missing(self) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        if self._spark.catalog.tableExists(self._name):
            return False
        schema = StructType(list(self._schema)).add("batch", "string")
        self._spark.catalog.createTable(
            self._name, source=self._provider, schema=schema
        )
        return True

    def marks(self) -> DataFrame:
        """Return each feed's high-water mark, scanning only two columns."""
        return high_water_marks(self.read())

    def append(self, df: DataFrame, batch: str | None = None) -> MaterializedBatch:
        """Append rows in date order, matching columns by name."""
        # Materialize first: the input may derive from this table and must not change with it.
        materialized = materialize(conform_to_schema(df, self._schema), "table-batch")
        new_rows = materialized.rows.withColumn("batch", lit(batch).cast("string"))
        if batch:
            new_rows = new_rows.exceptAll(self._table().filter(col("batch") == batch))
        cluster_by_date(new_rows).write.saveAsTable(
            self._name, self._provider, mode="append"
        )
        return materialized

    def read(self) -> DataFrame:
        """Read all rows, excluding the ``batch`` column."""
        return self._table().drop("batch")

    def _table(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)
