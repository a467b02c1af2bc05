"""Materialize intermediate results in a scratch folder shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from pleamar.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# With a few fixed-width columns per row, broadcasting this many rows stays under about 100 MB.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class MaterializedBatch:
    """A storage-backed DataFrame and its row count, unaffected by executor loss."""

    rows: DataFrame
    n_rows: int

    @property
    def is_small(self) -> bool:
        """Whether the batch is small enough to broadcast, assuming narrow rows."""
        return self.n_rows <= BROADCAST_ROWS

    def as_lookup(self) -> DataFrame:
        """Return the DataFrame for a join, with a broadcast hint if small. Assumes narrow rows."""
        return broadcast(self.rows) if self.is_small else self.rows


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder under the session's shared checkpoint directory."""
    return Folder(spark, _shared_root(spark)) / f"pleamar-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> MaterializedBatch:
    """Write a DataFrame to a scratch folder and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = scratch_folder(spark, label).path
    n_rows = write_counted(df, path, format="parquet")
    return MaterializedBatch(spark.read.schema(df.schema).parquet(path), n_rows)


def write_counted(df: DataFrame, path: str, **options: Any) -> int:
    """Write a new folder, ending with a ``_SUCCESS`` marker, and return the row count."""
    metrics = Observation()
    writer = df.observe(metrics, count("*").alias("n_rows")).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(path, **options)
    return metrics.get["n_rows"]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pleamar-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"
