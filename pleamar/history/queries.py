"""Revision history jobs that run on a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pleamar.history import revisions, versions
from pleamar.sources.tables import ParquetTable
from pleamar.workspace import Workspace


def merge_latest_values(
    spark: SparkSession, data_dir: str, home: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert all snapshots into the current values table, in batches split by fetch time."""
    workspace = Workspace(spark, data_dir, home)
    table = ParquetTable(
        workspace.home / "current_values", versions.CURRENT_VALUES_SCHEMA
    )
    for batch in versions.split_by_fetch_time(workspace.observations(), n_batches):
        versions.merge_current_values(batch, workspace.catalog, table)
    return table.read()


def value_history(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write and return every version of each point, with the run range in which it was valid."""
    workspace = Workspace(spark, data_dir, home)
    table = ParquetTable(
        workspace.home / "value_history", versions.VALUE_HISTORY_SCHEMA
    )
    return table.overwrite(
        versions.build_value_history(workspace.observations(), workspace.catalog)
    ).rows


def snapshot_changes(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Derive a change feed from the full snapshots: what each run added, changed or removed."""
    workspace = Workspace(spark, data_dir, home)
    return versions.diff_snapshots(workspace.observations(), workspace.catalog)


def panel_as_of(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    as_of: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Rebuild the wide panel from observations fetched before the UTC timestamp ``as_of``."""
    workspace = Workspace(spark, data_dir, home)
    return revisions.panel_as_of(workspace.observations(), workspace.catalog, as_of)


def reconcile_target(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return the target cells that differ from the latest source value."""
    workspace = Workspace(spark, data_dir, home)
    target = workspace.panel(workspace.catalog.names)
    return revisions.find_stale_cells(
        workspace.observations(), workspace.catalog, target
    )


def revision_summary(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Summarize the frequency and magnitude of revisions per series."""
    workspace = Workspace(spark, data_dir, home)
    return revisions.summarize_revisions(workspace.observations(), workspace.catalog)


def publication_lag(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Summarize the publication lag in days per series."""
    workspace = Workspace(spark, data_dir, home)
    return revisions.publication_lag(workspace.observations(), workspace.catalog)
