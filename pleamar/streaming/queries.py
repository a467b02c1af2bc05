"""Entry points for streaming jobs that run on a data directory.

Each job processes the available files and returns its current output table. When called again
with the same ``home``, it resumes from its checkpoint and reads only new files.
``files_per_batch`` limits the number of files per micro-batch; 0 means no limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pleamar.schemas import FEED_DATE_KEY
from pleamar.streaming import monitors
from pleamar.streaming.alerts import RevisionAlerts
from pleamar.streaming.ingest import PayloadIngest
from pleamar.streaming.load import SnapshotStream
from pleamar.streaming.sinks import AppendTable, UpsertTable, run_available_now
from pleamar.workspace import Workspace


def daily_load_stream(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Apply the landed snapshots in order, and return every appended row with its run.

    A snapshot is buffered until it and all earlier snapshots of its feed reach their manifest row
    counts. Without a manifest, completeness is unknown, so all landed files are processed in one
    micro-batch regardless of ``files_per_batch``, and late-arriving rows correct the target.
    """
    workspace = Workspace(spark, data_dir, home)
    target = workspace.open_target(workspace.catalog.names)
    loader = SnapshotStream(
        workspace.home / "snapshot_stream", workspace.catalog, target
    )
    if (manifest := workspace.snapshot_manifest()) is not None:
        loader.gate.announce(manifest)
    run_available_now(
        loader.writer(
            workspace.observation_stream(0 if manifest is None else files_per_batch)
        )
    )
    return loader.appended.read()


def stream_payload_ingest(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Decode the landed responses into a long-format table and return a per-series summary."""
    workspace = Workspace(spark, data_dir, home)
    ingest = PayloadIngest(workspace.home / "payload_ingest", workspace.catalog)
    run_available_now(ingest.writer(workspace.payload_stream(files_per_batch)))
    return ingest.summary()


def stream_date_completion(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Maintain a table of dates that have every series, with the last series to arrive."""
    workspace = Workspace(spark, data_dir, home)
    folder = workspace.home / "date_completion"
    table = UpsertTable(
        folder, "completed_dates", monitors.COMPLETED_DATES, FEED_DATE_KEY
    )
    observations = workspace.observation_stream(files_per_batch)
    run_available_now(
        table.writer(monitors.completed_dates(observations, workspace.catalog))
    )
    return table.read()


def stream_request_quota(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    files_per_batch: int = 0,
    quota: int = 100,
) -> DataFrame:
    """Maintain a table of each feed's daily request count and remaining quota."""
    workspace = Workspace(spark, data_dir, home)
    folder = workspace.home / "request_quota"
    table = UpsertTable(
        folder, "daily_usage", monitors.DAILY_USAGE, ["feed_id", "fetch_date"]
    )
    run_available_now(
        table.writer(
            monitors.daily_usage(workspace.payload_stream(files_per_batch), quota)
        )
    )
    return table.read()


def stream_revision_alerts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    files_per_batch: int = 0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Emit one alert for each incoming value that differs from the loaded value for its date."""
    workspace = Workspace(spark, data_dir, home)
    target = workspace.panel(workspace.catalog.names)
    alerts = RevisionAlerts(
        workspace.home / "revision_alerts", workspace.catalog, target, tolerance
    )
    run_available_now(alerts.writer(workspace.observation_stream(files_per_batch)))
    return alerts.table.read()


def stream_dollar_gap(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Publish each date's exchange rate gap once a run has both rates, ahead of slower series."""
    workspace = Workspace(spark, data_dir, home)
    folder = workspace.home / "dollar_gap"
    table = AppendTable(folder, "gaps", monitors.DOLLAR_GAPS)
    run_available_now(
        table.writer(
            monitors.dollar_gaps(workspace.observation_stream(files_per_batch))
        )
    )
    return table.read()
