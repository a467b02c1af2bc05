"""Entry points for running data quality and operational checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pleamar.operators.payloads import validate_runs, decode_runs
from pleamar.operators.points import series_points
from pleamar.quality import operations, sketches, snapshots, target, values
from pleamar.sources.tables import ParquetTable
from pleamar.workspace import Workspace


def incomplete_dates(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """List the missing series for every date that a run cannot load."""
    workspace = Workspace(spark, data_dir, home)
    return snapshots.incomplete_dates(workspace.observations(), workspace.catalog)


def blocking_series(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Count each feed's dates blocked by one missing series, to help decide whether to drop it."""
    workspace = Workspace(spark, data_dir, home)
    return snapshots.blocking_series(workspace.observations(), workspace.catalog)


def skipped_late_dates(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Find dates that will never load because the high-water mark passed them while incomplete."""
    workspace = Workspace(spark, data_dir, home)
    return snapshots.skipped_late_dates(
        workspace.observations(), workspace.catalog, workspace.panel()
    )


def stalled_series(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    max_days_behind: int = 5,
) -> DataFrame:
    """Flag series that lag the rest of their feed and so block its new rows from loading."""
    workspace = Workspace(spark, data_dir, home)
    return snapshots.stalled_series(
        workspace.observations(), workspace.catalog, max_days_behind
    )


def conflicting_values(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Find conflicting values within a snapshot and count the panel rows they produce."""
    workspace = Workspace(spark, data_dir, home)
    return snapshots.conflicting_values(workspace.observations(), workspace.catalog)


def series_profile(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Profile every downloaded series, including those not in the catalog."""
    workspace = Workspace(spark, data_dir, home)
    return snapshots.series_profile(workspace.observations(), workspace.catalog)


def target_audit(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Report duplicates, conflicts, incomplete rows and high-water mark age for each feed."""
    workspace = Workspace(spark, data_dir, home)
    return target.audit_target(workspace.panel(), workspace.load_runs())


def target_date_gaps(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Find missing weekdays within each feed's loaded history."""
    return target.date_gaps(Workspace(spark, data_dir, home).panel())


def derived_series_check(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Recompute the four ratio series and list dates where the loaded values do not match."""
    return target.ratio_mismatches(Workspace(spark, data_dir, home).panel())


def value_spikes(
    spark: SparkSession, data_dir: str, home: str | None = None, tolerance: float = 0.5
) -> DataFrame:
    """List loaded values whose relative deviation from the local median exceeds ``tolerance``."""
    points = series_points(Workspace(spark, data_dir, home).panel())
    return values.flag_spikes(points, tolerance).filter("is_spike").drop("is_spike")


def frozen_values(
    spark: SparkSession, data_dir: str, home: str | None = None, min_points: int = 5
) -> DataFrame:
    """Find streaks of constant values, which can indicate a currency peg or a stale source."""
    points = series_points(Workspace(spark, data_dir, home).panel())
    return values.find_constant_streaks(points, min_points)


def endpoint_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, retries, errors and bytes per endpoint and day."""
    return operations.endpoint_reliability(Workspace(spark, data_dir).payloads())


def failed_run_causes(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Return the first failing series and the reason for each landed run that cannot load."""
    workspace = Workspace(spark, data_dir, home)
    runs = validate_runs(
        decode_runs(workspace.payloads(), workspace.catalog), workspace.catalog
    )
    return runs.filter("failed").drop("failed")


def silent_load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find past runs that logged a selected row count but never logged an append."""
    workspace = Workspace(spark, data_dir)
    return operations.silent_failures(workspace.run_log(), workspace.load_runs())


def run_schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's runs against a daily schedule, aggregated by month."""
    return operations.schedule_coverage(Workspace(spark, data_dir).load_runs())


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Compute approximate value quantiles for each series and month."""
    workspace = Workspace(spark, data_dir, home)
    return sketches.monthly_quantiles(workspace.observations(), workspace.catalog)


def approx_distinct_points(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Store a sketch per series and day, and estimate distinct points from the sketches alone."""
    workspace = Workspace(spark, data_dir, home)
    sketch_dir = workspace.home / "point_sketches"
    daily_sketches = sketches.daily_point_sketches(
        workspace.observations(), workspace.catalog
    )
    stored = ParquetTable(sketch_dir, sketches.DAILY_SKETCHES).overwrite(daily_sketches)
    return sketches.distinct_points(stored.rows)
