"""Download the series for scheduled runs and write the responses to the landing table."""

from __future__ import annotations

import time
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    monotonically_increasing_id,
    row_number,
    when,
)

from pleamar.catalog import Catalog
from pleamar.schemas import RUN_KEY
from pleamar.scratch import materialize
from pleamar.sources.api import ApiSettings
from pleamar.sources.attempts import attempt_runs
from pleamar.sources.tables import ParquetTable

COMPLETE = "complete"
FAILED = "failed"
OUT_OF_QUOTA = "out_of_quota"

_FEED_DAY_KEY = ["feed_id", "run_date"]


def download_runs(
    runs: DataFrame,
    catalog: Catalog,
    landing_table: ParquetTable,
    settings: ApiSettings,
) -> DataFrame:
    """Download a snapshot per run and return its ``n_attempts``, ``n_requests`` and ``outcome``.

    ``runs`` must include ``base_url`` and ``run_date``. An attempt stops at the first invalid
    response and a retry restarts from the first series, so snapshots are point-in-time consistent.
    Responses are persisted before each retry delay, and count towards the run's attempt limit and
    the daily request quota across calls.
    """
    runs = materialize(runs.select(*RUN_KEY, "run_date", "base_url"), "runs").rows
    for iteration in count():
        landed = landing_table.read()
        progress = _progress(runs, landed, catalog, settings)
        pending = materialize(_pending_runs(progress, landed, settings), "due-runs")
        if not pending.n_rows:
            return progress.select(*RUN_KEY, "n_attempts", "n_requests", "outcome")
        if iteration:
            time.sleep(settings.retry_seconds)
        max_payload_id = landed.agg(F.max("payload_id")).first()[0] or 0
        payload_id = max_payload_id + 1 + monotonically_increasing_id()
        responses = attempt_runs(pending.rows, catalog, settings)
        landing_table.append(responses.withColumn("payload_id", payload_id))


def _progress(
    runs: DataFrame, landed: DataFrame, catalog: Catalog, settings: ApiSettings
) -> DataFrame:
    """Return each run's attempt and request counts, and its outcome if it stopped now."""
    # An attempt only reaches the last series if all earlier responses were accepted.
    is_complete = bool_or(col("accepted") & (col("code") == catalog.codes[-1]))
    is_failed = count_if(~col("accepted")) >= settings.attempts
    run_stats = landed.groupBy(*RUN_KEY).agg(
        F.max("attempt").alias("n_attempts"),
        F.count("*").cast("int").alias("n_requests"),
        when(is_complete, COMPLETE).when(is_failed, FAILED).alias("outcome"),
    )
    defaults = {"n_attempts": 0, "n_requests": 0, "outcome": OUT_OF_QUOTA}
    return runs.join(run_stats, RUN_KEY, "left").fillna(defaults)


def _pending_runs(
    progress: DataFrame, landed: DataFrame, settings: ApiSettings
) -> DataFrame:
    """Return runs eligible for an attempt, with the feed's daily quota usage as ``spent``."""
    quota_usage = landed.groupBy(*_FEED_DAY_KEY).agg(F.count("*").alias("spent"))
    is_pending = (col("outcome") == OUT_OF_QUOTA) & (
        col("n_attempts") < settings.attempts
    )
    # Each attempted run makes at least one request, so the quota caps the number of runs per task.
    run_rank = row_number().over(Window.partitionBy(*_FEED_DAY_KEY).orderBy("run_id"))
    return (
        progress.filter(is_pending)
        .withColumn("turn", run_rank)
        .filter(col("turn") <= settings.allowance)
        .join(quota_usage, _FEED_DAY_KEY, "left")
        .fillna(0, "spent")
        .filter(col("spent") + col("turn") <= settings.allowance)
    )
