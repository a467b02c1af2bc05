"""Filter observations and resolve conflicting values across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from pleamar.catalog import Catalog
from pleamar.functions.values import is_finite, is_not_missing
from pleamar.functions.wide import transform_measures
from pleamar.operators.reshape import to_wide
from pleamar.schemas import FEED_DATE_KEY, RUN_KEY, RUN_DATE_KEY
from pleamar.scratch import MaterializedBatch, materialize


def dated_observations(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the observations that have a date and belong to a catalog series."""
    return observations.filter(isnotnull("fecha") & col("serie").isin(*catalog.names))


def non_null_observations(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the dated catalog observations whose value is neither null nor NaN."""
    return dated_observations(observations, catalog).filter(is_not_missing("valor"))


def finite_observations(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the dated catalog observations whose value is finite."""
    return dated_observations(observations, catalog).filter(is_finite("valor"))


def snapshot_sizes(observations: DataFrame) -> DataFrame:
    """Count each run's distinct observations as ``n_rows``, so redeliveries do not inflate it."""
    return observations.distinct().groupBy(*RUN_KEY).agg(count("*").alias("n_rows"))


def newest_runs(observations: DataFrame) -> MaterializedBatch:
    """Return each feed's highest ``run_id``, regardless of that run's contents."""
    latest_runs = observations.groupBy("feed_id").agg(F.max("run_id").alias("run_id"))
    return materialize(latest_runs, "newest-runs")


def latest_snapshots(observations: DataFrame) -> DataFrame:
    """Return the observations from each feed's latest run."""
    return observations.join(
        newest_runs(observations).as_lookup(), RUN_KEY, "left_semi"
    )


def latest_cells(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per feed and date with each series' latest ``valor`` and ``run_id``.

    The value comes from the latest run that has one. If that run has several, the maximum is used.
    """
    run_id_sql = "CASE WHEN {0} IS NOT NULL THEN run_id END"
    latest_cell_sql = (
        f"struct(max_by({{0}}, {run_id_sql}) AS valor, max({run_id_sql}) AS run_id)"
    )
    snapshots = to_wide(observations, catalog, RUN_DATE_KEY)
    return snapshots.groupBy(*FEED_DATE_KEY).agg(
        *transform_measures(latest_cell_sql, catalog.names)
    )


def latest_panel(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the values of :func:`latest_cells` as a wide panel, with nulls for missing values."""
    values = transform_measures("{0}.valor", catalog.names)
    return latest_cells(observations, catalog).select(*FEED_DATE_KEY, *values)
