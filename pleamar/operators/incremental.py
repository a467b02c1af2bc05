"""Append-only loading: a run loads the complete dates after its feed's high-water mark (HWM).

Each run can advance the HWM for the next run of its feed, but runs need no sequential processing.
The HWM is the latest complete date in the target or any earlier run, so only the first run to
complete a date matters. Reducing to those leaves at most one row per feed and calendar day,
regardless of the number of runs, and a single window over them computes every HWM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.messages import FAILED, load_outcome
from pleamar.operators.alignment import get_complete_dates, pivot_cells
from pleamar.operators.skew import salted_left_join
from pleamar.schemas import FEED_DATE_KEY, RUN_KEY, RUN_DATE_KEY
from pleamar.scratch import MaterializedBatch, materialize


def high_water_marks(target: DataFrame) -> DataFrame:
    """Return each feed's latest loaded date as ``hwm``, or null if all its dates are null."""
    return target.groupBy("feed_id").agg(F.max("fecha").alias("hwm"))


def is_after_hwm(date_col: Column | str = "fecha") -> Column:
    """Return true where the date is strictly after ``hwm``, or where ``hwm`` is null."""
    return isnull("hwm") | (datediff(date_col, "hwm") > 0)


def with_hwm(df: DataFrame, hwms: MaterializedBatch) -> DataFrame:
    """Add the ``hwm`` of each row's feed.

    An HWM table too large to broadcast is joined directly from storage, which lets adaptive query
    execution (AQE) split a skewed feed across tasks.
    """
    return df.join(hwms.as_lookup(), "feed_id", "left")


def drop_loaded_records(responses: DataFrame, hwms: MaterializedBatch) -> DataFrame:
    """Filter each response's ``records`` to those after its feed's HWM."""
    new_records = F.filter("records", lambda record: is_after_hwm(record.fecha))
    return with_hwm(responses, hwms).withColumn("records", new_records).drop("hwm")


def complete_dates_after_hwm(
    observations: DataFrame, catalog: Catalog, hwms: MaterializedBatch
) -> DataFrame:
    """Return each run's complete dates after the target's HWM, with their cells."""

    def filter_after_hwm(df: DataFrame) -> DataFrame:
        return with_hwm(df, hwms).filter(is_after_hwm()).drop("hwm")

    # Most of a snapshot is already loaded, so filter before the shuffle if the HWMs can be
    # broadcast. Otherwise the join needs its own shuffle, so reduce to one row per date first.
    if hwms.is_small:
        return get_complete_dates(filter_after_hwm(observations), catalog)
    return filter_after_hwm(get_complete_dates(observations, catalog))


def first_complete_run_per_date(dates: DataFrame) -> DataFrame:
    """Return the earliest ``run_id`` and its ``cells`` for each feed and complete date."""
    return dates.groupBy(*FEED_DATE_KEY).agg(
        F.min("run_id").alias("run_id"), min_by("cells", "run_id").alias("cells")
    )


def max_date_of_prior_runs() -> Column:
    """Return the latest date of a feed's prior runs, over :func:`first_complete_run_per_date`."""
    run_window = Window.partitionBy("feed_id").orderBy("run_id")
    return F.max("fecha").over(run_window.rangeBetween(Window.unboundedPreceding, -1))


def new_rows(
    observations: DataFrame, catalog: Catalog, hwms: MaterializedBatch
) -> DataFrame:
    """Return the panel rows to append, tagged by run, as if runs loaded in ``run_id`` order."""
    return _rows_to_append(
        complete_dates_after_hwm(observations, catalog, hwms), catalog
    )


def new_rows_in_run_order(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return :func:`new_rows` for observations already known to be after their feed's HWM."""
    return _rows_to_append(get_complete_dates(observations, catalog), catalog)


def select_incremental_rows(
    runs: DataFrame, panel: DataFrame, hwms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter ``panel`` by the running HWM in run order; return the run outcomes and new rows."""
    run_hwms = materialize(
        _with_running_hwm(runs.select(*RUN_KEY), panel, hwms), "run-marks"
    )
    incremental_rows = (
        panel.join(run_hwms.as_lookup(), RUN_KEY).filter(is_after_hwm()).drop("hwm")
    )
    outcome = load_outcome(col("hwm"), col("n_rows"))
    return (
        with_row_counts(run_hwms.rows, incremental_rows).withColumn("outcome", outcome),
        incremental_rows,
    )


def with_row_counts(runs: DataFrame, df: DataFrame) -> DataFrame:
    """Add each run's row count in ``df`` as ``n_rows``."""
    counts = df.groupBy(*RUN_KEY).agg(count("*").alias("n_rows"))
    return runs.join(counts, RUN_KEY, "left").fillna(0, "n_rows")


def compute_run_outcomes(
    runs: DataFrame, appended: DataFrame, hwms: MaterializedBatch
) -> DataFrame:
    """Return each run's starting HWM, appended row count and outcome.

    ``runs`` has one row per run with a ``failed`` flag, ``appended`` holds the rows that these
    runs added, and ``hwms`` holds the target's HWMs before the first run.
    """
    # Every run that appends advances the HWM, so a feed's list has at most one entry per day.
    loads = (
        appended.groupBy(*RUN_KEY)
        .agg(F.max("fecha").alias("last_fecha"), count("*").alias("n_rows"))
        .groupBy("feed_id")
        .agg(collect_list(struct("run_id", "last_fecha", "n_rows")).alias("loads"))
    )
    feed_lookup = loads.join(hwms.rows, "feed_id", "full")
    prior_loads = F.filter("loads", lambda load: load.run_id < col("run_id"))
    current_load = get(F.filter("loads", lambda load: load.run_id == col("run_id")), 0)
    run_stats = salted_left_join(
        runs, feed_lookup, "feed_id", spread_by="run_id"
    ).select(
        *RUN_KEY,
        greatest("hwm", array_max(prior_loads.last_fecha)).alias("hwm"),
        coalesce(current_load.n_rows, lit(0)).alias("n_rows"),
        "failed",
    )
    outcome = when(col("failed"), FAILED).otherwise(
        load_outcome(col("hwm"), col("n_rows"))
    )
    return run_stats.withColumn("outcome", outcome).drop("failed")


def _rows_to_append(dates: DataFrame, catalog: Catalog) -> DataFrame:
    first_runs = first_complete_run_per_date(dates).withColumn(
        "hwm", max_date_of_prior_runs()
    )
    return pivot_cells(
        first_runs.filter(is_after_hwm()).select(*RUN_DATE_KEY, "cells"), catalog
    )


def _with_running_hwm(runs: DataFrame, panel: DataFrame, hwms: DataFrame) -> DataFrame:
    """Add each run's starting ``hwm``: the latest date in the target or any earlier run."""
    # Only the first run with a given max date matters, so a feed's list has at most one entry per day.
    run_max_dates = (
        panel.groupBy(*RUN_KEY)
        .agg(F.max("fecha").alias("fecha"))
        .groupBy(*FEED_DATE_KEY)
        .agg(F.min("run_id").alias("run_id"))
        .groupBy("feed_id")
        .agg(collect_list(struct("run_id", "fecha")).alias("reaches"))
    )
    feed_lookup = run_max_dates.join(hwms.select("feed_id", "hwm"), "feed_id", "full")
    prior_runs = F.filter("reaches", lambda run: run.run_id < col("run_id"))
    joined = salted_left_join(runs, feed_lookup, "feed_id", spread_by="run_id")
    return joined.select(
        *runs.columns, greatest("hwm", array_max(prior_runs.fecha)).alias("hwm")
    )
