"""Snapshot checks that explain why dates are missing from the target or loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    size,
    try_multiply,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.values import finite_or_null, is_not_missing, nan_to_null
from pleamar.functions.wide import (
    all_measures_non_null,
    measure_array,
    count_non_null_measures,
)
from pleamar.operators.incremental import high_water_marks, max_date_of_prior_runs
from pleamar.operators.observations import (
    dated_observations,
    non_null_observations,
    newest_runs,
)
from pleamar.operators.reshape import to_long, to_wide
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY, RUN_KEY, RUN_DATE_KEY, SERIES_KEY
from pleamar.scratch import materialize


def incomplete_dates(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each run's incomplete dates, with the missing series listed in catalog order."""
    values = dated_observations(observations, catalog).withColumn(
        "valor", nan_to_null("valor")
    )
    missing_series_sql = ", ".join(
        f"if(`{name}` IS NULL, '{name}', NULL)" for name in catalog.names
    )
    return (
        to_wide(values, catalog, RUN_DATE_KEY)
        .filter(~all_measures_non_null(catalog.names))
        .select(
            *RUN_DATE_KEY,
            (len(catalog) - count_non_null_measures(catalog.names)).alias("n_missing"),
            expr(f"concat_ws(',', {missing_series_sql})").alias("missing_series"),
        )
    )


def blocking_series(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Count, per feed and series, the never-complete dates where a run lacks only that series.

    These are the rows the feed would gain if the series were removed from its catalog.
    """
    n_missing = len(catalog) - count_non_null_measures(catalog.names)
    first_missing = array_position(
        measure_array(catalog.names, "{0} IS NULL"), True
    ).cast("int")
    # array_position returns 0 when a run has every series for the date.
    blocked_dates = (
        to_wide(non_null_observations(observations, catalog), catalog, RUN_DATE_KEY)
        .filter(n_missing <= 1)
        .groupBy(*FEED_DATE_KEY)
        .agg(collect_set(first_missing).alias("ordinals"))
        .filter(~array_contains("ordinals", 0))
    )
    return (
        blocked_dates.withColumn("ordinal", explode("ordinals"))
        .groupBy("feed_id", catalog.name_at(col("ordinal")).alias("serie"))
        .agg(
            count("*").alias("n_dates"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
    )


def skipped_late_dates(
    observations: DataFrame, catalog: Catalog, target: DataFrame
) -> DataFrame:
    """Return unloaded dates that first became complete after the high-water mark passed them."""
    first_complete_runs = (
        to_wide(non_null_observations(observations, catalog), catalog, RUN_DATE_KEY)
        .filter(all_measures_non_null(catalog.names))
        .groupBy(*FEED_DATE_KEY)
        .agg(F.min("run_id").alias("run_id"))
    )
    # Loaded dates are at or below the target's high-water mark, so they cannot advance it.
    unloaded = first_complete_runs.join(
        target.select(*FEED_DATE_KEY).distinct(), FEED_DATE_KEY, "left_anti"
    )
    return (
        unloaded.join(high_water_marks(target), "feed_id", "left")
        .withColumn("hwm", greatest("hwm", max_date_of_prior_runs()))
        .filter(col("fecha") < col("hwm"))
        .withColumn("days_behind", datediff("hwm", "fecha"))
    )


def stalled_series(
    observations: DataFrame, catalog: Catalog, max_days_behind: int
) -> DataFrame:
    """Return how far each catalog series lags the freshest one in its feed's latest snapshot."""
    latest_runs = newest_runs(observations)
    snapshots = non_null_observations(observations, catalog).join(
        latest_runs.as_lookup(), RUN_KEY, "left_semi"
    )
    last_dates = latest_runs.rows.join(
        to_wide(snapshots, catalog, RUN_KEY, value="fecha"), RUN_KEY, "left"
    )
    with_max_date = last_dates.withColumn(
        "leader", array_max(measure_array(catalog.names))
    )
    days_behind = datediff("leader", "last_fecha")
    return to_long(
        with_max_date, [*RUN_KEY, "leader"], catalog.names, value="last_fecha"
    ).select(
        *SERIES_KEY,
        "run_id",
        "last_fecha",
        days_behind.alias("days_behind"),
        coalesce(days_behind > max_days_behind, lit(True)).alias("stalled"),
    )


def conflicting_values(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Find series with multiple values for one run and date, and count the resulting panel rows.

    ``panel_rows`` is 0 for an incomplete date and null when the count overflows 64 bits. A cheap
    first pass finds the few dates with a conflict, and only their values are counted exactly.
    """
    values = non_null_observations(observations, catalog)
    conflict_flags = to_wide(
        values, catalog, RUN_DATE_KEY, aggregate="min({0}) < max({0})"
    )
    conflict_dates = conflict_flags.filter(
        array_contains(measure_array(catalog.names), True)
    ).select(*RUN_DATE_KEY)
    series_stats = (
        values.join(
            materialize(conflict_dates, "disputed-dates").as_lookup(),
            RUN_DATE_KEY,
            "left_semi",
        )
        .groupBy(*RUN_DATE_KEY, "serie")
        .agg(
            count_distinct("valor").alias("n_values"),
            F.min("valor").alias("min_valor"),
            F.max("valor").alias("max_valor"),
        )
    )
    counts = collect_list("n_values").over(Window.partitionBy(*RUN_DATE_KEY))
    n_combinations = aggregate("counts", lit(1).cast("bigint"), try_multiply)
    return (
        series_stats.withColumn("counts", counts)
        .filter(col("n_values") > 1)
        .withColumn(
            "panel_rows",
            when(size("counts") == len(catalog), n_combinations).otherwise(0),
        )
        .drop("counts")
    )


def series_profile(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Profile row counts, coverage, missing values and value range per feed and raw series name."""
    finite_value = finite_or_null(col("valor"))
    # Aggregate each distinct count separately; combining them would expand every row into three.
    by_date = observations.groupBy(*POINT_KEY).agg(
        count("*").alias("n_rows"),
        count_if(~is_not_missing("valor")).alias("n_missing"),
        F.min(finite_value).alias("min_valor"),
        F.max(finite_value).alias("max_valor"),
    )
    by_run = observations.select(*SERIES_KEY, "run_id").distinct()
    return (
        by_date.unionByName(by_run, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(
            col("serie").isin(*catalog.names).alias("in_catalog"),
            F.sum("n_rows").alias("n_rows"),
            coalesce(F.sum(when(isnull("fecha"), col("n_rows"))), lit(0)).alias(
                "n_undated"
            ),
            F.sum("n_missing").alias("n_missing"),
            count("run_id").alias("n_runs"),
            count("fecha").alias("n_dates"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
            F.min("min_valor").alias("min_valor"),
            F.max("max_valor").alias("max_valor"),
        )
    )
