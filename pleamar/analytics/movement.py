"""Daily changes, rolling statistics and correlations between series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    datediff,
    get,
    lag,
    least,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from pleamar.functions.values import percent_change
from pleamar.operators.points import series_date_window
from pleamar.schemas import POINT_KEY, SERIES_KEY, measure_columns

# Variance below this threshold is rounding noise, so the correlation is reported as null.
MIN_VARIANCE = 1e-18


def daily_changes(points: DataFrame) -> DataFrame:
    """Compute the days elapsed and the absolute and percent change since the previous point."""
    valor = col("valor")
    previous = col("previous")
    date_window = series_date_window()
    return points.withColumns(
        {
            "days_elapsed": datediff("fecha", lag("fecha").over(date_window)),
            "previous": lag(valor).over(date_window),
        }
    ).select(
        *POINT_KEY,
        valor,
        "days_elapsed",
        (valor - previous).alias("abs_change"),
        percent_change(valor, previous).alias("pct_change"),
    )


def rolling_statistics(points: DataFrame, days: int) -> DataFrame:
    """Compute count, mean, stddev, min and max over a trailing window of ``days`` calendar days."""
    window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("day")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return points.withColumn("day", unix_date("fecha")).select(
        *POINT_KEY,
        count("*").over(window).cast("int").alias("n_points"),
        avg("valor").over(window).alias("mean_valor"),
        stddev_samp("valor").over(window).alias("sd_valor"),
        F.min("valor").over(window).alias("min_valor"),
        F.max("valor").over(window).alias("max_valor"),
    )


def compute_correlations(changes: DataFrame, min_dates: int) -> DataFrame:
    """Compute pairwise Pearson correlations of measure changes per feed, over their shared dates.

    Both changes are columns of the same wide row, so no join is needed. Pairs are aggregated as
    they are generated, within the partition that already holds the feed.
    """
    names = sorted(measure_columns(changes))
    remaining_changes = F.slice("moves", col("a") + 2, len(names))
    pairs = (
        changes.select("feed_id", array(*names).alias("moves"))
        .select("*", posexplode("moves").alias("a", "x"))
        .select("feed_id", "a", "x", posexplode(remaining_changes).alias("gap", "y"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    var_x, var_y = var_pop("x"), var_pop("y")
    correlation = when(
        least(var_x, var_y) >= MIN_VARIANCE,
        try_divide(covar_pop("x", "y"), sqrt(var_x) * sqrt(var_y)),
    )
    return (
        pairs.groupBy("feed_id", "a", "gap")
        .agg(count("*").alias("n_dates"), correlation.alias("correlation"))
        .filter(col("n_dates") >= min_dates)
        .select(
            "feed_id",
            get(lit(names), "a").alias("serie_a"),
            get(lit(names), col("a") + col("gap") + 1).alias("serie_b"),
            "n_dates",
            "correlation",
        )
    )
