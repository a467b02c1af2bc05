"""Stress indicators and returns for the currency and stock markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    first,
    lag,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from pleamar.operators.points import (
    daily_values,
    feed_date_window,
    number_streaks,
    series_date_window,
    series_points,
)
from pleamar.schemas import FEED_DATE_KEY, SERIES_KEY

DRAWDOWN_MEASURES = ("reservas_internacionales", "merval", "merval_usd")
DAYS_PER_YEAR = 365


def find_gap_episodes(panel: DataFrame, threshold: float) -> DataFrame:
    """Find streaks of consecutive points with an exchange rate gap above ``threshold`` percent."""
    exceeds_threshold = col("valor") > threshold
    points = series_points(panel, ["brecha_dolar_oficial_paralelo"])
    return (
        number_streaks(points, exceeds_threshold)
        .filter(exceeds_threshold)
        .groupBy("feed_id", "stretch_no")
        .agg(
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
            count("*").alias("n_points"),
            F.max("valor").alias("peak_gap"),
            F.min(struct(-col("valor"), "fecha")).fecha.alias("peak_fecha"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("stretch_no")
    )


def max_drawdown(points: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery dates.

    Only positive values are considered. Ties between peaks or drawdowns go to the earliest date.
    """
    valor = col("valor")
    date_window = series_date_window()
    # Negate the value so that min() picks the highest value, breaking ties by earliest date.
    peak = F.min(struct(-valor, "fecha", "valor")).over(date_window)
    drawdown = (1 - valor / col("peak.valor")).alias("drawdown")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trough = F.min(struct(-drawdown, "fecha", drawdown, "peak")).over(full_window)
    is_recovered = (col("fecha") > col("trough.fecha")) & (
        valor >= col("trough.peak.valor")
    )
    return (
        points.filter(valor > 0)
        .withColumn("peak", peak)
        .withColumn("trough", trough)
        .filter(col("trough.drawdown") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("trough.drawdown").alias("drawdown"),
            F.max("trough.peak.fecha").alias("peak_fecha"),
            F.max("trough.fecha").alias("trough_fecha"),
            F.min(when(is_recovered, col("fecha"))).alias("recovery_fecha"),
        )
    )


def compare_deposit_to_dollar(panel: DataFrame) -> DataFrame:
    """Compute growth indices for a deposit and for holding parallel dollars, plus their ratio.

    Both start at 1. Interest accrues at the previous date's rate and compounds on each date.
    """
    date_window = feed_date_window()
    days = datediff("fecha", lag("fecha").over(date_window))
    interest = lag("rate").over(date_window) / 100 * days / DAYS_PER_YEAR
    return (
        daily_values(panel, ["tasa_depositos_30_dias", "dolar_paralelo"])
        .toDF(*FEED_DATE_KEY, "rate", "price")
        .filter("rate > 0 AND price > 0")
        .withColumn("growth", 1 + coalesce(interest, lit(0.0)))
        .select(
            *FEED_DATE_KEY,
            product("growth").over(date_window).alias("deposit_index"),
            (col("price") / first("price").over(date_window)).alias("dollar_index"),
        )
        .withColumn("deposit_in_dollars", try_divide("deposit_index", "dollar_index"))
    )
