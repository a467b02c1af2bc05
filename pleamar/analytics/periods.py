"""Daily series resampled to calendar periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    month,
    struct,
    trunc,
    year,
)

from pleamar.functions.values import percent_change
from pleamar.schemas import SERIES_KEY

GRAINS = ("month", "quarter", "year")


def summarize_by_month(points: DataFrame) -> DataFrame:
    """Aggregate points by series and month into metrics that can be rolled up to longer periods."""
    return points.groupBy(
        *SERIES_KEY, trunc("fecha", "month").alias("month_start")
    ).agg(
        count("*").alias("n_points"),
        min_by("valor", "fecha").alias("open_valor"),
        max_by("valor", "fecha").alias("close_valor"),
        F.min("valor").alias("min_valor"),
        F.max("valor").alias("max_valor"),
        F.sum("valor").alias("total"),
    )


def period_summary(points: DataFrame) -> DataFrame:
    """Roll up monthly aggregates to open, close, min, max and mean per month, quarter and year."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("month_start", grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return (
        summarize_by_month(points)
        .select("*", inline(array(*periods)))
        .groupBy(*SERIES_KEY, "grain", "period_start")
        .agg(
            F.sum("n_points").alias("n_points"),
            min_by("open_valor", "month_start").alias("open_valor"),
            max_by("close_valor", "month_start").alias("close_valor"),
            F.min("min_valor").alias("min_valor"),
            F.max("max_valor").alias("max_valor"),
            (F.sum("total") / F.sum("n_points")).alias("mean_valor"),
        )
    )


def compute_monthly_growth(points: DataFrame) -> DataFrame:
    """Compute monthly closes and their growth over exactly one and twelve calendar months."""
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month_no")

    def compute_growth(months: int) -> Column:
        prior_close = F.max("close_valor").over(
            month_window.rangeBetween(-months, -months)
        )
        return percent_change(col("close_valor"), prior_close)

    return (
        summarize_by_month(points)
        .withColumn("month_no", 12 * year("month_start") + month("month_start"))
        .select(
            *SERIES_KEY,
            "month_start",
            "close_valor",
            compute_growth(1).alias("mom_pct"),
            compute_growth(12).alias("yoy_pct"),
        )
    )
