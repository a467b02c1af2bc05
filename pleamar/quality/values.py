"""Data quality checks for spikes and constant streaks in loaded values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    get,
    lag,
    shiftright,
    sort_array,
)

from pleamar.functions.arrays import count_non_null
from pleamar.operators.points import number_streaks, series_date_window
from pleamar.operators.reshape import with_column_evaluated_once
from pleamar.schemas import SERIES_KEY

NEIGHBOURS_PER_SIDE = 3
MIN_WINDOW = 4


def flag_spikes(points: DataFrame, tolerance: float) -> DataFrame:
    """Add ``local_median`` and ``is_spike``, which flags relative deviations above ``tolerance``.

    The rolling median covers the point and up to three neighbours on each side, so it tracks level
    shifts but not isolated outliers. Windows with fewer than four points are never flagged.
    """
    offsets = range(-NEIGHBOURS_PER_SIDE, NEIGHBOURS_PER_SIDE + 1)
    nearby = array(
        *[lag("valor", offset).over(series_date_window()) for offset in offsets]
    )
    size = col("size")
    median = col("local_median")
    lower, upper = (get("nearby", shiftright(n, 1)) for n in (size - 1, size))
    exceeds_tolerance = F.abs(col("valor") - median) > tolerance * F.abs(median)
    return (
        # Offsets past either end of the series are null; a descending sort places nulls last.
        with_column_evaluated_once(
            points.withColumn("nearby", nearby), "nearby", sort_array("nearby", False)
        )
        .withColumn("size", count_non_null(col("nearby")))
        .withColumn("local_median", lower / 2 + upper / 2)
        .withColumn("is_spike", (size >= MIN_WINDOW) & exceeds_tolerance)
        .drop("nearby", "size")
    )


def find_constant_streaks(points: DataFrame, min_points: int) -> DataFrame:
    """Return streaks of at least ``min_points`` consecutive equal values.

    A streak is ``ongoing`` if it includes the last point of its series.
    """
    return (
        number_streaks(points, col("valor"), with_lone_points=min_points < 2)
        .groupBy(*SERIES_KEY, "stretch_no")
        .agg(
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
            F.max("valor").alias("valor"),
            count("*").alias("n_points"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("n_points") >= min_points)
        .drop("stretch_no")
    )
