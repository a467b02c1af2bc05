"""A first-order autoregression of each series' differences, fitted by aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lag,
    lit,
    max_by,
    regr_avgy,
    try_divide,
    var_pop,
    when,
)

from pleamar.operators.points import series_date_window
from pleamar.schemas import SERIES_KEY

# A predictor with less variance than this is constant up to rounding, and gets no slope.
MIN_VARIANCE = 1e-12


def with_differences(points: DataFrame) -> DataFrame:
    """Add each point's difference from the one before as ``y``, and that point's own as ``x``."""
    one_back, two_back = (
        lag("valor", steps).over(series_date_window()) for steps in (1, 2)
    )
    return points.withColumns({"y": col("valor") - one_back, "x": one_back - two_back})


def forecast_next(points: DataFrame, min_points: int) -> DataFrame:
    """The least-squares fit and next value of each series with at least ``min_points``."""
    fits = (
        with_differences(points)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_points"),
            F.max("fecha").alias("last_fecha"),
            max_by("valor", "fecha").alias("last_valor"),
            max_by("y", "fecha").alias("last_y"),
            avg("x").alias("mean_x"),
            regr_avgy("y", "x").alias("mean_y"),
            _slope(covar_pop("y", "x"), var_pop("x")).alias("slope"),
        )
        .filter(col("n_points") >= min_points)
        .withColumn("intercept", col("mean_y") - col("slope") * col("mean_x"))
    )
    forecast = col("last_valor") + col("intercept") + col("slope") * col("last_y")
    return fits.select(
        *SERIES_KEY,
        "n_points",
        "last_fecha",
        "intercept",
        "slope",
        forecast.alias("forecast"),
    )


def backtest(points: DataFrame, min_points: int) -> DataFrame:
    """Per measure, how :func:`forecast_next` would have done against forecasting no change.

    Each point with at least ``min_points`` before it is forecast from those alone. Errors are
    symmetric percentages, which stay below 200 and so are not swamped by a slipped value.
    """
    past = series_date_window().rowsBetween(Window.unboundedPreceding, -1)
    slope = _slope(covar_pop("y", "x").over(past), var_pop("x").over(past))
    expected = regr_avgy("y", "x").over(past) + slope * (col("x") - avg("x").over(past))
    valor = col("valor")
    previous = col("valor") - col("y")

    def mean_error(forecast: Column) -> Column:
        error = try_divide(
            200 * F.abs(valor - forecast), F.abs(valor) + F.abs(forecast)
        )
        return avg(coalesce(error, lit(0.0)))

    return (
        with_differences(points)
        .withColumns({"n_past": count("*").over(past), "expected": expected})
        .filter(col("n_past") >= min_points)
        .groupBy("serie")
        .agg(
            count("*").alias("n_forecasts"),
            mean_error(previous + col("expected")).alias("model_error_pct"),
            mean_error(previous).alias("no_change_error_pct"),
        )
    )


def _slope(covariance: Column, variance: Column) -> Column:
    return when(variance >= MIN_VARIANCE, try_divide(covariance, variance)).otherwise(
        0.0
    )
