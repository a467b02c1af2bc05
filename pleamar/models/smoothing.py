"""Smoothing filters that separate each series' trend from its daily noise."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode, when

from pleamar.execution import register_module_by_value
from pleamar.models.recursions import apply_recursion
from pleamar.schemas import POINT_KEY, SERIES_KEY

register_module_by_value(__name__)


def holt_smoothing(
    series: DataFrame, level_weight: float, slope_weight: float
) -> DataFrame:
    """Return each point's smoothed level, slope and one-step forecast using Holt's method."""
    fit = apply_recursion(
        partial(_holt_recursion, level_weight=level_weight, slope_weight=slope_weight),
        "valores",
        "smooth_level array<double>, slope array<double>, forecast array<double>",
    )
    points = _explode_points(
        series.withColumn("fit", fit), "smooth_level", "slope", "forecast"
    )
    forecast = when(col("place") > 0, col("forecast"))
    return points.withColumn("forecast", forecast).drop("place")


def hodrick_prescott(series: DataFrame, smoothness: float) -> DataFrame:
    """Decompose each point into Hodrick-Prescott ``trend`` and ``cyclical`` components."""
    fit = apply_recursion(
        partial(_solve_hp_trend, smoothness=smoothness),
        "valores",
        "trend array<double>",
    )
    points = _explode_points(series.withColumn("fit", fit), "trend").drop("place")
    return points.withColumn("cyclical", col("valor") - col("trend"))


def _explode_points(fitted: DataFrame, *fields: str) -> DataFrame:
    zipped = arrays_zip(
        col("fechas").alias("fecha"),
        col("valores").alias("valor"),
        *[col("fit")[field].alias(field) for field in fields],
    )
    points = fitted.select(*SERIES_KEY, posexplode(zipped).alias("place", "point"))
    return points.select("*", "point.*").select(*POINT_KEY, "valor", *fields, "place")


def _holt_recursion(
    values: np.ndarray, _lengths: np.ndarray, level_weight: float, slope_weight: float
) -> list[np.ndarray]:
    level, slope, forecast = (np.zeros_like(values) for _ in range(3))
    level[0] = values[0]
    for t in range(1, len(values)):
        forecast[t] = level[t - 1] + slope[t - 1]
        level[t] = level_weight * values[t] + (1 - level_weight) * forecast[t]
        slope[t] = (
            slope_weight * (level[t] - level[t - 1]) + (1 - slope_weight) * slope[t - 1]
        )
    return [level, slope, forecast]


def _solve_hp_trend(
    values: np.ndarray, lengths: np.ndarray, smoothness: float
) -> list[np.ndarray]:
    """Solve (I + smoothness * D'D) trend = values, where D is the second-difference matrix.

    The system is pentadiagonal, so Gaussian elimination takes linear time. Two rows of zero padding
    at the end of each array handle the boundary conditions at both ends of a series.
    """
    n = len(values)
    # Weights of the second differences starting at t, t - 1 and t - 2.
    weight = smoothness * (np.arange(n + 2)[:, None] < lengths - 2)
    weight_lag1 = np.roll(weight, 1, axis=0)
    weight_lag2 = np.roll(weight, 2, axis=0)
    diagonal = 1.0 + weight + 4 * weight_lag1 + weight_lag2
    off_diag1 = -2.0 * (weight + weight_lag1)
    off_diag2 = weight
    trend = np.vstack([values, np.zeros((2, len(lengths)))])
    for t in range(n):
        multiplier1 = off_diag1[t] / diagonal[t]
        multiplier2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= multiplier1 * off_diag1[t]
        diagonal[t + 2] -= multiplier2 * off_diag2[t]
        off_diag1[t + 1] -= multiplier1 * off_diag2[t]
        trend[t + 1] -= multiplier1 * trend[t]
        trend[t + 2] -= multiplier2 * trend[t]
    for t in reversed(range(n)):
        trend[t] = (
            trend[t] - off_diag1[t] * trend[t + 1] - off_diag2[t] * trend[t + 2]
        ) / diagonal[t]
    return [trend[:n]]
