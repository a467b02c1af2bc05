"""Detect change points in the mean of a series by optimal partitioning (Jackson et al., 2005)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, avg, count, inline, size

from pleamar.execution import register_module_by_value
from pleamar.models.recursions import apply_recursion, non_padding_mask
from pleamar.schemas import SERIES_KEY

register_module_by_value(__name__)


def detect_level_segments(series: DataFrame, min_points: int) -> DataFrame:
    """Return the minimum-cost segmentation of each series, with one row per segment.

    Segments have at least ``min_points`` points, and shorter series are dropped. A segment's cost
    is the sum of squared deviations from its mean, plus a penalty of ln(n) times the variance of
    the whole series, where n is the series length.
    """
    segmentation = apply_recursion(
        partial(_assign_segment_ids, min_points=min_points),
        "valores",
        "segment_no array<int>",
    )
    return (
        series.filter(size("valores") >= min_points)
        .withColumn("segment_no", segmentation.segment_no)
        .select(*SERIES_KEY, inline(arrays_zip("segment_no", "fechas", "valores")))
        .groupBy(*SERIES_KEY, "segment_no")
        .agg(
            F.min("fechas").alias("first_fecha"),
            F.max("fechas").alias("last_fecha"),
            count("*").alias("n_points"),
            avg("valores").alias("mean_valor"),
        )
    )


def _assign_segment_ids(
    values: np.ndarray, lengths: np.ndarray, min_points: int
) -> list[np.ndarray]:
    last_start = _find_optimal_segment_starts(
        _standardise(values, lengths), np.log(lengths), min_points
    )
    series_indices = np.arange(len(lengths))
    is_start = np.zeros(values.shape, dtype=bool)
    ends = lengths
    while ends.any():
        ends = last_start[series_indices, ends]
        is_start[ends, series_indices] = True
    return [np.cumsum(is_start, axis=0, dtype=np.int32)]


def _standardise(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale to mean 0, variance 1. Subtracting the first value makes a constant series exactly 0."""
    mask = non_padding_mask(lengths)
    shifted = (values - values[0]) * mask
    centred = (shifted - shifted.sum(axis=0) / lengths) * mask
    stddev = np.sqrt((centred**2).sum(axis=0) / lengths)
    return centred / np.where(stddev > 0, stddev, 1)


def _find_optimal_segment_starts(
    values: np.ndarray, penalty: np.ndarray, min_points: int
) -> np.ndarray:
    """Return the start of the optimal segmentation's last segment, per series and prefix length.

    The total sum of squares is the same for every segmentation, so only the part explained by the
    segment means is compared. Runtime is quadratic in the series length, so time is the last
    (contiguous) axis here, where NumPy is fastest.
    """
    n_points, n_series = values.shape
    prefix_sums = np.zeros((n_series, n_points + 1))
    prefix_sums[:, 1:] = np.cumsum(values, axis=0).T
    cost = np.full(prefix_sums.shape, np.inf)
    cost[:, 0] = 0
    last_start = np.zeros(prefix_sums.shape, dtype=int)
    for end in range(min_points, n_points + 1):
        segment_sizes = np.arange(end, min_points - 1, -1.0)
        segment_sums = prefix_sums[:, [end]] - prefix_sums[:, : len(segment_sizes)]
        candidate_costs = (
            cost[:, : len(segment_sizes)] - segment_sums**2 / segment_sizes
        )
        last_start[:, end] = candidate_costs.argmin(axis=1)
        cost[:, end] = candidate_costs.min(axis=1) + penalty
    return last_start
