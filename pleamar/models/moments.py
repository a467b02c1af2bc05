"""Distributed computation of means and covariances for a small set of columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode

from pleamar.functions.wide import measure_array, transform_measures

# Pooled models clip daily relative changes to this bound to limit the impact of decimal shifts.
MOVE_BOUND = 0.1

# A variance below this fraction of the squared mean is floating-point error on a constant column.
_ROUNDING_TOLERANCE = 1e-10


class Moments(NamedTuple):
    """A mean vector and a population covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """The standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over rows with no nulls in ``columns``, or return None if there are none.

    A single pass aggregates one matrix row per column, and only that matrix is collected.
    """
    sums = (
        df.dropna(subset=list(columns))
        .select(*columns, posexplode(measure_array(columns)).alias("place", "cell"))
        .groupBy("place")
        .agg(count("*"), F.sum("cell"), *transform_measures("sum(cell * {0})", columns))
    )
    stats = np.array(sorted(sums.collect()))
    if not stats.size:
        return None
    n_rows = stats[0, 1]
    mean = stats[:, 2] / n_rows
    mean_products = stats[:, 3:] / n_rows
    covariance = mean_products - np.outer(mean, mean)
    has_variance = np.diag(covariance) > _ROUNDING_TOLERANCE * mean**2
    return Moments(mean, covariance * np.outer(has_variance, has_variance))
