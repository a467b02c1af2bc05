"""Currency-market regimes: k-means on the monthly drift and volatility of the parallel dollar.

K-means needs many starts to avoid a poor optimum, and on a cluster every step is a pass over the
data. The starts are therefore tried on a fixed-size grid summary, and only the best one is refined
against all rows, which usually takes a pass or two.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    lit,
    stddev_samp,
    struct,
    trunc,
    width_bucket,
)

from pleamar.models.moments import MOVE_BOUND, compute_moments
from pleamar.models.saved import JsonPersistenceMixin
from pleamar.operators.points import to_relative_changes, daily_values

FEATURES = ["drift", "volatility"]
MIN_MOVES = 5

# Each axis has this many cells, finest near the mean, out to sinh(edge) standard deviations.
_GRID_CELLS = 48
_GRID_EDGE = 4.0
_N_STARTS = 40

# Refinement ends once moving the centres would save less than this share of the cost.
_TOLERANCE = 1e-3


def build_monthly_features(panel: DataFrame) -> DataFrame:
    """Mean and spread of the parallel dollar's moves, per feed and month that has enough."""
    moves = to_relative_changes(daily_values(panel, ["dolar_paralelo"]), MOVE_BOUND)
    return (
        moves.groupBy("feed_id", trunc("fecha", "month").alias("month_start"))
        .agg(
            count("dolar_paralelo").alias("n_moves"),
            avg("dolar_paralelo").alias("drift"),
            stddev_samp("dolar_paralelo").alias("volatility"),
        )
        .filter(col("n_moves") >= MIN_MOVES)
        .drop("n_moves")
    )


@dataclass(frozen=True)
class RegimeModel(JsonPersistenceMixin):
    """The scaling of the features, and the standardised centres from the calmest regime up."""

    mean: list[float]
    deviation: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, months: DataFrame, n_regimes: int, seed: int = 0) -> RegimeModel:
        """Find ``n_regimes`` non-empty groups, or as many as there are distinct months."""
        moments = compute_moments(months, FEATURES)
        if moments is None:
            return cls([0.0, 0.0], [0.0, 0.0], [[0.0, 0.0]])
        scaling = cls(moments.mean.tolist(), moments.deviation.tolist(), [])
        points = months.select(*scaling._standardised())
        start = _select_initial_centroids(
            points, n_regimes, np.random.default_rng(seed)
        )
        return replace(scaling, centres=_refine_centroids(points, start, n_regimes))

    def regime(self) -> Column:
        """The number, from 1, of the centre nearest to a row's features."""
        return _nearest_centroid(*self._standardised(), self.centres).centre + 1

    def _standardised(self) -> list[Column]:
        return [
            ((col(name) - mean) * (1 / deviation if deviation else 0.0)).alias(axis)
            for axis, name, mean, deviation in zip(
                "xy", FEATURES, self.mean, self.deviation
            )
        ]


def _nearest_centroid(x: Column, y: Column, centres: list[list[float]]) -> Column:
    """The squared ``distance`` to the nearest centre and that ``centre``'s index."""
    options = [
        struct(
            ((x - cx) ** 2 + (y - cy) ** 2).alias("distance"),
            lit(index).alias("centre"),
        )
        for index, (cx, cy) in enumerate(centres)
    ]
    return array_min(array(*options))


def _select_initial_centroids(
    points: DataFrame, k: int, random: np.random.Generator
) -> list[list[float]]:
    grid = [lit(-_GRID_EDGE), lit(_GRID_EDGE), lit(_GRID_CELLS)]
    cell = [width_bucket(asinh(axis), *grid) for axis in "xy"]
    summary = points.groupBy(*cell).agg(avg("x"), avg("y"), count("*"))
    cells = np.array(sorted(summary.collect()))
    means, weights = cells[:, 2:4], cells[:, 4]
    fits = [_weighted_k_means(means, weights, k, random) for _ in range(_N_STARTS)]
    return min(fits)[1]


def _weighted_k_means(
    means: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """The cost and centres that Lloyd's steps reach from one k-means++ start."""

    def distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres) ** 2).sum(axis=2)

    centres, odds = np.empty((0, 2)), weights
    while len(centres) < k and odds.any():
        centres = np.vstack([centres, random.choice(means, p=odds / odds.sum())])
        odds = weights * distances(centres).min(axis=1)
    cost = np.inf
    while True:
        nearest = distances(centres).argmin(axis=1)
        shares = weights * (nearest == np.unique(nearest)[:, None])
        centres = shares @ means / shares.sum(axis=1, keepdims=True)
        previous = cost
        cost = float(weights @ distances(centres).min(axis=1))
        if not cost < previous:
            return cost, centres.tolist()


def _refine_centroids(
    points: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Lloyd's steps over all rows. Returns the centres by their groups' volatility, then drift."""
    while True:
        groups = _groups(points, centres)
        settled = [centres[group.centre] for group in groups]
        centres = [[group.x, group.y] for group in groups]
        divisible = [
            index for index, group in enumerate(groups) if group.lowest != group.highest
        ]
        if len(groups) < k and divisible:
            widest = max(divisible, key=lambda index: groups[index].cost)
            centres[widest : widest + 1] = [
                groups[widest].lowest,
                groups[widest].highest,
            ]
            continue
        shifts = ((np.array(centres) - settled) ** 2).sum(axis=1)
        saving = shifts @ [group.n_rows for group in groups]
        if not divisible or saving <= _TOLERANCE * sum(group.cost for group in groups):
            return settled


def _groups(points: DataFrame, centres: list[list[float]]) -> list[Row]:
    nearest = _nearest_centroid(col("x"), col("y"), centres)
    groups = points.groupBy(nearest.centre.alias("centre")).agg(
        count("*").alias("n_rows"),
        F.sum(nearest.distance).alias("cost"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        F.min(array("x", "y")).alias("lowest"),
        F.max(array("x", "y")).alias("highest"),
    )
    return sorted(groups.collect(), key=lambda group: (group.y, group.x))
