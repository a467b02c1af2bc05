"""A linear regression of the parallel dollar rate's next relative change, pooled over all feeds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lead, lit

from pleamar.models.moments import MOVE_BOUND, compute_moments
from pleamar.models.saved import JsonPersistenceMixin
from pleamar.operators.points import to_relative_changes, daily_values, feed_date_window

PARALLEL_RATE = "dolar_paralelo"
FEATURES = [
    PARALLEL_RATE,
    "dolar_oficial",
    "base_monetaria",
    "reservas_internacionales",
]


@dataclass(frozen=True)
class NextMoveModel(JsonPersistenceMixin):
    """An intercept and a weight per feature. The intercept is None without training data."""

    intercept: float | None
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> NextMoveModel:
        """Fit by least squares, using the minimum-norm solution if the fit is not unique."""
        moments = compute_moments(examples, [*FEATURES, "actual"])
        if moments is None:
            return cls(None, {})
        mean, covariance = moments
        weights = np.linalg.lstsq(
            covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-13
        )[0]
        return cls(
            float(mean[-1] - weights @ mean[:-1]), dict(zip(FEATURES, weights.tolist()))
        )

    def predict(self) -> Column:
        """Return an expression that predicts the next relative change from the feature columns."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept).cast("double"))


def build_next_move_examples(panel: DataFrame) -> DataFrame:
    """Build complete feature rows, labelled with the parallel rate's next change as ``actual``.

    ``next_fecha`` is the date of that change, and so the first date on which the label is known.
    """
    values = daily_values(panel, FEATURES).withColumn(
        "is_quoted", isnotnull(PARALLEL_RATE)
    )
    return (
        to_relative_changes(values, MOVE_BOUND)
        .filter("is_quoted")
        .withColumns(
            {
                "actual": lead(PARALLEL_RATE).over(feed_date_window()),
                "next_fecha": lead("fecha").over(feed_date_window()),
            }
        )
        .dropna()
        .drop("is_quoted")
    )
