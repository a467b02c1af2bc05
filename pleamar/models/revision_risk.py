"""Estimate the probability that a newly published value will be revised.

The model is a logistic regression on the series and the value's age in days when first downloaded.
Both features are categorical, so counts per series and age are sufficient statistics for the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    to_date,
)

from pleamar.catalog import Catalog
from pleamar.history.revisions import get_first_and_last_values
from pleamar.models.saved import JsonPersistenceMixin
from pleamar.schemas import POINT_KEY

# Ages are capped here: values first seen any later are treated as equally likely to be revised.
MAX_AGE_DAYS = 14

# Prior precisions that regularise sparsely observed categories towards their neighbours.
_SERIES_SHRINKAGE = 0.5
_AGE_SMOOTHING = 1.0
_AGE_SHRINKAGE = 0.01

_NEWTON_STEPS = 50
_MIN_RISK = 1e-6


def build_revision_examples(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the ``age`` at first fetch and ``revised`` label of points in at least two runs."""
    age = datediff(to_date("first_fetched_at"), "fecha")
    return get_first_and_last_values(observations, catalog).select(
        *POINT_KEY,
        least(greatest(age, lit(0)), lit(MAX_AGE_DAYS)).alias("age"),
        (col("first_valor") != col("last_valor")).alias("revised"),
    )


@dataclass(frozen=True)
class RevisionRiskModel(JsonPersistenceMixin):
    """Models the log odds of a revision as a series effect plus an effect per age in days."""

    series_effects: dict[str, float]
    age_effects: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, catalog: Catalog) -> RevisionRiskModel:
        """Fit from counts by series and age, with at most ``MAX_AGE_DAYS + 1`` rows per series."""
        counts = examples.groupBy(catalog.ordinal_of("serie") - 1, "age").agg(
            count("*"), count_if("revised")
        )
        series_index, age, trials, n_revised = (
            np.array(sorted(counts.collect()), int).reshape(-1, 4).T
        )
        n_series, n_ages = len(catalog), MAX_AGE_DAYS + 1
        design = np.hstack([np.eye(n_series)[series_index], np.eye(n_ages)[age]])
        prior_precision = np.diag(
            [_SERIES_SHRINKAGE] * n_series + [_AGE_SHRINKAGE] * n_ages
        )
        age_diff_matrix = np.diff(np.eye(n_ages), axis=0)
        prior_precision[n_series:, n_series:] += (
            _AGE_SMOOTHING * age_diff_matrix.T @ age_diff_matrix
        )
        effects = _fit_logistic(design, trials, n_revised, prior_precision).tolist()
        return cls(dict(zip(catalog.names, effects)), effects[n_series:])

    def risk(self) -> Column:
        """Return the revision probability computed from the ``serie`` and ``age`` columns."""
        effects_by_series = map_from_arrays(
            lit(list(self.series_effects)), lit(list(self.series_effects.values()))
        )
        series_effect = coalesce(effects_by_series[col("serie")], lit(0.0))
        log_odds = series_effect + get(lit(self.age_effects), "age")
        return _MIN_RISK + (1 - 2 * _MIN_RISK) / (1 + exp(-log_odds))


def _fit_logistic(
    design: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    prior_precision: np.ndarray,
) -> np.ndarray:
    """Fit by Newton's method under a Gaussian prior, capping each step's max norm at 1."""
    effects = np.zeros(len(prior_precision))
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ effects))
        gradient = (
            design.T @ (successes - trials * probability) - prior_precision @ effects
        )
        hessian = (
            design.T * trials * probability * (1 - probability)
        ) @ design + prior_precision
        step = np.linalg.solve(hessian, gradient)
        effects += step / max(1.0, np.abs(step).max())
    return effects
