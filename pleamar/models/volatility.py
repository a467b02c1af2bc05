"""GARCH(1,1) volatility of each market series (Bollerslev, 1986), with variance targeting.

Tomorrow's variance is ``omega + alpha * squared return + beta * today's variance``. Returns are
assumed to have zero mean, and ``omega`` is set so the long-run variance equals the sample variance.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expm1,
    isnotnull,
    lag,
    log,
    size,
    sort_array,
    sqrt,
    struct,
)

from pleamar.execution import register_module_by_value
from pleamar.models.recursions import apply_recursion
from pleamar.operators.points import series_date_window
from pleamar.quality.values import flag_spikes
from pleamar.schemas import SERIES_KEY

register_module_by_value(__name__)

MARKET_MEASURES = ("dolar_oficial", "dolar_paralelo", "merval", "merval_usd")

# Gaussian priors typical of daily returns, as (mean, standard deviation). Shrinking towards them
# improves forecasts from only a few months of data; with years of data the likelihood dominates.
_ALPHA_PRIOR = (0.1, 0.05)
_PERSISTENCE_PRIOR = (0.9, 0.1)

_SPIKE_TOLERANCE = 0.5
_MAX_PERSISTENCE = 0.995
_MAX_REACTION = 0.5
_GRID_STEPS = np.linspace(-1, 1, 7)
_N_GRID_REFINEMENTS = 4


def compute_log_returns(points: DataFrame) -> DataFrame:
    """Return one row per series with its date-ordered log ``returns`` and their ``last_fecha``.

    Non-positive values and isolated spikes are excluded: one misplaced decimal point would
    otherwise outweigh years of real returns.
    """
    valid_points = flag_spikes(points.filter("valor > 0"), _SPIKE_TOLERANCE).filter(
        "NOT is_spike"
    )
    log_return = log("valor") - log(lag("valor").over(series_date_window()))
    sorted_returns = sort_array(collect_list(struct("fecha", "log_return")))
    return (
        valid_points.withColumn("log_return", log_return)
        .filter(isnotnull("log_return"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("fecha").alias("last_fecha"),
            sorted_returns.log_return.alias("returns"),
        )
    )


def forecast_volatility(returns: DataFrame, confidence: float) -> DataFrame:
    """Return each series' fitted parameters and its risk forecast for the day after ``last_fecha``.

    Volatilities are standard deviations of a daily log return. ``value_at_risk`` is the one-day
    VaR at the given confidence level, as a fraction of the series' value.
    """
    fit = apply_recursion(
        _fit_garch, "returns", "alpha double, beta double, long_run double, next double"
    )
    alpha = col("fit.alpha")
    beta = col("fit.beta")
    volatility = sqrt("fit.next")
    return returns.withColumn("fit", fit).select(
        *SERIES_KEY,
        "last_fecha",
        size("returns").alias("n_returns"),
        (col("fit.long_run") * (1 - alpha - beta)).alias("omega"),
        alpha,
        beta,
        sqrt("fit.long_run").alias("long_run_volatility"),
        volatility.alias("next_volatility"),
        (-expm1(-NormalDist().inv_cdf(confidence) * volatility)).alias("value_at_risk"),
    )


def _fit_garch(returns: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Find each series' maximum a posteriori parameters by coarse-to-fine grid search.

    The grid is over persistence (alpha + beta) and reaction (alpha / persistence), so every
    candidate is a stationary model.
    """
    long_run_var = (returns**2).sum(axis=0) / lengths
    # A constant series gets unit shocks, so its likelihood is flat and the priors set the fit.
    shocks = np.divide(
        returns**2, long_run_var, out=np.ones_like(returns), where=long_run_var > 0
    )
    offsets = np.stack(np.meshgrid(_GRID_STEPS, _GRID_STEPS)).reshape(2, -1, 1)
    series_indices = np.arange(len(lengths))
    centre = np.full((2, 1, len(lengths)), 0.5)
    radius = 0.5
    for _ in range(_N_GRID_REFINEMENTS):
        grid = np.clip(centre + radius * offsets, 0, 1)
        # Daily volatility is usually very persistent, so the grid is finest near the upper bound.
        persistence = _MAX_PERSISTENCE * (1 - (1 - grid[0]) ** 2)
        alpha = persistence * _MAX_REACTION * grid[1]
        beta = persistence - alpha
        loss, variance = _filter_variance(shocks, lengths, alpha, beta)
        for value, (prior_mean, prior_std) in (
            (alpha, _ALPHA_PRIOR),
            (persistence, _PERSISTENCE_PRIOR),
        ):
            loss += ((value - prior_mean) / prior_std) ** 2
        best = loss.argmin(axis=0), series_indices
        centre = grid[:, best[0], series_indices][:, None]
        radius = radius / 3
    return [alpha[best], beta[best], long_run_var, long_run_var * variance[best]]


def _filter_variance(
    shocks: np.ndarray, lengths: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's deviance and next-step variance, assuming unit long-run variance."""
    omega = 1 - alpha - beta
    loss = np.zeros_like(alpha)
    variance = np.ones_like(alpha)
    for t, shock in enumerate(shocks):
        is_active = t < lengths
        loss += is_active * (np.log(variance) + shock / variance)
        variance = np.where(
            is_active, omega + alpha * shock + beta * variance, variance
        )
    return loss, variance
