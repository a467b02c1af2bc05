"""Impute provisional values for dates on which some series are still unpublished.

The log series are modelled as a multivariate random walk, with drift and covariance estimated from
the loaded history of all feeds. A Kalman filter then updates each unpublished series from the
published series it is correlated with. The ratio series are linear in log space, so the estimates
respect those relationships without explicit constraints.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, datediff, lag, lit, when

from pleamar.execution import register_module_by_value
from pleamar.functions.dates import weekdays_between
from pleamar.functions.wide import (
    all_measures_non_null,
    measure_array,
    transform_measures,
)
from pleamar.models.moments import compute_moments
from pleamar.models.saved import JsonPersistenceMixin
from pleamar.operators.points import daily_values, feed_date_window
from pleamar.schemas import FEED_DATE_KEY, measure_columns, panel_schema

register_module_by_value(__name__)

# The exchange gap is a percentage that can be negative; 100 plus the gap is a ratio of two rates.
_OFFSETS = {"brecha_dolar_oficial_paralelo": 100.0}

# All in log space. Daily steps above _MAX_STEP are excluded from fitting. An innovation above
# _MAX_INNOVATION is treated as a decimal-shift error until the next value confirms it.
# _ROUNDING_NOISE is the standard deviation of the measurement noise in published values.
_MAX_STEP = 0.25
_MAX_INNOVATION = 1.0
_ROUNDING_NOISE = 1e-4


@dataclass(frozen=True)
class RandomWalk(JsonPersistenceMixin):
    """The mean and covariance of the measures' log differences over one weekday."""

    measures: list[str]
    drift: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, panel: DataFrame) -> RandomWalk:
        """Fit on pairs of consecutive weekdays, falling back to zero drift if there are none."""
        names = measure_columns(panel)
        log_exprs = [
            f"ln(`{name}` + {_OFFSETS.get(name, 0)}) AS `{name}`" for name in names
        ]
        skipped_weekdays = weekdays_between(
            lag("fecha").over(feed_date_window()), col("fecha")
        )
        diff_template = "{0} - lag({0}) OVER (PARTITION BY feed_id ORDER BY fecha)"
        log_levels = daily_values(panel).selectExpr(*FEED_DATE_KEY, *log_exprs)
        log_diffs = log_levels.select(
            skipped_weekdays.alias("skipped"), *transform_measures(diff_template, names)
        )
        is_inlier = array_max(measure_array(names, "abs({0})")) <= _MAX_STEP
        moments = compute_moments(
            log_diffs.where(is_inlier & (col("skipped") == 0)), names
        )
        drift, covariance = moments or (
            np.zeros(len(names)),
            np.eye(len(names)) * _MAX_STEP**2,
        )
        return cls(names, drift.tolist(), covariance.tolist())


def nowcast_incomplete_rows(
    published: DataFrame, target: DataFrame, model: RandomWalk
) -> DataFrame:
    """Return an imputed row for each published date after its feed's last complete date.

    ``published`` has one wide row per feed and date; ``target`` supplies any missing history.
    Known values are preserved, and ``estimated_series`` lists the imputed series. A series with no
    values in the feed stays null.
    """
    names = model.measures
    feed_window = Window.partitionBy("feed_id")
    fecha = col("fecha")
    merged = (
        published.withColumn("is_published", lit(True))
        .alias("published")
        .join(daily_values(target, names).alias("loaded"), FEED_DATE_KEY, "full")
        .selectExpr(
            *FEED_DATE_KEY,
            "is_published IS NOT NULL AS is_published",
            *[
                f"coalesce(published.`{name}`, loaded.`{name}`) AS `{name}`"
                for name in names
            ],
        )
    )
    last_published = F.max(when(col("is_published"), fecha)).over(feed_window)
    last_complete = F.max(when(all_measures_non_null(names), fecha)).over(feed_window)
    history = (
        merged.withColumn("newest", last_published)
        .where(fecha <= col("newest"))
        .withColumn("days_open", coalesce(datediff(fecha, last_complete), lit(1)))
        .selectExpr(*FEED_DATE_KEY, "is_published AND days_open > 0 AS is_open", *names)
    )
    impute = partial(
        _impute_feed,
        names=names,
        drift=np.array(model.drift),
        covariance=np.array(model.covariance),
    )
    schema = f"{panel_schema(names)}, n_estimated int, estimated_series string"
    return history.groupBy("feed_id").applyInArrow(lambda rows: impute(rows), schema)


def _impute_feed(
    rows: pa.Table, names: list[str], drift: np.ndarray, covariance: np.ndarray
) -> pa.Table:
    rows = rows.sort_by("fecha")
    values = np.column_stack([rows[name].to_numpy() for name in names])
    offsets = np.array([_OFFSETS.get(name, 0.0) for name in names])
    log_levels = np.log(np.where(values + offsets > 0, values + offsets, np.nan))
    dates = rows["fecha"].to_numpy()
    elapsed_weekdays = np.maximum(
        np.busday_count(np.append(dates[:1], dates[:-1]), dates), 1
    )
    estimates = (
        np.exp(_kalman_filter_levels(log_levels, elapsed_weekdays, drift, covariance))
        - offsets
    )

    is_imputed = np.isnan(values) & ~np.isnan(estimates)
    filled = np.where(is_imputed, estimates, values)
    columns = {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(names, filled.T)
    }
    columns["n_estimated"] = pa.array(is_imputed.sum(axis=1), pa.int32())
    columns["estimated_series"] = pa.array(
        [",".join(np.compress(row, names)) for row in is_imputed]
    )
    keys = {key: rows[key] for key in FEED_DATE_KEY}
    return pa.table(keys | columns).filter(rows["is_open"])


def _kalman_filter_levels(
    log_levels: np.ndarray,
    elapsed_weekdays: np.ndarray,
    drift: np.ndarray,
    covariance: np.ndarray,
) -> np.ndarray:
    """Return the filtered log levels for each date, or NaN for a series with no observations."""
    # Initialise with the median of each series' first three levels, which is robust to one outlier.
    initial_levels = [np.sort(column[~np.isnan(column)][:3]) for column in log_levels.T]
    state = np.array(
        [
            sample[len(sample) // 2] if len(sample) else np.nan
            for sample in initial_levels
        ]
    )
    state_cov = np.eye(len(state)) * _MAX_INNOVATION**2
    filtered = np.empty_like(log_levels)
    pending_outliers = np.full(len(state), np.nan)
    for t, level in enumerate(log_levels):
        state = state + elapsed_weekdays[t] * drift
        state_cov = state_cov + elapsed_weekdays[t] * covariance
        is_outlier = np.abs(level - state) > _MAX_INNOVATION
        # A confirmed level shift resets that series' state without affecting the other series.
        is_shift = is_outlier & (np.abs(level - pending_outliers) <= _MAX_INNOVATION)
        state = np.where(is_shift, level, state)
        state_cov = state_cov * np.outer(~is_shift, ~is_shift) + np.diag(
            is_shift * _MAX_INNOVATION**2
        )
        pending_outliers = np.where(
            np.isnan(level), pending_outliers, np.where(is_outlier, level, np.nan)
        )
        is_inlier = np.abs(level - state) <= _MAX_INNOVATION
        innovation_cov = state_cov[is_inlier][
            :, is_inlier
        ] + _ROUNDING_NOISE**2 * np.eye(is_inlier.sum())
        gain = np.linalg.solve(innovation_cov, state_cov[is_inlier]).T
        state = state + gain @ (level - state)[is_inlier]
        state_cov = state_cov - gain @ state_cov[is_inlier]
        filtered[t] = state
    return filtered
