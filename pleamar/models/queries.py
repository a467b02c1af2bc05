"""Queries that fit models on a data folder. Pooled models are saved under ``home`` for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pleamar.catalog import STANDARD_MEASURES
from pleamar.models import nowcast, regimes, smoothing, volatility
from pleamar.models.autoregression import backtest, forecast_next
from pleamar.models.factors import compute_principal_components
from pleamar.models.moments import MOVE_BOUND
from pleamar.models.parallel_rate import NextMoveModel, build_next_move_examples
from pleamar.models.revision_risk import RevisionRiskModel, build_revision_examples
from pleamar.models.segments import detect_level_segments
from pleamar.operators.observations import finite_observations, latest_panel
from pleamar.operators.points import (
    to_relative_changes,
    daily_values,
    series_arrays,
    series_points,
)
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY
from pleamar.scratch import materialize
from pleamar.workspace import Workspace

INTEREST_RATES = [name for name in STANDARD_MEASURES if name.startswith("tasa_")]


def exponential_smoothing(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    level_weight: float = 0.3,
    slope_weight: float = 0.1,
) -> DataFrame:
    """Estimate the level, slope and one-step forecasts of every series using Holt's method."""
    series = series_arrays(Workspace(spark, data_dir, home).panel())
    return smoothing.holt_smoothing(series, level_weight, slope_weight)


def trend_cycle_split(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    smoothness: float = 10_000.0,
) -> DataFrame:
    """Decompose every series into trend and cycle using the Hodrick-Prescott filter."""
    series = series_arrays(Workspace(spark, data_dir, home).panel())
    return smoothing.hodrick_prescott(series, smoothness)


def rate_level_shifts(
    spark: SparkSession, data_dir: str, home: str | None = None, min_points: int = 5
) -> DataFrame:
    """Split each interest rate into constant-mean segments whose boundaries mark level shifts."""
    rates = series_arrays(Workspace(spark, data_dir, home).panel(), INTEREST_RATES)
    return detect_level_segments(rates, min_points)


def series_forecast(
    spark: SparkSession, data_dir: str, home: str | None = None, min_points: int = 20
) -> DataFrame:
    """Forecast the next value of each series with enough history from its last difference."""
    return forecast_next(
        series_points(Workspace(spark, data_dir, home).panel()), min_points
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, home: str | None = None, min_points: int = 20
) -> DataFrame:
    """Backtest the autoregressive forecast against a naive no-change baseline."""
    return backtest(series_points(Workspace(spark, data_dir, home).panel()), min_points)


def volatility_model(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    confidence: float = 0.99,
) -> DataFrame:
    """Fit GARCH(1,1) to each feed's dollar rates and stock index, and forecast next-day risk."""
    points = series_points(
        Workspace(spark, data_dir, home).panel(), volatility.MARKET_MEASURES
    )
    return volatility.forecast_volatility(
        volatility.compute_log_returns(points), confidence
    )


def panel_factors(
    spark: SparkSession, data_dir: str, home: str | None = None, n_factors: int = 3
) -> DataFrame:
    """Return the loadings of the top principal components of the series' daily changes."""
    changes = to_relative_changes(
        daily_values(Workspace(spark, data_dir, home).panel()), MOVE_BOUND
    )
    return compute_principal_components(changes, n_factors)


def parallel_rate_model(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    cutoff: date = date(2024, 2, 1),
) -> DataFrame:
    """Train the parallel dollar rate model on changes before ``cutoff``, and predict the rest."""
    workspace = Workspace(spark, data_dir, home)
    examples = materialize(build_next_move_examples(workspace.panel()), "examples").rows
    is_training = col("next_fecha") < cutoff
    model = NextMoveModel.fit(examples.filter(is_training))
    model.save(workspace.home / "parallel_rate_model")
    predicted = model.predict().alias("predicted")
    return examples.filter(~is_training).select(*FEED_DATE_KEY, "actual", predicted)


def market_regimes(
    spark: SparkSession, data_dir: str, home: str | None = None, n_regimes: int = 3
) -> DataFrame:
    """Cluster the months of all feeds into regimes, numbered by increasing volatility."""
    workspace = Workspace(spark, data_dir, home)
    monthly_features = materialize(
        regimes.build_monthly_features(workspace.panel()), "months"
    ).rows
    model = regimes.RegimeModel.fit(monthly_features, n_regimes)
    model.save(workspace.home / "regime_model")
    return monthly_features.withColumn("regime", model.regime())


def revision_risk_model(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    cutoff: date = date(2024, 3, 20),
) -> DataFrame:
    """Train the revision risk model on dates before ``cutoff``, and score the rest."""
    workspace = Workspace(spark, data_dir, home)
    examples = materialize(
        build_revision_examples(workspace.observations(), workspace.catalog), "examples"
    )
    is_training = col("fecha") < cutoff
    model = RevisionRiskModel.fit(examples.rows.filter(is_training), workspace.catalog)
    model.save(workspace.home / "revision_risk_model")
    return examples.rows.filter(~is_training).select(
        *POINT_KEY, "revised", model.risk().alias("risk")
    )


def nowcast_missing_values(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Impute the series that are still unpublished on each feed's latest dates."""
    workspace = Workspace(spark, data_dir, home)
    catalog = workspace.catalog
    target = workspace.panel(workspace.catalog.names)
    model = nowcast.RandomWalk.fit(target)
    model.save(workspace.home / "nowcast_model")
    published = latest_panel(
        finite_observations(workspace.observations(), catalog), catalog
    )
    return nowcast.nowcast_incomplete_rows(published, target, model)
