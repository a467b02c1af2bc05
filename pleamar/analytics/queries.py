"""Time series analytics jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pleamar.analytics import filling, markets, movement, periods
from pleamar.operators.points import to_relative_changes, daily_values, series_points
from pleamar.workspace import Workspace


def forward_filled_panel(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build a panel without date gaps by forward-filling each series."""
    workspace = Workspace(spark, data_dir, home)
    return filling.forward_fill(workspace.observations(), workspace.catalog)


def aggregates_in_dollars(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Convert monetary amounts to USD at the official exchange rate as of each date."""
    workspace = Workspace(spark, data_dir, home)
    return filling.convert_amounts_to_usd(workspace.observations(), workspace.catalog)


def daily_changes(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Compute each loaded value's absolute and percent change from the previous value."""
    return movement.daily_changes(
        series_points(Workspace(spark, data_dir, home).panel())
    )


def rolling_statistics(
    spark: SparkSession, data_dir: str, home: str | None = None, days: int = 30
) -> DataFrame:
    """Compute the rolling mean, standard deviation, min and max of each series."""
    points = series_points(Workspace(spark, data_dir, home).panel(), direct=True)
    return movement.rolling_statistics(points, days)


def series_correlations(
    spark: SparkSession, data_dir: str, home: str | None = None, min_dates: int = 10
) -> DataFrame:
    """Compute pairwise correlations between the daily changes of each feed's series."""
    changes = to_relative_changes(
        daily_values(Workspace(spark, data_dir, home).panel())
    )
    return movement.compute_correlations(changes, min_dates)


def period_summary(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Summarize every series by month, quarter and year."""
    return periods.period_summary(
        series_points(Workspace(spark, data_dir, home).panel())
    )


def year_over_year(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """List every series' monthly closes with month-over-month and year-over-year growth."""
    return periods.compute_monthly_growth(
        series_points(Workspace(spark, data_dir, home).panel())
    )


def exchange_gap_episodes(
    spark: SparkSession, data_dir: str, home: str | None = None, threshold: float = 50.0
) -> DataFrame:
    """Find periods in which the parallel dollar premium exceeded ``threshold`` percent."""
    return markets.find_gap_episodes(
        Workspace(spark, data_dir, home).panel(), threshold
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Find the maximum drawdown and recovery date of each feed's reserves and stock index."""
    panel = Workspace(spark, data_dir, home).panel()
    return markets.max_drawdown(series_points(panel, markets.DRAWDOWN_MEASURES))


def deposit_versus_dollar(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Compare the cumulative return of a deposit with that of holding parallel dollars."""
    return markets.compare_deposit_to_dollar(Workspace(spark, data_dir, home).panel())
