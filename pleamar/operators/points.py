"""Convert the target, which has no unique key, into clean time series with one value per date.

Each feed is first reduced to one row per calendar day in a distributed aggregation. Downstream
windows and arrays are therefore bounded by the date range, regardless of the feed's row count: a
century is 36,525 entries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    sign,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zip_with,
)

from pleamar.functions.wide import FINITE_OR_NULL_SQL, measure_array, transform_measures
from pleamar.operators.reshape import (
    partition_for_cells,
    to_long,
    array_to_columns,
    wide_rows_per_task,
)
from pleamar.schemas import FEED_DATE_KEY, POINT_KEY, SERIES_KEY, measure_columns

# This many cells of a wide row take no more memory than one long row.
WIDE_CELLS_PER_LONG_ROW = 4


def feed_date_window() -> WindowSpec:
    """Return a window partitioned by feed and ordered by date."""
    return Window.partitionBy("feed_id").orderBy("fecha")


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("fecha")


def daily_values(panel: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Return one wide row per feed and date with each measure's maximum finite value, or null."""
    max_exprs = _max_finite(measures or measure_columns(panel))
    return panel.filter(isnotnull("fecha")).groupBy(*FEED_DATE_KEY).agg(*max_exprs)


def to_relative_changes(daily_df: DataFrame, bound: float = math.inf) -> DataFrame:
    """Convert :func:`daily_values` to relative changes from the previous non-null value.

    Changes are clipped to +/- ``bound``, if given, to limit the impact of misplaced decimal points.
    """
    names = measure_columns(daily_df)
    previous_value_sql = (
        "last({0}, true) OVER (PARTITION BY feed_id ORDER BY fecha "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

    def compute_change(value: Column, previous: Column) -> Column:
        change = try_divide(value - previous, F.abs(previous))
        return when(F.abs(change) > bound, sign(change) * bound).otherwise(change)

    with_previous = daily_df.withColumn(
        "previous", measure_array(names, previous_value_sql)
    )
    passthrough_cols = [name for name in daily_df.columns if name not in names]
    return array_to_columns(
        with_previous,
        passthrough_cols,
        zip_with(measure_array(names), "previous", compute_change),
        names,
    )


def series_points(
    panel: DataFrame, measures: Sequence[str] | None = None, direct: bool = False
) -> DataFrame:
    """Return :func:`daily_values` in long format, partitioned so per-series steps need no shuffle.

    The panel is counted first, so the number of dates grouped and points sorted per task stays
    roughly constant regardless of panel size and the session's shuffle partition count.

    Feeds are pre-aggregated in one shuffle and repartitioned in a second. With ``direct``, only
    feeds too large for one task are pre-aggregated. This yields the same points in a different
    order, which affects the last digits of an unsorted floating-point sum.
    """
    names = measures or measure_columns(panel)
    if direct:
        n_rows, skewed_counts = _count_rows(panel, wide_rows_per_task(len(names)))
        preaggregated = _preaggregate_skewed_feeds(panel, names, skewed_counts)
    else:
        n_rows = panel.count()
        preaggregated = _daily_values_per_partition(panel, names, n_rows)
    wide_df = daily_values(
        partition_for_cells(preaggregated, ["feed_id"], n_rows * len(names)), names
    )
    points = to_long(wide_df, FEED_DATE_KEY, measure_columns(wide_df))
    return points.filter(isnotnull("valor")).select(*POINT_KEY, "valor")


def series_arrays(panel: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Return one row per non-empty series with date-ordered ``fechas`` and ``valores`` arrays."""
    wide_df = daily_values(panel, measures)
    names = measure_columns(wide_df)
    feed_arrays = (
        wide_df.groupBy("feed_id")
        .agg(sort_array(collect_list(struct("fecha", *names))).alias("days"))
        .select("feed_id", *[f"days.{name}" for name in ["fecha", *names]])
    )
    dates = F.filter("fecha", lambda _, index: get("cells", index).isNotNull())
    return (
        to_long(feed_arrays, FEED_DATE_KEY, names, value="cells")
        .filter(isnotnull(array_max("cells")))
        .select(
            *SERIES_KEY, dates.alias("fechas"), array_compact("cells").alias("valores")
        )
    )


def number_streaks(
    points: DataFrame, state: Column, with_lone_points: bool = True
) -> DataFrame:
    """Add ``stretch_no``, incremented when ``state`` changes, and ``is_last`` for the final point.

    If ``with_lone_points`` is false, single-point streaks are dropped before numbering.
    """
    date_window = series_date_window()
    flagged = points.withColumns(
        {
            "is_start": ~state.eqNullSafe(lag(state).over(date_window)),
            "next_state": lead(state).over(date_window),
        }
    )
    if not with_lone_points:
        flagged = flagged.filter(~col("is_start") | (state == col("next_state")))
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.select(
        *points.columns,
        count_if("is_start").over(cumulative_window).alias("stretch_no"),
        isnull("next_state").alias("is_last"),
    )


def _max_finite(names: Sequence[str]) -> list[Column]:
    return transform_measures(f"max({FINITE_OR_NULL_SQL})", names)


def _count_rows(
    panel: DataFrame, skew_threshold: int
) -> tuple[int, dict[int | None, int]]:
    """Return the total row count and the row count of each feed above ``skew_threshold``."""
    feed_counts = panel.groupBy("feed_id").count()
    skewed_feed = when(col("count") > skew_threshold, struct("feed_id", "count"))
    n_rows, skewed_counts = feed_counts.agg(
        F.sum("count"), collect_list(skewed_feed)
    ).first()
    return n_rows or 0, dict(skewed_counts)


def _preaggregate_skewed_feeds(
    panel: DataFrame, names: Sequence[str], skewed_counts: dict[int | None, int]
) -> DataFrame:
    """Apply :func:`_daily_values_per_partition` to the skewed feeds and pass the others through."""
    if not skewed_counts:
        return panel
    # ``isin`` cannot match null, so rows with a null feed_id are always treated as skewed.
    is_skewed = col("feed_id").isin(*(skewed_counts.keys() - {None})) | isnull(
        "feed_id"
    )
    preaggregated = _daily_values_per_partition(
        panel.filter(is_skewed), names, sum(skewed_counts.values())
    )
    non_skewed = panel.filter(~is_skewed).select(*FEED_DATE_KEY, *names)
    return non_skewed.union(preaggregated.select(*non_skewed.columns))


def _daily_values_per_partition(
    panel: DataFrame, names: Sequence[str], n_rows: int
) -> DataFrame:
    """Compute :func:`daily_values` for each input partition, in tasks of bounded size.

    Repartitioning before grouping skips map-side aggregation. The input partition ID is part of
    the key so that a hot date is still split across tasks.
    """
    keys = [*FEED_DATE_KEY, "input_partition"]
    dated = panel.filter(isnotnull("fecha")).select(
        *FEED_DATE_KEY, spark_partition_id().alias("input_partition"), *names
    )
    n_long_rows = n_rows * math.ceil(len(names) / WIDE_CELLS_PER_LONG_ROW)
    repartitioned = partition_for_cells(dated, keys, n_long_rows)
    return repartitioned.groupBy(*keys).agg(*_max_finite(names))
