"""Data quality checks for the target table, which enforces no keys or constraints."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lead,
    try_divide,
    when,
)

from pleamar.functions.dates import weekdays_between
from pleamar.functions.values import finite_or_null
from pleamar.functions.wide import NAN_TO_NULL_SQL, transform_measures
from pleamar.operators.alignment import is_complete
from pleamar.operators.reshape import to_long
from pleamar.schemas import FEED_DATE_KEY, measure_columns

# Published ratios are rounded, so allow an error up to the absolute plus the relative tolerance.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 0.001


class Ratio(NamedTuple):
    """A downloaded series that can be derived from two other series."""

    name: str
    dividend: str
    divisor: str
    formula: Callable[[Column, Column], Column]


RATIOS = (
    Ratio(
        "brecha_dolar_oficial_paralelo",
        "dolar_paralelo",
        "dolar_oficial",
        lambda parallel, official: 100 * (try_divide(parallel, official) - 1),
    ),
    Ratio(
        "base_monetaria_dividida_reservas",
        "base_monetaria",
        "reservas_internacionales",
        try_divide,
    ),
    Ratio(
        "porc_prestamos_vs_depositos",
        "prestamos",
        "depositos",
        lambda loans, deposits: try_divide(100 * loans, deposits),
    ),
    Ratio("merval_usd", "merval", "dolar_paralelo", try_divide),
)


def audit_target(target: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Report duplicates, dates with conflicts, incomplete rows and high-water mark age per feed.

    A negative ``days_stale`` means that an erroneous future date is blocking the feed's loads.
    """
    rows = target.select(
        *FEED_DATE_KEY, *transform_measures(NAN_TO_NULL_SQL, measure_columns(target))
    )
    row_counts = rows.groupBy(*rows.columns).count()
    date_stats = row_counts.groupBy(*FEED_DATE_KEY).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_distinct"),
        F.sum(when(is_complete(rows), 0).otherwise(col("count"))).alias("n_incomplete"),
    )
    feed_stats = date_stats.groupBy("feed_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("n_distinct")).alias("n_repeats"),
        count_if(isnotnull("fecha") & (col("n_distinct") > 1)).alias(
            "n_conflict_dates"
        ),
        F.sum("n_incomplete").alias("n_incomplete"),
        F.max("fecha").alias("hwm"),
    )
    last_runs = load_runs.groupBy("feed_id").agg(F.max("run_date").alias("last_run"))
    days_stale = datediff("last_run", "hwm").alias("days_stale")
    return feed_stats.join(last_runs, "feed_id", "left").select(
        *feed_stats.columns, days_stale
    )


def date_gaps(target: DataFrame) -> DataFrame:
    """Return each feed's pairs of consecutive loaded dates with missing weekdays between them."""
    next_date = lead("fecha").over(Window.partitionBy("feed_id").orderBy("fecha"))
    return (
        target.select(*FEED_DATE_KEY)
        .filter(isnotnull("fecha"))
        .distinct()
        .select(
            "feed_id",
            col("fecha").alias("after_fecha"),
            next_date.alias("before_fecha"),
        )
        .withColumn(
            "n_weekdays", weekdays_between(col("after_fecha"), col("before_fecha"))
        )
        .filter(col("n_weekdays") > 0)
    )


def ratio_mismatches(target: DataFrame) -> DataFrame:
    """Return dates where a downloaded ratio differs from the value recomputed from the same row."""

    def error_if_out_of_tolerance(ratio: Ratio) -> Column:
        actual, dividend, divisor = (finite_or_null(col(name)) for name in ratio[:3])
        expected = ratio.formula(dividend, divisor)
        error = F.abs(actual - expected)
        tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
        return when(error > tolerance, error).alias(ratio.name)

    errors = target.filter(isnotnull("fecha")).select(
        *FEED_DATE_KEY, *map(error_if_out_of_tolerance, RATIOS)
    )
    return (
        to_long(errors, FEED_DATE_KEY, [ratio.name for ratio in RATIOS], value="error")
        .filter(isnotnull("error"))
        .groupBy(*FEED_DATE_KEY, "serie")
        .agg(count("*").alias("n_rows"), F.max("error").alias("max_error"))
    )
