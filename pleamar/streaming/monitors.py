"""Stateful monitoring queries. Each returns the same result for streaming and batch input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    to_date,
)

from pleamar.catalog import Catalog
from pleamar.functions.values import is_finite, percent_change
from pleamar.functions.wide import all_measures_non_null, measure_array
from pleamar.operators.observations import non_null_observations
from pleamar.operators.payloads import deduplicate_payloads
from pleamar.operators.reshape import to_wide
from pleamar.operators.skew import deduplicate_within_batches
from pleamar.schemas import FEED_DATE_KEY, RUN_DATE_KEY

COMPLETED_DATES = (
    "feed_id bigint, fecha date, first_seen_at timestamp_ntz, completed_at timestamp_ntz, "
    "last_serie string"
)
DAILY_USAGE = (
    "feed_id bigint, fetch_date date, n_requests bigint, n_retries bigint, remaining bigint, "
    "over_quota boolean"
)
DOLLAR_GAPS = (
    "feed_id bigint, run_id bigint, fecha date, dolar_oficial double, dolar_paralelo double, "
    "gap_pct double"
)


def completed_dates(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return dates that have every series, with the completion time and last series to arrive.

    Ties for the last arrival go to the series that comes latest in the catalog.
    """
    non_null = non_null_observations(observations, catalog)
    arrivals = to_wide(
        non_null, catalog, FEED_DATE_KEY, value="fetched_at", aggregate="min({0})"
    )
    times = measure_array(reversed(catalog.names))
    last_ordinal = (
        len(catalog) + 1 - array_position(times, array_max(times)).cast("int")
    )
    return arrivals.filter(all_measures_non_null(catalog.names)).select(
        *FEED_DATE_KEY,
        array_min(times).alias("first_seen_at"),
        array_max(times).alias("completed_at"),
        catalog.name_at(last_ordinal).alias("last_serie"),
    )


def daily_usage(payloads: DataFrame, quota: int) -> DataFrame:
    """Count requests per feed and day, and compare them with the daily ``quota``."""
    requests = payloads.select(
        "payload_id", "feed_id", "attempt", to_date("fetched_at").alias("fetch_date")
    )
    n_requests = count("*")
    return (
        deduplicate_payloads(requests)
        .groupBy("feed_id", "fetch_date")
        .agg(
            n_requests.alias("n_requests"),
            count_if(col("attempt") > 1).alias("n_retries"),
            greatest(quota - n_requests, lit(0)).alias("remaining"),
            (n_requests > quota).alias("over_quota"),
        )
    )


def dollar_gaps(observations: DataFrame) -> DataFrame:
    """Compute the exchange rate gap for each run and date that has both dollar rates."""
    valid = observations.filter(
        isnotnull("fecha") & is_finite("valor") & (col("valor") > 0)
    )

    def select_rates(name: str) -> DataFrame:
        rates = valid.filter(col("serie") == name)
        return deduplicate_within_batches(
            rates.select(*RUN_DATE_KEY, col("valor").alias(name))
        ).distinct()

    rate_pairs = select_rates("dolar_oficial").join(
        select_rates("dolar_paralelo"), RUN_DATE_KEY
    )
    gap = percent_change(col("dolar_paralelo"), col("dolar_oficial"))
    return rate_pairs.withColumn("gap_pct", gap)
