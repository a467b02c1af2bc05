"""Approximate aggregations over all snapshots using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    trunc,
    xxhash64,
)

from pleamar.catalog import Catalog
from pleamar.operators.observations import finite_observations, non_null_observations
from pleamar.schemas import FEED_DATE_KEY

DAILY_SKETCHES = "serie string, fetch_date date, n_rows bigint, sketch binary"

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^13 registers give a distinct count with a standard error of about 1.2%.
SKETCH_REGISTER_BITS = 13


def monthly_quantiles(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per series and month across all feeds and runs."""
    estimates = percentile_approx("valor", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        finite_observations(observations, catalog)
        .groupBy("serie", trunc("fecha", "month").alias("month_start"))
        .agg(
            count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def daily_point_sketches(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the points per series and fetch date."""
    sketch = hll_sketch_agg(xxhash64(*FEED_DATE_KEY), SKETCH_REGISTER_BITS)
    return (
        non_null_observations(observations, catalog)
        .groupBy("serie", to_date("fetched_at").alias("fetch_date"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def distinct_points(sketches: DataFrame) -> DataFrame:
    """Estimate distinct points per series and day. A null ``fetch_date`` marks the series total."""
    return sketches.groupingSets(
        [["serie", "fetch_date"], ["serie"]], "serie", "fetch_date"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_points"),
    )
