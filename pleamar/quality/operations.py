"""Operational checks for API requests, schedule coverage and unfinished runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from pleamar.functions.messages import APPEND_STEP, SELECT_STEP

# Captures a log message's second number (the first is the step). At most 18 digits, to fit a bigint.
_LOGGED_COUNT_PATTERN = r"\A[^0-9]*+[0-9]++[^0-9]++([0-9]{1,18})(?![0-9])"


def distinct_requests(payloads: DataFrame) -> DataFrame:
    """Deduplicate requests, adding ``fetch_date`` and replacing the body with ``body_bytes``."""
    return payloads.select(
        "payload_id",
        "feed_id",
        "code",
        "attempt",
        "http_status",
        to_date("fetched_at").alias("fetch_date"),
        coalesce(octet_length("body"), lit(0)).alias("body_bytes"),
    ).distinct()


def endpoint_reliability(payloads: DataFrame) -> DataFrame:
    """Count requests, retries, errors, feeds and response bytes per endpoint and day."""
    return (
        distinct_requests(payloads)
        .groupBy("code", "fetch_date")
        .agg(
            count("*").alias("n_requests"),
            count_if(col("attempt") > 1).alias("n_retries"),
            count_if(~col("http_status").eqNullSafe(200)).alias("n_errors"),
            count_distinct("feed_id").alias("n_feeds"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        .withColumn("error_share", col("n_errors") / col("n_requests"))
    )


def silent_failures(run_log: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Return runs whose latest select message has a row count but that never logged an append."""
    step = col("step")
    select_entry = when(
        (step == SELECT_STEP) & isnotnull("message"), struct("logged_at", "message")
    )
    logged_count = regexp_extract(
        F.max(select_entry).message, _LOGGED_COUNT_PATTERN, 1
    ).try_cast("bigint")
    return (
        run_log.filter(step.isin(SELECT_STEP, APPEND_STEP))
        .groupBy("run_id")
        .agg(
            logged_count.alias("n_announced"),
            bool_or(step == APPEND_STEP).alias("appended"),
        )
        .filter("n_announced IS NOT NULL AND NOT appended")
        .join(load_runs, "run_id", "left")
        .select("run_id", "feed_id", "run_date", "n_announced")
    )


def schedule_coverage(load_runs: DataFrame) -> DataFrame:
    """Count expected run days, missed days and days with multiple runs per feed and month.

    A feed is expected to run every day from its first run to its last.
    """
    daily_counts = load_runs.groupBy("feed_id", "run_date").agg(
        count("*").alias("n_runs"),
        count_if(col("run_kind") == "manual").alias("n_manual"),
    )
    monthly_counts = daily_counts.groupBy(
        "feed_id", trunc("run_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_days"),
        count_if(col("n_runs") > 1).alias("n_repeated"),
        F.sum("n_runs").alias("n_runs"),
        F.sum("n_manual").alias("n_manual"),
    )
    months = sequence(trunc("first_day", "month"), "last_day", expr("INTERVAL 1 MONTH"))
    period_start = greatest("month_start", "first_day")
    period_end = least(last_day("month_start"), "last_day")
    expected_counts = (
        load_runs.groupBy("feed_id")
        .agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"))
        .withColumn("month_start", explode(months))
        .select(
            "feed_id",
            "month_start",
            (datediff(period_end, period_start) + 1).alias("n_due"),
        )
    )
    return (
        expected_counts.join(monthly_counts, ["feed_id", "month_start"], "left")
        .fillna(0)
        .select(
            *expected_counts.columns,
            (col("n_due") - col("n_days")).cast("int").alias("n_missed"),
            col("n_repeated").cast("int"),
            "n_runs",
            "n_manual",
        )
    )
