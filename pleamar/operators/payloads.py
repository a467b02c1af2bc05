"""Parse raw JSON responses into typed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.json_body import decode_body
from pleamar.operators.reshape import with_column_evaluated_once
from pleamar.operators.skew import deduplicate_within_batches
from pleamar.schemas import RUN_KEY

RUN_RESPONSES = (
    "feed_id bigint, run_id bigint, serie string, reason string, "
    "records array<struct<fecha: date, valor: double>>"
)


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Drop redelivered payloads by deduplicating on ``payload_id``."""
    key = ["payload_id"]
    return (
        deduplicate_within_batches(payloads, key) if payloads.isStreaming else payloads
    ).dropDuplicates(key)


def filter_catalog_responses(payloads: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep the responses from catalog endpoints and add their series name as ``serie``."""
    catalog_payloads = payloads.filter(col("code").isin(*catalog.codes))
    return catalog_payloads.withColumn("serie", catalog.name_of("code"))


def decode_bodies(payloads: DataFrame) -> DataFrame:
    """Add each body's parsed ``records``, or the ``reason`` it is invalid, without a shuffle."""
    decoded = with_column_evaluated_once(payloads, "decoded", decode_body(col("body")))
    return decoded.select(*payloads.columns, "decoded.*")


def explode_records(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each valid body's records, with ``passthrough_cols`` and a 1-based ``record_no``."""
    exploded = decoded.select(
        *passthrough_cols, posexplode("records").alias("place", "record")
    )
    return exploded.select(
        *passthrough_cols, (col("place") + 1).alias("record_no"), "record.*"
    )


def decode_runs(payloads: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode the latest response for each run and series; earlier attempts are never parsed.

    Responses from non-catalog endpoints collapse to one row with a null ``serie`` and no records,
    so a run with only those responses still appears in the output.
    """
    recency_window = Window.partitionBy(*RUN_KEY, "serie").orderBy(desc("payload_id"))
    latest_responses = (
        payloads.withColumn("serie", catalog.name_of("code"))
        .withColumn("body", when(isnotnull("serie"), col("body")))
        .select(
            *RUN_KEY,
            "serie",
            "body",
            row_number().over(recency_window).alias("recency"),
        )
        .filter(col("recency") == 1)
    )
    return decode_bodies(latest_responses).select(
        *RUN_KEY, "serie", "reason", "records"
    )


def run_observations(responses: DataFrame) -> DataFrame:
    """Flatten the records from :func:`decode_runs` into observations.

    An invalid or missing response leaves its run without that series. Such a run has no complete
    date, so it loads nothing and needs no explicit filter.
    """
    return responses.select(*RUN_KEY, "serie", inline("records"))


def validate_runs(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per run with a ``failed`` flag and, on failure, the ``serie`` and ``reason``.

    The reported series is the first in catalog order without a valid body. Its ``reason`` comes
    from :func:`decode_bodies`, or is ``no_response``.
    """
    valid_series = when(isnull("reason"), col("serie"))
    error = when(isnotnull("reason") & isnotnull("serie"), struct("serie", "reason"))
    per_run = (
        responses.groupBy(*RUN_KEY)
        .agg(
            collect_list(valid_series).alias("good"),
            collect_list(error).alias("faults"),
        )
        .withColumn("serie", get(array_except(lit(list(catalog.names)), "good"), 0))
    )
    failed = isnotnull("serie")
    reason = coalesce(map_from_entries("faults")[col("serie")], lit("no_response"))
    return per_run.select(
        *RUN_KEY, failed.alias("failed"), "serie", when(failed, reason).alias("reason")
    )
