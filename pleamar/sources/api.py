"""Fetch series from the feed APIs, sending requests from the executors."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    row_number,
    rtrim,
    struct,
)
from pyspark.sql.types import StructType

from pleamar.catalog import Catalog
from pleamar.execution import register_module_by_value

register_module_by_value(__name__)

Request = Mapping[str, Any]

Response = tuple[int | None, str | None]
"""An HTTP status and a body; both are None if no response was received."""

Transport = Callable[[Request, Mapping[str, str], float], Response]
"""Sends one request, given its row, the headers and a timeout in seconds."""

RECORDED = "recorded"
_RESPONSE_COLUMNS = "http_status int, body string, fetched_at timestamp_ntz"

# A body can contain a series' full history, so limit how many are buffered in memory.
RESPONSES_PER_BATCH = 256


def http_get(request: Request, headers: Mapping[str, str], timeout: float) -> Response:
    """Send an HTTP GET to the request's ``url``. Headers are not forwarded on redirects."""
    if not request["url"].lower().startswith(("https://", "http://")):
        raise ValueError("only HTTP addresses are fetched")
    http_request = urllib.request.Request(request["url"])
    for name, value in headers.items():
        http_request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(http_request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def replay(request: Request, _headers: Mapping[str, str], _timeout: float) -> Response:
    """Return the latest recorded response for the request's code, as of its attempt (offline)."""
    code = request["code"]
    attempt = request.get("attempt", 1)
    matches = [
        r
        for r in request[RECORDED] or []
        if r["code"] == code and r["attempt"] <= attempt
    ]
    latest = max(matches, key=lambda response: response["payload_id"], default=None)
    return (latest["http_status"], latest["body"]) if latest else (None, None)


@dataclass(frozen=True)
class ApiSettings:
    """API client settings. ``allowance`` is the request quota per feed and run date.

    ``tokens`` maps each base URL, including its scheme, to an auth token. A token is sent only to
    URLs under its base URL and never appears in a query plan, a row or a message.
    """

    tokens: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_get
    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0
    attempts: int = 6
    retry_seconds: float = 60.0
    allowance: int = 100
    recordings: DataFrame | None = None

    @classmethod
    def replaying(cls, payloads: DataFrame) -> ApiSettings:
        """Create settings that replay the latest response per feed and code, without delays."""
        latest = _latest_payload_per_key(payloads, "feed_id", "code").drop("run_id")
        latest = latest.withColumn("attempt", lit(1))
        return cls(transport=replay, pause_seconds=0, attempts=1, recordings=latest)

    @classmethod
    def replaying_runs(cls, payloads: DataFrame) -> ApiSettings:
        """Create settings that replay each run's responses as of each attempt, without delays."""
        recordings = _latest_payload_per_key(
            payloads, "feed_id", "run_id", "code", "attempt"
        )
        return cls(
            transport=replay, pause_seconds=0, retry_seconds=0, recordings=recordings
        )

    def sender(self) -> Callable[[Request], tuple[int | None, str | None, datetime]]:
        """Build an executor-side request function that returns status, body and UTC fetch time."""
        transport = self.transport
        timeout = self.timeout_seconds
        pause = self.pause_seconds
        tokens = {
            f"{base_url.rstrip('/')}/": token for base_url, token in self.tokens.items()
        }

        def send(request: Request) -> tuple[int | None, str | None, datetime]:
            base_url = max(
                filter(request["url"].startswith, tokens), key=len, default=None
            )
            headers = {"Authorization": tokens[base_url]} if base_url else {}
            try:
                status, body = transport(request, headers, timeout)
            except (OSError, HTTPException, ValueError):
                status, body = None, None
            fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
            if pause:
                time.sleep(pause)
            return status, body, fetched_at

        return send


def fetch(
    feeds: DataFrame,
    catalog: Catalog,
    settings: ApiSettings,
    answered: DataFrame | None = None,
) -> DataFrame:
    """Fetch each feed's catalog series that are not in ``answered``, continuing past failures.

    Every action on the result resends the requests, so materialize it once before use.
    """
    requests = endpoint_requests(feeds, catalog)
    if answered is not None:
        requests = requests.join(answered, ["feed_id", "code"], "left_anti")
    request_columns = requests.columns
    send = settings.sender()

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, RESPONSES_PER_BATCH):
                chunk = batch.slice(start, RESPONSES_PER_BATCH)
                statuses, bodies, timestamps = zip(*map(send, chunk.to_pylist()))
                yield (
                    chunk.select(request_columns)
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                    .append_column(
                        "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                    )
                )

    sorted_requests = repartition_feeds(
        with_recorded_responses(requests, settings)
    ).sortWithinPartitions("feed_id", catalog.ordinal_of(catalog.name_of("code")))
    schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_COLUMNS)])
    return sorted_requests.mapInArrow(fetch_partition, schema)


def endpoint_requests(feeds: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace ``base_url`` with one ``code`` and ``url`` per catalog series, in catalog order."""
    base_url = rtrim("base_url", lit("/"))
    return (
        feeds.withColumn("code", explode(lit(list(catalog.codes))))
        .withColumn("url", concat(base_url, lit("/"), "code"))
        .drop("base_url")
    )


def repartition_feeds(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition by feed across all cores regardless of data size, as fetching is I/O-bound."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(max(n_partitions, n_cores), "feed_id", *extra_keys)


def with_recorded_responses(df: DataFrame, settings: ApiSettings) -> DataFrame:
    """Left join any recorded responses on the feed, run and code keys present on both sides."""
    if (recordings := settings.recordings) is None:
        return df
    join_keys = sorted(
        {"feed_id", "run_id", "code"} & {*df.columns} & {*recordings.columns}
    )
    response = struct("code", "attempt", "payload_id", "http_status", "body")
    responses_by_key = recordings.groupBy(join_keys).agg(
        collect_list(response).alias(RECORDED)
    )
    return df.join(responses_by_key.hint("merge"), join_keys, "left")


def _latest_payload_per_key(payloads: DataFrame, *key_columns: str) -> DataFrame:
    window = Window.partitionBy(*key_columns).orderBy(
        desc("run_id"), desc("payload_id")
    )
    ranked = payloads.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") == 1).drop("recency")
