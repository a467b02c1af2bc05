"""Fetch full snapshots with retries, aborting each attempt at its first invalid response."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import date
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pleamar.catalog import Catalog
from pleamar.execution import register_module_by_value
from pleamar.functions.dates import DATE_PATTERN
from pleamar.functions.values import DECIMAL_PATTERN
from pleamar.schemas import LANDED_RESPONSES
from pleamar.sources.api import (
    RESPONSES_PER_BATCH,
    ApiSettings,
    repartition_feeds,
    with_recorded_responses,
)

register_module_by_value(__name__)


def attempt_runs(runs: DataFrame, catalog: Catalog, settings: ApiSettings) -> DataFrame:
    """Return the responses to all requests the runs can send before a retry delay is required.

    ``runs`` holds each run's ``base_url``, ``run_date``, ``n_attempts`` so far and ``spent``, the
    quota its feed has used on that date. Runs for the same feed and date execute sequentially.
    Every action on the result resends the requests, so materialize it once before use.
    """
    send, codes = settings.sender(), catalog.codes
    max_attempts = settings.attempts
    quota = settings.allowance
    has_retry_delay = settings.retry_seconds > 0
    schema = StructType.fromDDL(LANDED_RESPONSES)
    arrow_schema = to_arrow_schema(schema)

    def fetch_daily_runs(daily_runs: Iterator[dict]) -> Iterator[dict]:
        n_sent = 0
        for run in daily_runs:
            for attempt in range(run["n_attempts"] + 1, max_attempts + 1):
                for code in codes:
                    if run["spent"] + n_sent >= quota:
                        return
                    url = f"{run['base_url'].rstrip('/')}/{code}"
                    request = run | {"attempt": attempt, "code": code, "url": url}
                    response = dict(
                        zip(("http_status", "body", "fetched_at"), send(request))
                    )
                    n_sent = n_sent + 1
                    accepted = is_good_body(response["body"])
                    yield request | response | {"accepted": accepted}
                    if not accepted:
                        break
                if accepted:
                    break
                if has_retry_delay and attempt < max_attempts:
                    return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        run_groups = groupby(rows, itemgetter("feed_id", "run_date"))
        responses = (
            response for _, group in run_groups for response in fetch_daily_runs(group)
        )
        while chunk := list(islice(responses, RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned_runs = repartition_feeds(
        with_recorded_responses(runs, settings), "run_date"
    )
    return partitioned_runs.sortWithinPartitions(
        "feed_id", "run_date", "run_id"
    ).mapInArrow(fetch_partition, schema)


def is_good_body(body: str | None) -> bool:
    """Return whether a response body is valid under the same rules as ``decode_body``.

    This runs in Python because the task needs the result before sending its next request.
    """
    try:
        records = json.loads(
            body or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
        if not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        ):
            return False
        date_field, value_field = dict.fromkeys(
            name for record in records for name in record
        )
        for record in records:
            raw_date, raw_value = record.get(date_field), record.get(value_field)
            if raw_date is not None:
                date(*map(int, re.fullmatch(DATE_PATTERN, raw_date)[0].split("-")))
            if raw_value is not None and not re.fullmatch(DECIMAL_PATTERN, raw_value):
                return False
    except (ValueError, TypeError, RecursionError):
        return False
    return True


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
