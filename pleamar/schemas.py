"""Declared schemas and key columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

RUN_KEY = ["feed_id", "run_id"]
RUN_DATE_KEY = ["feed_id", "run_id", "fecha"]
FEED_DATE_KEY = ["feed_id", "fecha"]
SERIES_KEY = ["feed_id", "serie"]
POINT_KEY = ["feed_id", "serie", "fecha"]

SERIES_CATALOG = "code string, serie string, ordinal bigint"
FEEDS = (
    "feed_id bigint, feed_name string, base_url string, sender string, receiver string, "
    "subject_prefix string"
)
LOAD_RUNS = "run_id bigint, feed_id bigint, run_date date, started_at timestamp_ntz, run_kind string"
PAYLOADS = (
    "payload_id bigint, feed_id bigint, run_id bigint, code string, attempt int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
LANDED_RESPONSES = f"{PAYLOADS}, run_date date, accepted boolean"
QUARANTINED_PAYLOADS = f"{PAYLOADS}, reason string"
OBSERVATIONS = (
    "feed_id bigint, run_id bigint, serie string, fecha date, valor double, "
    "fetched_at timestamp_ntz"
)
STAGED_FILES = "run_id bigint, feed_id bigint, staged_at timestamp_ntz, csv_text string"
RUN_LOG = "run_id bigint, step int, message string, logged_at timestamp_ntz"
SNAPSHOT_SIZES = "feed_id bigint, run_id bigint, n_rows bigint"
HIGH_WATER_MARKS = "feed_id bigint, hwm date"
OUTCOMES = "feed_id bigint, run_id bigint, hwm date, n_rows bigint, outcome string"


def panel_schema(measures: Iterable[str], keys: Iterable[str] = ("feed_id",)) -> str:
    """Build the DDL schema of a wide panel: key columns, the date and one double per measure."""
    fields = [f"{key} bigint" for key in keys] + ["fecha date"]
    return ", ".join(fields + [f"`{measure}` double" for measure in measures])


def measure_columns(panel: DataFrame) -> list[str]:
    """Return the measure column names of a wide panel, in schema order."""
    return [name for name, dtype in panel.dtypes if dtype == "double"]
