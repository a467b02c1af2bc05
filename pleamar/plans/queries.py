"""Entry points for running the load and its individual steps on a data directory.

Jobs write their tables under ``home``, which defaults to a new scratch directory. Reusing a
``home`` resumes from its existing state. The target is also stored there unless a ``warehouse`` is
given. Once ``extract_panel`` has run in a ``home``, the select, load and report jobs read its
output. Otherwise they read the staged files and log in the data directory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    to_date,
)

from pleamar.catalog import STANDARD_MEASURES
from pleamar.execution import cached
from pleamar.functions.dates import format_date
from pleamar.functions.wide import NAN_TO_NULL_SQL, count_non_null_measures
from pleamar.operators import alignment, incremental, ordering, payloads
from pleamar.operators.observations import newest_runs
from pleamar.operators.skew import salted_left_join
from pleamar.plans import tasks
from pleamar.plans.daily import ReportSources, run_daily_load
from pleamar.plans.download import download_runs
from pleamar.plans.handover import StagingAreas
from pleamar.plans.layout import require_date_order
from pleamar.plans.live import load_day
from pleamar.schemas import (
    FEED_DATE_KEY,
    LANDED_RESPONSES,
    PAYLOADS,
    QUARANTINED_PAYLOADS,
    RUN_KEY,
    measure_columns,
    panel_schema,
)
from pleamar.scratch import materialize
from pleamar.sources.api import ApiSettings, fetch
from pleamar.sources.tables import CsvTable, ParquetTable
from pleamar.sources.targets import PanelTable
from pleamar.workspace import Workspace


def daily_load_outcomes(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Load all landed runs and return each run's starting high-water mark, row count and outcome."""
    workspace = Workspace(spark, data_dir, home)
    target = workspace.open_target(workspace.catalog.names)
    return run_daily_load(
        workspace.payloads(), workspace.catalog, target, workspace.home
    ).outcomes.read()


def fetch_and_load(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    run_date: date = date(2024, 4, 30),
) -> DataFrame:
    """Simulate a live daily load end to end and return each feed's outcome.

    Makes no external calls: each request replays the latest recorded response.
    """
    workspace = Workspace(spark, data_dir, home)
    target = workspace.open_target(workspace.catalog.names)
    settings = ApiSettings.replaying(workspace.payloads())
    return load_day(
        run_date,
        workspace.feeds(),
        workspace.catalog,
        target,
        workspace.home,
        settings,
        workspace.last_run_id(),
    )


def fetch_series(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    settings: ApiSettings | None = None,
) -> DataFrame:
    """Fetch each catalog series once per feed and return the landed responses.

    By default, makes no external calls: each request replays the latest recorded response.
    """
    workspace = Workspace(spark, data_dir, home)
    landing_table = ParquetTable(
        workspace.home / "responses",
        "feed_id bigint, code string, url string, http_status int, body string, ok boolean",
    )
    feeds = workspace.feeds().select("feed_id", "base_url")
    settings = settings or ApiSettings.replaying(workspace.payloads())
    responses = fetch(feeds, workspace.catalog, settings, answered=landing_table.read())
    is_ok = col("http_status").eqNullSafe(200) & isnotnull("body")
    landing_table.append(responses.withColumn("ok", is_ok))
    return landing_table.read()


def download_with_retries(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    settings: ApiSettings | None = None,
) -> DataFrame:
    """Download each landed run again, retrying within the daily quota, and count its requests.

    By default, makes no external calls: each run replays its own recorded responses.
    """
    workspace = Workspace(spark, data_dir, home)
    recorded = workspace.payloads()
    runs = recorded.groupBy(*RUN_KEY).agg(
        to_date(F.min("fetched_at")).alias("run_date")
    )
    responses = payloads.filter_catalog_responses(recorded, workspace.catalog)
    settings = settings or ApiSettings.replaying_runs(responses)
    if settings.recordings is None:
        runs = runs.join(workspace.feeds(), "feed_id")
    else:
        runs = runs.withColumn("base_url", lit(""))
    landing_table = ParquetTable(workspace.home / "downloads", LANDED_RESPONSES)
    return download_runs(runs, workspace.catalog, landing_table, settings)


def extract_panel(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Decode and align each landed run, stage its complete rows as CSV, and return them."""
    workspace = Workspace(spark, data_dir, home)
    return tasks.extract_task(workspace.payloads(), workspace.catalog, workspace.home)


def run_report(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write one addressed, dated message per logged run to the outbox. No email is sent."""
    workspace = Workspace(spark, data_dir, home)
    if StagingAreas(workspace.home, measures=[]).in_use:
        return tasks.report_task(_report_sources(workspace), workspace.home)
    return tasks.report_listed_runs(
        workspace.run_log(), _report_sources(workspace), workspace.home
    )


def decode_payloads(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Parse the valid responses for catalog series into one typed row per record."""
    workspace = Workspace(spark, data_dir, home)
    responses = payloads.filter_catalog_responses(
        workspace.payloads(), workspace.catalog
    )
    decoded = payloads.decode_bodies(payloads.deduplicate_payloads(responses))
    records = payloads.explode_records(decoded, "payload_id", *RUN_KEY, "serie")
    return records.select(
        "payload_id", "record_no", *RUN_KEY, "serie", "fecha", "valor"
    )


def quarantine_payloads(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Split responses into accepted and quarantine tables, and return the quarantined rows."""
    workspace = Workspace(spark, data_dir, home)
    accepted = ParquetTable(workspace.home / "accepted", PAYLOADS)
    quarantine = ParquetTable(workspace.home / "quarantine", QUARANTINED_PAYLOADS)
    decoded = payloads.decode_bodies(
        payloads.deduplicate_payloads(workspace.payloads())
    )
    with cached(decoded.drop("records")) as responses:
        quarantine.append_missing(responses.filter(isnotnull("reason")), ["payload_id"])
        accepted.append_missing(responses.filter(isnull("reason")), ["payload_id"])
    return quarantine.read().select(
        "payload_id", *RUN_KEY, "code", "http_status", "reason"
    )


def outer_join_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join each snapshot's official and parallel dollar rates on date."""
    observations = Workspace(spark, data_dir).observations()
    return alignment.join_series_pair(observations, "dolar_oficial", "dolar_paralelo")


def align_series(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Pivot each snapshot to wide format, with a row for every date present in any series."""
    workspace = Workspace(spark, data_dir, home)
    return alignment.align_series(workspace.observations(), workspace.catalog)


def export_panel_csv(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Export the panel to CSV and read it back, adding a formatted date column."""
    workspace = Workspace(spark, data_dir, home)
    panel = workspace.panel()
    measures = measure_columns(panel)
    exported = CsvTable(workspace.home / "panel_csv", panel_schema(measures)).overwrite(
        panel
    )
    return exported.rows.select(
        *FEED_DATE_KEY, format_date("fecha").alias("fecha_text"), *measures
    )


def sort_by_date(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Assign global 1-based row numbers to the panel in date order, with null dates last."""
    return ordering.number_rows(
        Workspace(spark, data_dir, home).panel(), *ordering.date_order()
    )


def date_clustered_write(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the panel clustered by date, validate the file layout, and return counts per date."""
    workspace = Workspace(spark, data_dir, home)
    panel = workspace.panel()
    table = PanelTable(workspace.home / "clustered", measure_columns(panel))
    table.create_if_missing()
    stored = table.overwrite(panel).rows
    require_date_order(stored)
    return stored.groupBy("fecha").agg(
        count("*").alias("n_rows"),
        count_distinct("feed_id").alias("n_feeds"),
        F.sum(count_non_null_measures(table.measures, NAN_TO_NULL_SQL)).alias(
            "n_values"
        ),
    )


def _report_sources(workspace: Workspace) -> ReportSources:
    return ReportSources(workspace.load_runs(), workspace.feeds())
