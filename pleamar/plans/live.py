"""The live daily pipeline, from the feed APIs to the target and the outbox."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pleamar.catalog import Catalog
from pleamar.folders import Folder
from pleamar.functions.dates import utc_now
from pleamar.operators.ordering import number_rows
from pleamar.plans.daily import ReportSources, run_daily_load
from pleamar.plans.download import download_runs
from pleamar.plans.records import LoadRecords
from pleamar.schemas import LANDED_RESPONSES, LOAD_RUNS, RUN_KEY
from pleamar.sources.api import ApiSettings
from pleamar.sources.tables import ParquetTable
from pleamar.sources.targets import Target


def load_day(
    run_date: date,
    feeds: DataFrame,
    catalog: Catalog,
    target: Target,
    home: Folder,
    settings: ApiSettings,
    last_run_id: int = 0,
) -> DataFrame:
    """Create, download and load a run per feed for ``run_date``, and return the outcomes.

    Rerunning the same date resumes unfinished work without repeating completed work. New run IDs
    are greater than all IDs under ``home`` and than ``last_run_id``, which accounts for runs stored
    elsewhere.
    """
    max_id = max(last_run_id, _max_run_id(LoadRecords(home).outcomes))
    runs = get_or_create_runs(
        run_date, feeds, ParquetTable(home / "load_runs", LOAD_RUNS), max_id
    )
    landing_table = ParquetTable(
        home / "payloads" / run_date.isoformat(), LANDED_RESPONSES
    )
    download_runs(runs.join(feeds, "feed_id"), catalog, landing_table, settings)
    records = run_daily_load(
        landing_table.read(), catalog, target, home, ReportSources(runs, feeds)
    )
    return records.outcomes.read().join(runs, RUN_KEY, "left_semi")


def get_or_create_runs(
    run_date: date, feeds: DataFrame, load_runs: ParquetTable, last_run_id: int = 0
) -> DataFrame:
    """Return the runs for a date, creating one with a new, higher ID for each feed that has none."""
    is_run_date = col("run_date") == run_date
    missing_feeds = feeds.select("feed_id").join(
        load_runs.read().filter(is_run_date), "feed_id", "left_anti"
    )
    max_id = max(last_run_id, _max_run_id(load_runs))
    new_runs = number_rows(missing_feeds, "feed_id").withColumns(
        {
            "run_id": max_id + col("row_no"),
            "run_date": lit(run_date),
            "started_at": utc_now(),
            "run_kind": lit("scheduled"),
        }
    )
    load_runs.append(new_runs)
    return load_runs.read().filter(is_run_date)


def _max_run_id(table: ParquetTable) -> int:
    return table.read().agg(F.max("run_id")).first()[0] or 0
