"""The load split into four separately schedulable tasks that exchange data through staged CSV.

Each task reads the previous task's output under ``home`` and is idempotent: reruns do not duplicate
rows, log entries or reports. Running all four is equivalent to the daily load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pleamar.catalog import Catalog
from pleamar.execution import cached, run_concurrently
from pleamar.folders import Folder
from pleamar.functions import messages
from pleamar.functions.messages import STANDARD_WORDING, Wording
from pleamar.operators.alignment import build_complete_panel
from pleamar.operators.incremental import high_water_marks, select_incremental_rows
from pleamar.operators.ordering import range_partition_and_sort
from pleamar.operators.payloads import validate_runs, decode_runs, run_observations
from pleamar.operators.reporting import (
    address_reports,
    log_entries,
    log_paragraphs,
    report_bodies,
)
from pleamar.plans.daily import ReportSources
from pleamar.plans.handover import StagingAreas
from pleamar.plans.records import LOG_KEY, LoadRecords, new_batch_name
from pleamar.schemas import FEED_DATE_KEY, RUN_KEY, RUN_DATE_KEY
from pleamar.sources.targets import Target


def extract_task(
    payloads: DataFrame,
    catalog: Catalog,
    home: Folder,
    wording: Wording = STANDARD_WORDING,
) -> DataFrame:
    """Stage each run's distinct complete rows as CSV in date order, and return the staged rows.

    Runs missing a valid response for any series are recorded as failed; the others log step 1.
    """
    records = LoadRecords(home)
    batch = new_batch_name()
    staging_area = StagingAreas(home, catalog.names).extracted
    with cached(decode_runs(payloads, catalog)) as responses:
        runs = validate_runs(responses, catalog)
        # A run has one response per series, so it can be grouped by date within one partition.
        panel = build_complete_panel(
            run_observations(responses.repartition(*RUN_KEY)), catalog
        )
        staged = staging_area.csv.overwrite(
            range_partition_and_sort(panel, *RUN_DATE_KEY), batch
        )
        valid_runs = runs.filter("NOT failed")
        records.failed_runs.remove(valid_runs.select(*RUN_KEY))
        run_log = log_entries(
            valid_runs, {messages.EXTRACT_STEP: lit(wording.extracted)}
        )
        run_concurrently(
            home.spark,
            partial(records.failed_runs.append_missing, runs.filter("failed"), RUN_KEY),
            partial(records.run_log.append_missing, run_log, LOG_KEY),
        )
        staging_area.runs.overwrite(valid_runs, batch)
    return staged.rows


def select_task(
    measures: Sequence[str],
    target: Target,
    home: Folder,
    wording: Wording = STANDARD_WORDING,
) -> DataFrame:
    """Stage extracted rows after the high-water mark, log step 2, and return all selected rows.

    Runs are processed in order. Rows selected but not yet loaded also advance the high-water mark.
    """
    target.create_if_missing()
    records = LoadRecords(home)
    staging_areas = StagingAreas(home, measures)
    selected = staging_areas.selected
    for extract_batch in staging_areas.extracted.runs.batches()[-1:]:
        if selected.runs.read_batch(extract_batch) is None:
            runs, rows = staging_areas.extracted.read_batch(extract_batch)
            dates = target.marks().select("feed_id", col("hwm").alias("fecha"))
            for pending_batch in _pending_batches(
                selected.runs.batches(), messages.APPEND_STEP, records
            ):
                dates = dates.union(
                    selected.csv.read_batch(pending_batch).select(*FEED_DATE_KEY)
                )
            new_runs = runs.join(selected.runs.read(), RUN_KEY, "left_anti")
            outcomes, new_rows = select_incremental_rows(
                new_runs, rows, high_water_marks(dates)
            )
            selected.csv.append(new_rows, extract_batch)
            selected.runs.append(outcomes, extract_batch)
    for batch in _pending_batches(
        selected.runs.batches(), messages.SELECT_STEP, records
    ):
        _log_step(
            selected.runs.read_batch(batch),
            batch,
            messages.SELECT_STEP,
            records,
            wording,
        )
    return staging_areas.selected_rows()


def load_task(
    measures: Sequence[str],
    target: Target,
    home: Folder,
    wording: Wording = STANDARD_WORDING,
) -> DataFrame:
    """Append the selected rows that are not loaded yet, log step 3, and return all outcomes."""
    target.create_if_missing()
    records = LoadRecords(home)
    selected = StagingAreas(home, measures).selected
    for batch in _pending_batches(
        selected.runs.batches(), messages.APPEND_STEP, records
    ):
        outcomes, rows = selected.read_batch(batch)
        target.append(rows, batch)
        records.outcomes.append(
            outcomes.join(records.outcomes.read(), RUN_KEY, "left_anti"), batch
        )
        _log_step(outcomes, batch, messages.APPEND_STEP, records, wording)
    return records.outcomes.read()


def report_task(
    sources: ReportSources, home: Folder, wording: Wording = STANDARD_WORDING
) -> DataFrame:
    """Create a report for each unreported run logged under ``home``, and return the outbox."""
    records = LoadRecords(home)
    records.outbox.append_missing(
        sources.reports(records.run_log.read(), wording), ["run_id"]
    )
    return records.outbox.read()


def report_listed_runs(
    run_log: DataFrame,
    sources: ReportSources,
    home: Folder,
    wording: Wording = STANDARD_WORDING,
) -> DataFrame:
    """Create reports from an external run log and return the outbox.

    The log has no feed IDs, so only runs listed in ``sources.load_runs`` are reported.
    """
    outbox = LoadRecords(home).outbox
    bodies = report_bodies(run_log).join(sources.load_runs, "run_id")
    outbox.append_missing(address_reports(bodies, sources.feeds, wording), ["run_id"])
    return outbox.read()


def _pending_batches(
    batches: Sequence[str], step: int, records: LoadRecords
) -> list[str]:
    """Return batches that have not logged ``step``. The log is written last and marks completion."""
    logged = set(records.run_log.batches())
    return [batch for batch in batches if f"{batch}-{step}" not in logged]


def _log_step(
    runs: DataFrame, batch: str, step: int, records: LoadRecords, wording: Wording
) -> None:
    entries = log_paragraphs(runs, wording).filter(col("step") == step)
    new_entries = entries.join(records.run_log.read(), LOG_KEY, "left_anti")
    records.run_log.append(new_entries, f"{batch}-{step}")
