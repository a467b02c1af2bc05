"""Daily load job: process landed responses into appended rows, a run log and reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_date

from pleamar.catalog import Catalog
from pleamar.execution import run_concurrently
from pleamar.folders import Folder
from pleamar.functions.messages import FAILED, STANDARD_WORDING, Wording
from pleamar.operators.incremental import (
    new_rows,
    compute_run_outcomes,
    drop_loaded_records,
)
from pleamar.operators.payloads import (
    RUN_RESPONSES,
    validate_runs,
    decode_runs,
    run_observations,
)
from pleamar.operators.reporting import address_reports, log_paragraphs, report_bodies
from pleamar.plans.records import LoadRecords, stage_and_apply
from pleamar.schemas import HIGH_WATER_MARKS, RUN_KEY, panel_schema
from pleamar.scratch import MaterializedBatch, materialize
from pleamar.sources.tables import ParquetTable
from pleamar.sources.targets import Target


@dataclass(frozen=True)
class ReportSources:
    """Source tables for report dates and recipient addresses."""

    load_runs: DataFrame
    feeds: DataFrame

    def reports(self, run_log: DataFrame, wording: Wording) -> DataFrame:
        """Build one report per logged run. Runs missing from ``load_runs`` use the current date."""
        dated_reports = (
            report_bodies(run_log, RUN_KEY)
            .join(self.load_runs.select("run_id", "run_date"), "run_id", "left")
            .withColumn("run_date", coalesce("run_date", current_date()))
        )
        return address_reports(dated_reports, self.feeds, wording)


def run_daily_load(
    payloads: DataFrame,
    catalog: Catalog,
    target: Target,
    base_dir: Folder,
    report_sources: ReportSources | None = None,
    wording: Wording = STANDARD_WORDING,
) -> LoadRecords:
    """Load every run in ``payloads`` that has no recorded outcome under ``base_dir`` yet.

    A run with a valid body for every catalog series appends its complete dates after the feed's
    high-water mark. Any other run is recorded as failed and does not block later runs. It is
    retried if late-arriving responses complete it before a later run of its feed has appended.
    Reports are written only if ``report_sources`` is given. A failed write raises, and the next
    call resumes the load.
    """
    target.create_if_missing()
    records = LoadRecords(base_dir)
    staging_dir = base_dir / "stage"
    staged_hwms = ParquetTable(staging_dir / "marks", HIGH_WATER_MARKS)
    staged_rows = ParquetTable(
        staging_dir / "new_rows", panel_schema(catalog.names, RUN_KEY)
    )

    @cache
    def stage_initial_hwms(batch_id: str) -> MaterializedBatch:
        return staged_hwms.append(target.marks(), batch_id)

    def get_pending_responses(batch_id: str) -> DataFrame | None:
        if (pending := _pending_payloads(payloads, catalog, records.outcomes)) is None:
            return None
        return drop_loaded_records(
            decode_runs(pending, catalog), stage_initial_hwms(batch_id)
        )

    def load_batch(responses: DataFrame, batch_id: str) -> None:
        hwms = stage_initial_hwms(batch_id)
        staged = staged_rows.append(
            new_rows(run_observations(responses), catalog, hwms), batch_id
        )
        written = target.append(staged.rows, batch_id)
        if written.n_rows != staged.n_rows:
            raise RuntimeError(
                f"{staged.n_rows} rows were staged but {written.n_rows} were written"
            )

        runs = validate_runs(responses, catalog)
        if records.outcomes.read_batch(batch_id) is None:
            for status_table in (records.failed_runs, records.outcomes):
                status_table.remove(responses.select(*RUN_KEY))
        outcomes = records.outcomes.append(
            compute_run_outcomes(runs, staged.rows, hwms), batch_id
        )
        run_log = log_paragraphs(outcomes.rows, wording)
        writes = [
            partial(records.failed_runs.append, runs.filter("failed"), batch_id),
            partial(records.run_log.append, run_log, batch_id),
        ]
        if report_sources:
            writes.append(
                partial(
                    records.outbox.append,
                    report_sources.reports(run_log, wording),
                    batch_id,
                )
            )
        run_concurrently(base_dir.spark, *writes)

    stage_and_apply(
        ParquetTable(staging_dir / "responses", RUN_RESPONSES),
        get_pending_responses,
        load_batch,
    )
    return records


def _pending_payloads(
    payloads: DataFrame, catalog: Catalog, outcomes: ParquetTable
) -> DataFrame | None:
    """Return the payloads of new runs and of failed runs that can now load, if there are any."""
    if not outcomes.version():
        return payloads

    def get_run_payloads(runs: MaterializedBatch) -> DataFrame:
        # Runs land in order, so pushing down a literal lower bound lets the scan skip older bodies.
        min_run_id = runs.rows.agg(F.min("run_id")).first()[0]
        return payloads.filter(col("run_id") >= min_run_id).join(
            runs.as_lookup(), RUN_KEY, "left_semi"
        )

    processed_runs = outcomes.read()
    last_loads = (
        processed_runs.filter("n_rows > 0")
        .groupBy("feed_id")
        .agg(F.max("run_id").alias("last"))
    )
    failures = processed_runs.filter(col("outcome") == FAILED).join(
        last_loads, "feed_id", "left"
    )
    failures = materialize(
        failures.filter("ifnull(run_id > last, true)").select(*RUN_KEY), "failures"
    )
    recovered_runs = validate_runs(
        decode_runs(get_run_payloads(failures), catalog), catalog
    ).filter("NOT failed")
    new_runs = (
        payloads.select(*RUN_KEY).distinct().join(processed_runs, RUN_KEY, "left_anti")
    )
    pending_runs = materialize(
        new_runs.union(recovered_runs.select(*RUN_KEY)), "due-runs"
    )
    return get_run_payloads(pending_runs) if pending_runs.n_rows else None
