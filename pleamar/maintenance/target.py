"""Maintenance operations on the target table. Writes are atomic, so an interruption loses no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from pleamar.catalog import Catalog
from pleamar.operators.alignment import get_complete_dates, is_complete, pivot_cells
from pleamar.operators.incremental import first_complete_run_per_date
from pleamar.operators.observations import non_null_observations, latest_panel
from pleamar.schemas import FEED_DATE_KEY, RUN_DATE_KEY
from pleamar.scratch import materialize
from pleamar.sources.tables import ParquetTable
from pleamar.sources.targets import PanelTable


def upsert_revisions(
    observations: DataFrame, catalog: Catalog, target: PanelTable
) -> DataFrame:
    """Upsert each date's rows from the latest snapshot in which that date is complete.

    Returns the rewritten target. ``merge_action`` marks each row as ``replaced``, ``inserted`` or
    ``kept``, and ``run_id`` identifies the source run of replaced and inserted rows.
    """
    latest = (
        get_complete_dates(observations, catalog)
        .groupBy(*FEED_DATE_KEY)
        .agg(F.max("run_id").alias("run_id"), max_by("cells", "run_id").alias("cells"))
    )
    existing = target.read()
    loaded_dates = existing.select(
        *FEED_DATE_KEY, lit("replaced").alias("merge_action")
    ).distinct()
    labelled = latest.join(loaded_dates, FEED_DATE_KEY, "left").fillna(
        "inserted", "merge_action"
    )
    incoming = materialize(pivot_cells(labelled, catalog), "incoming-rows").rows
    unchanged = existing.join(incoming, FEED_DATE_KEY, "left_anti").withColumn(
        "merge_action", lit("kept")
    )
    merged_table = PanelTable(
        target.folder, target.measures, "run_id bigint, merge_action string"
    )
    return merged_table.overwrite(
        incoming.unionByName(unchanged, allowMissingColumns=True)
    ).rows


def backfill_missing_dates(
    observations: DataFrame, catalog: Catalog, target: PanelTable
) -> DataFrame:
    """Append complete dates missing from the target, using each date's first complete run.

    Returns the appended rows with their source ``run_id``. ``below_mark`` flags rows older than the
    feed's high-water mark, which the daily load has already passed.
    """
    missing_dates = (
        first_complete_run_per_date(get_complete_dates(observations, catalog))
        .join(
            target.read().select(*FEED_DATE_KEY).distinct(), FEED_DATE_KEY, "left_anti"
        )
        .join(target.marks(), "feed_id", "left")
        .withColumn("below_mark", coalesce(col("fecha") < col("hwm"), lit(False)))
    )
    missing_rows = pivot_cells(missing_dates, catalog).select(
        *RUN_DATE_KEY, *catalog.names, "below_mark"
    )
    backfill_rows = materialize(missing_rows, "backfill").rows
    target.append(backfill_rows)
    return backfill_rows


def deduplicate_and_quarantine(
    target: PanelTable, quarantine: ParquetTable
) -> DataFrame:
    """Deduplicate complete rows and move incomplete rows to ``quarantine``.

    Returns the rewritten target, where ``n_copies`` counts how many times each row was loaded.
    """
    target_with_counts = PanelTable(target.folder, target.measures, "n_copies bigint")
    existing = target_with_counts.read()
    is_complete_row = is_complete(existing)
    # Name the batch after the target version so a retry does not quarantine the same rows twice.
    quarantine.append(
        existing.filter(~is_complete_row), batch=f"version-{target.version()}"
    )
    n_copies = F.sum(coalesce("n_copies", lit(1))).alias("n_copies")
    deduplicated = (
        existing.filter(is_complete_row)
        .groupBy(*FEED_DATE_KEY, *target.measures)
        .agg(n_copies)
    )
    return target_with_counts.overwrite(deduplicated).rows


def add_series(
    code: str,
    name: str,
    observations: DataFrame,
    catalog_table: ParquetTable,
    target: PanelTable,
) -> PanelTable:
    """Add a series to the stored catalog and the target, and return the target with the new column.

    Loaded dates are backfilled with the series' latest value if a snapshot has one. The catalog is
    written last, so any series it lists is already backfilled and adding it again is a no-op.
    """
    catalog = Catalog.from_frame(catalog_table.read())
    extended_catalog = catalog.with_series(code, name)
    extended_target = PanelTable(target.folder, extended_catalog.names)
    if extended_catalog != catalog:
        new_series = extended_catalog.only([name])
        history = latest_panel(
            non_null_observations(observations, new_series), new_series
        )
        # Materialize the lookup so adaptive query execution can split skewed dates in the join.
        history_lookup = materialize(history, "series-history").as_lookup()
        extended_target.overwrite(
            extended_target.read()
            .drop(name)
            .join(history_lookup, FEED_DATE_KEY, "left")
        )
        catalog_table.overwrite(extended_catalog.to_frame(observations.sparkSession))
    return extended_target
