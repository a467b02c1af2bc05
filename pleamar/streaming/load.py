"""Streaming version of the daily snapshot load.

A snapshot can span several files, and files can arrive out of order or more than once, so
completeness cannot be inferred from the rows. Two mechanisms keep the result consistent with
sequential batch runs:

- A producer can publish a manifest with each snapshot's distinct row count. Rows are then buffered
  until their snapshot, and every earlier one in the manifest for their feed, is complete.
- If late rows arrive for an applied or earlier run, their feed's appends are recomputed and the
  target is corrected. To support this, the stream stores candidate rows (those eligible to load
  when they arrived) in the ``offers`` table.

High-water marks are read from the target once per start and then updated incrementally, so a
micro-batch without late rows does not scan history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from pleamar.catalog import Catalog
from pleamar.folders import Folder
from pleamar.operators.incremental import is_after_hwm, new_rows_in_run_order
from pleamar.operators.observations import non_null_observations
from pleamar.schemas import FEED_DATE_KEY, RUN_KEY, RUN_DATE_KEY, panel_schema
from pleamar.scratch import MaterializedBatch, materialize
from pleamar.sources.tables import ParquetTable
from pleamar.sources.targets import PanelTable, Target
from pleamar.streaming.gate import SnapshotBuffer
from pleamar.streaming.sinks import for_each_batch

# Per feed: the high-water mark before and after this stream's appends, and the last candidate run.
_PROGRESS = "feed_id bigint, base date, reached date, last_run_id bigint"
_CANDIDATES = "feed_id bigint, run_id bigint, serie string, fecha date, valor double, is_late boolean"


class SnapshotStream:
    """Applies snapshots to a target in run order. ``appended`` records each new row and its run."""

    def __init__(self, home: Folder, catalog: Catalog, target: Target):
        self._home = home
        self._catalog = catalog
        self._target = target
        self._progress = ParquetTable(home / "progress", _PROGRESS)
        self._offers = ParquetTable(home / "offers", _CANDIDATES)
        self._has_read_target = False
        self.gate = SnapshotBuffer(home)
        self.appended = ParquetTable(
            home / "appended", panel_schema(catalog.names, RUN_KEY)
        )
        self.retracted = ParquetTable(
            home / "retracted", panel_schema(catalog.names, RUN_KEY)
        )

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        """Return a stream writer that loads observations into the target."""
        self._target.create_if_missing()
        self._has_read_target = False
        return for_each_batch(observations, self._home, self._apply)

    def _apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Apply a micro-batch idempotently, saving changes in named writes before applying them."""
        with self.gate.releasing(batch_df, batch_name) as released:
            progress = self._progress_before(batch_name)
            candidates = self._offers.append(
                self._offers_in(released, progress), batch_name
            ).rows
            if candidates.filter("is_late").isEmpty():
                added = self.appended.append(
                    new_rows_in_run_order(candidates, self._catalog), batch_name
                )
            else:
                added = self._redo_late_feeds(candidates, progress, batch_name)
            self._target.append(added.rows, batch_name)

    def _progress_before(self, batch_name: str) -> MaterializedBatch:
        """Return per-feed progress, updated with the previous batch's candidates and appends."""
        committed = self._progress.batches()
        progress = self._progress.read()
        for previous in [] if batch_name in committed else committed[-1:]:
            appended = self.appended.read_batch(previous).selectExpr(
                "feed_id", "fecha AS reached"
            )
            candidates = self._offers.read_batch(previous).selectExpr(
                "feed_id", "run_id AS last_run_id"
            )
            combined = progress.unionByName(appended, True).unionByName(
                candidates, True
            )
            progress = combined.groupBy("feed_id").agg(
                *[F.max(c).alias(c) for c in combined.columns[1:]]
            )
        if batch_name not in committed and not self._has_read_target:
            # A high-water mark this stream did not set is another job's, so rows up to it are final.
            progress = progress.join(
                self._target.marks(), "feed_id", "full"
            ).withColumns(
                {"base": expr("IF(hwm <=> reached, base, hwm)"), "reached": col("hwm")}
            )
            self._has_read_target = True
        return self._progress.overwrite(progress, batch_name)

    def _offers_in(
        self, observations: DataFrame, progress: MaterializedBatch
    ) -> DataFrame:
        """Return candidate rows: those after the applicable high-water mark.

        Additional rows can only raise a run's high-water mark, so no other row can load later.
        """
        non_null = non_null_observations(observations, self._catalog)
        return (
            non_null.join(progress.as_lookup(), "feed_id", "left")
            .withColumn("is_late", expr("ifnull(run_id <= last_run_id, false)"))
            .withColumn("hwm", expr("IF(is_late, base, reached)"))
            .filter(is_after_hwm())
        )

    def _redo_late_feeds(
        self, candidates: DataFrame, progress: MaterializedBatch, batch_name: str
    ) -> MaterializedBatch:
        """Retract rows invalidated by late data and return the rows missing from the target."""
        late_feeds = progress.rows.join(
            candidates.filter("is_late"), "feed_id", "left_semi"
        )
        late_feeds = materialize(
            late_feeds.selectExpr("feed_id", "base AS hwm"), "late-feeds"
        ).as_lookup()

        def read_after_base_hwm(table: ParquetTable) -> DataFrame:
            return (
                table.read()
                .join(late_feeds, "feed_id")
                .filter(is_after_hwm())
                .drop("hwm")
            )

        expected = new_rows_in_run_order(
            candidates.unionByName(read_after_base_hwm(self._offers)), self._catalog
        )
        expected = materialize(expected, "redone-rows").rows
        stored = read_after_base_hwm(self.appended)
        retractions = self.retracted.append(stored.exceptAll(expected), batch_name)
        if retractions.n_rows and not isinstance(self._target, PanelTable):
            raise RuntimeError(
                "late rows overturn loaded ones, which this target cannot give back"
            )
        added = self.appended.append(expected.exceptAll(stored), batch_name)
        if retractions.n_rows:
            self.appended.remove(
                retractions.rows.select(*RUN_DATE_KEY), f"{batch_name}-retraction"
            )
            self._target.remove(
                retractions.rows.select(*FEED_DATE_KEY), f"{batch_name}-retraction"
            )
        return added
