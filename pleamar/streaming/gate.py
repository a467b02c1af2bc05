"""Buffer rows until their snapshot reaches the row count in the producer's manifest."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pleamar.folders import Folder
from pleamar.operators.observations import snapshot_sizes
from pleamar.schemas import OBSERVATIONS, RUN_KEY, SNAPSHOT_SIZES
from pleamar.sources.tables import ParquetTable


class SnapshotBuffer:
    """Releases complete snapshots in run order. All rows pass through until a manifest is given."""

    def __init__(self, home: Folder):
        self._announced = ParquetTable(home / "announced", SNAPSHOT_SIZES)
        self._open = ParquetTable(home / "open", SNAPSHOT_SIZES)
        self._holds = ParquetTable(home / "holds", "feed_id bigint, held_from bigint")
        self.waiting = ParquetTable(home / "waiting", OBSERVATIONS)

    def announce(self, manifest: DataFrame) -> None:
        """Idempotently register each snapshot's expected distinct row count, ``n_rows``."""
        self._open.append_missing(
            manifest.join(self._announced.read(), RUN_KEY, "left_anti"), RUN_KEY
        )
        self._announced.append_missing(manifest, RUN_KEY)

    @contextmanager
    def releasing(self, batch_df: DataFrame, batch: str) -> Iterator[DataFrame]:
        """Yield the rows ready to process, and drop them from the buffer if the block succeeds."""
        if not self._announced.version():
            yield batch_df
            return
        backlog = batch_df.unionByName(self.waiting.read())
        cutoffs = self._holds.overwrite(self._first_unfinished(backlog), batch)
        backlog = backlog.join(cutoffs.as_lookup(), "feed_id", "left")
        is_blocked = expr("ifnull(run_id >= held_from, false)")
        yield backlog.filter(~is_blocked)
        released_runs = backlog.filter(~is_blocked).select(*RUN_KEY).distinct()
        self._open.overwrite(
            self._open.read().join(released_runs, RUN_KEY, "left_anti"), batch
        )
        self.waiting.overwrite(
            backlog.filter(is_blocked) if cutoffs.n_rows else backlog.limit(0), batch
        )

    def _first_unfinished(self, backlog: DataFrame) -> DataFrame:
        """Return each feed's earliest run with an incomplete or unregistered snapshot, if any."""
        received_counts = snapshot_sizes(backlog).withColumnRenamed(
            "n_rows", "n_received"
        )
        incomplete = self._open.read().join(received_counts, RUN_KEY, "left")
        incomplete = incomplete.filter("ifnull(n_received, 0) < n_rows")
        # A literal lower bound lets the scan skip the manifest entries of older runs.
        is_recent = col("run_id") >= backlog.agg(F.min("run_id")).first()[0]
        unregistered = received_counts.join(
            self._announced.read().filter(is_recent), RUN_KEY, "left_anti"
        )
        blocking_runs = incomplete.select(*RUN_KEY).union(unregistered.select(*RUN_KEY))
        return blocking_runs.groupBy("feed_id").agg(F.min("run_id").alias("held_from"))
