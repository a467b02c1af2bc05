"""Staging tables that pass data between the load tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, split

from pleamar.folders import Folder
from pleamar.operators.incremental import with_row_counts
from pleamar.schemas import OUTCOMES, RUN_KEY, panel_schema
from pleamar.sources.tables import CsvTable, ParquetTable


class StagingArea:
    """A CSV table of staged panel rows and a table of their runs, including runs with no rows.

    Both are written under the same batch name. The runs are written last and commit the batch.
    """

    def __init__(
        self, staging_dir: Folder, name: str, measures: Sequence[str], runs_schema: str
    ):
        self.csv = CsvTable(
            staging_dir / f"{name}_csv", panel_schema(measures, RUN_KEY)
        )
        self.runs = ParquetTable(staging_dir / f"{name}_runs", runs_schema)

    def read_batch(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """Return the runs and rows of a committed batch."""
        return self.runs.read_batch(batch), self.csv.read_batch(batch)


class StagingAreas:
    """The staging areas under ``home``: extract overwrites its area and select appends to its own."""

    def __init__(self, home: Folder, measures: Sequence[str]):
        staging_dir = home / "stage"
        self.extracted = StagingArea(
            staging_dir, "panel", measures, "feed_id bigint, run_id bigint"
        )
        self.selected = StagingArea(staging_dir, "selected", measures, OUTCOMES)

    @property
    def in_use(self) -> bool:
        """Whether the extract task has committed a batch under ``home``."""
        return bool(self.extracted.runs.batches())

    def extracted_rows(self) -> DataFrame:
        """Return the rows of the latest committed extract batch."""
        return self.extracted.csv.read_batches(self.extracted.runs.batches()[-1:])

    def selected_rows(self) -> DataFrame:
        """Return the rows of all committed select batches."""
        return self.selected.csv.read_batches(set(self.selected.runs.batches()))

    def account_for(
        self, runs: DataFrame, outbox: DataFrame, target: DataFrame
    ) -> DataFrame:
        """Return each run's output counts per task, along with its feed's target statistics.

        The task counts are null if the run's extract failed.
        """
        run_counts = self.extracted.runs.read()
        staged = {"n_staged": self.extracted_rows(), "n_selected": self.selected_rows()}
        for count_col, rows in staged.items():
            run_counts = with_row_counts(run_counts, rows).withColumnRenamed(
                "n_rows", count_col
            )
        reports = outbox.select(
            "run_id", size(split("body", "\n\n")).alias("n_paragraphs")
        )
        target_stats = target.groupBy("feed_id").agg(
            count("*").alias("target_rows"), F.max("fecha").alias("last_fecha")
        )
        return (
            runs.join(run_counts.join(reports, "run_id", "left"), RUN_KEY, "left")
            .join(target_stats, "feed_id", "left")
            .fillna(0, "target_rows")
        )
