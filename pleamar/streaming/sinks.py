"""Streaming sinks with exactly-once semantics, even when a micro-batch is replayed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from pleamar.folders import Folder
from pleamar.sources.tables import ParquetTable


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. Raises if the streaming query fails."""
    writer.trigger(availableNow=True).start().awaitTermination()


def checkpointed_writer(stream: DataFrame, home: Folder) -> DataStreamWriter:
    """Return a stream writer that checkpoints its progress and state under ``home``."""
    return stream.writeStream.option("checkpointLocation", (home / "checkpoint").path)


def for_each_batch(
    stream: DataFrame, home: Folder, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch`` with a batch name that is stable across replays.

    The name includes the checkpointed query ID, so two streams writing to one table never collide.
    """

    def process_with_name(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    return checkpointed_writer(stream, home).foreachBatch(process_with_name)


class AppendTable:
    """An append-only table written through Spark's built-in transactional file sink."""

    def __init__(self, home: Folder, name: str, schema: str):
        self._home = home
        self._folder = home / name
        self._schema = schema

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends incoming rows."""
        return (
            checkpointed_writer(stream, self._home)
            .format("parquet")
            .option("path", self._folder.path)
        )

    def read(self) -> DataFrame:
        """Read the rows from committed micro-batches."""
        return self._folder.spark.read.schema(self._schema).parquet(self._folder.path)


class UpsertTable:
    """A table with one current row per key, maintained by a streaming aggregation.

    Each micro-batch appends only its changed rows, and reads select the latest row per key.
    """

    def __init__(self, home: Folder, name: str, schema: str, key: Sequence[str]):
        self._home, self._key = home, list(key)
        self._changes = ParquetTable(home / name, f"{schema}, batch_id bigint")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the aggregation's updates to the changelog."""

        def append_updates(updates: DataFrame, batch_id: int) -> None:
            # A replay appends identical rows with the same batch ID; they are deduplicated on read.
            self._changes.append(updates.withColumn("batch_id", lit(batch_id)))

        return (
            checkpointed_writer(stream, self._home)
            .outputMode("update")
            .foreachBatch(append_updates)
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current().drop("batch_id")

    def compact(self) -> None:
        """Remove superseded rows to keep reads fast. Call only while the stream is stopped."""
        self._changes.overwrite(self._current())

    def _current(self) -> DataFrame:
        newest_first = Window.partitionBy(*self._key).orderBy(desc("batch_id"))
        ranked = self._changes.read().withColumn(
            "recency", row_number().over(newest_first)
        )
        return ranked.filter(col("recency") == 1).drop("recency")
