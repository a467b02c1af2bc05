"""Streaming ingestion and decoding of API responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from pleamar.catalog import Catalog
from pleamar.execution import cached, run_concurrently
from pleamar.folders import Folder
from pleamar.operators.payloads import (
    filter_catalog_responses,
    decode_bodies,
    deduplicate_payloads,
    explode_records,
)
from pleamar.schemas import OBSERVATIONS, QUARANTINED_PAYLOADS, RUN_KEY, SERIES_KEY
from pleamar.sources.tables import ParquetTable
from pleamar.streaming.sinks import for_each_batch


class PayloadIngest:
    """Routes each response exactly once: valid ones to ``records``, others to ``quarantine``."""

    def __init__(self, home: Folder, catalog: Catalog):
        self._home, self._catalog = home, catalog
        self.records = ParquetTable(
            home / "records", f"payload_id bigint, record_no int, {OBSERVATIONS}"
        )
        self.quarantine = ParquetTable(
            home / "quarantine", f"{QUARANTINED_PAYLOADS}, serie string"
        )
        self._taken = ParquetTable(home / "taken", "payload_id bigint")

    def writer(self, payloads: DataFrame) -> DataStreamWriter:
        """Build a stream writer that ingests responses, skipping duplicates and unknown series."""
        return for_each_batch(
            filter_catalog_responses(payloads, self._catalog), self._home, self._store
        )

    def summary(self) -> DataFrame:
        """Return accepted, rejected and record counts and the latest date per feed and series."""
        # A valid body has at least one record, so counting first records counts accepted responses.
        records = self.records.read().select(*SERIES_KEY, "record_no", "fecha")
        rejected = self.quarantine.read().select(*SERIES_KEY, "reason")
        return (
            records.unionByName(rejected, allowMissingColumns=True)
            .groupBy(*SERIES_KEY)
            .agg(
                count_if(col("record_no") == 1).alias("n_accepted"),
                count("reason").alias("n_rejected"),
                count("record_no").alias("n_records"),
                F.max("fecha").alias("last_fecha"),
            )
        )

    def _store(self, responses: DataFrame, batch: str) -> None:
        """Deduplicate, decode and write one micro-batch.

        Payload IDs are committed last, so a retry after a partial failure sees the same responses
        as unprocessed.
        """
        # IDs are increasing, so literal bounds let the scan skip files from earlier micro-batches.
        id_bounds = responses.agg(F.min("payload_id"), F.max("payload_id")).first()
        processed_ids = self._taken.read().filter(col("payload_id").between(*id_bounds))
        unprocessed = deduplicate_payloads(responses).join(
            processed_ids, "payload_id", "left_anti"
        )
        with cached(decode_bodies(unprocessed)) as decoded:
            records = explode_records(
                decoded, "payload_id", *RUN_KEY, "serie", "fetched_at"
            )
            run_concurrently(
                self._home.spark,
                partial(self.records.append, records, batch),
                partial(
                    self.quarantine.append, decoded.filter(isnotnull("reason")), batch
                ),
            )
            self._taken.append(decoded, batch)
