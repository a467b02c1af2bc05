"""Archive landed responses, deduplicating response bodies per endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, sha2, unhex

from pleamar.folders import Folder
from pleamar.sources.tables import ParquetTable

_BODY_KEY = ["feed_id", "code", "digest"]


class BodyArchive:
    """A table of deduplicated ``bodies`` and an ``index`` mapping each response to its body.

    Bodies are compared byte for byte. The index references them by SHA-256 digest, which keeps it
    narrow and lets it be written without a join.
    """

    def __init__(self, folder: Folder):
        key_schema = "feed_id bigint, code string, digest binary"
        self.index = ParquetTable(folder / "index", f"payload_id bigint, {key_schema}")
        self.bodies = ParquetTable(
            folder / "bodies",
            f"{key_schema}, stored_payload_id bigint, n_identical bigint, body string",
        )

    def rebuild(self, payloads: DataFrame) -> None:
        """Overwrite the archive with the responses that have a non-null body."""
        responses = payloads.filter(isnotnull("body"))
        digest = unhex(sha2("body", 256)).alias("digest")
        index_entries = responses.select(
            "payload_id", "feed_id", "code", digest
        ).distinct()
        body_stats = (
            self.index.overwrite(index_entries)
            .rows.groupBy(*_BODY_KEY)
            .agg(
                F.min("payload_id").alias("stored_payload_id"),
                count("*").alias("n_identical"),
            )
        )
        distinct_bodies = (
            responses.select("feed_id", "code", "body").distinct().select("*", digest)
        )
        self.bodies.overwrite(distinct_bodies.join(body_stats, _BODY_KEY, "left"))

    def restore(self) -> DataFrame:
        """Return each response with its body and that body's lowest payload ID and total count."""
        # Force a sort-merge join: compression makes bodies look small enough to broadcast when
        # they are not.
        return (
            self.index.read()
            .join(self.bodies.read().hint("merge"), _BODY_KEY)
            .drop("digest")
        )
