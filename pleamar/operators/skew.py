"""Operators for skewed data, where one key or group of duplicates holds a large share of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence

SALTS = 32
COPIES_PER_CHUNK = 4096


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    n_salts: int = SALTS,
) -> DataFrame:
    """Left join a lookup table, salting the join key to split each key across ``n_salts`` tasks.

    AQE cannot split a hot key when the other side is an aggregate on that same key. Instead, the
    lookup, which has one row per key, is replicated once per salt. The salt is a deterministic
    hash of ``spread_by``, so a retried task sends each row to the same partition.
    """
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(n_salts)))
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), lit(n_salts - 1))))
    # Force a sort-merge join: size estimates ignore the replication and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), [join_key, "salt"], "left").drop(
        "salt"
    )


def repeat_rows(df: DataFrame, n_copies: Column, columns: Sequence[str]) -> DataFrame:
    """Repeat the given columns of each row ``n_copies`` times, reversing a group-by count."""
    return number_copies(df, n_copies, columns).select(*columns)


def number_copies(df: DataFrame, n_copies: Column, key: Sequence[str]) -> DataFrame:
    """Expand each row into ``n_copies`` copies (at least one), indexed by a 0-based ``number``.

    The index range is split into chunks, which are distributed across tasks before being exploded.
    Ranges are split in several passes, so array sizes stay bounded regardless of the count.
    """

    def split_ranges(ranges: DataFrame, width: int) -> DataFrame:
        starts = expr(f"explode(sequence(number, last_number, {width}L))")
        ends = expr(f"least(last_number, number + {width - 1}L)")
        return ranges.withColumn("number", starts).withColumn("last_number", ends)

    full_ranges = df.withColumns({"number": expr("0L"), "last_number": n_copies - 1})
    chunks = reduce(
        split_ranges, [COPIES_PER_CHUNK << bits for bits in (34, 17, 0)], full_ranges
    )
    # Unexploded chunks are tiny, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split_ranges(chunks.repartition(n_partitions, *key, "number"), 1).drop(
        "last_number"
    )


def deduplicate_within_batches(
    stream: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per key within each Arrow batch. The key defaults to all columns.

    Spark deduplicates map-side in batch queries but not in streaming ones, where every duplicate
    is shuffled to the single task that holds the key's state. This adds that map-side step.
    """
    key_cols = list(key or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
