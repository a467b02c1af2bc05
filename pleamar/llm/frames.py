"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from pleamar.scratch import MaterializedBatch, materialize

MAX_BROADCAST_BYTES = 64 << 20
MAX_HASH_TABLE_BYTES = 64 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences in the text and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def schema_with_doc_id(docs_df: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema of ``doc_id``, typed as in ``docs_df``, followed by the given columns."""
    doc_id_field = StructField("doc_id", docs_df.schema["doc_id"].dataType)
    return StructType([doc_id_field, *StructType.fromDDL(columns_ddl)])


def fits_broadcast(batch: MaterializedBatch, row_bytes: int) -> bool:
    """Return whether the batch's estimated size is within the broadcast limit."""
    return batch.n_rows * row_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(batch: MaterializedBatch, row_bytes: int) -> DataFrame:
    """Hint a broadcast join if the batch is small enough, or fall back to a shuffle join."""
    can_broadcast = fits_broadcast(batch, row_bytes)
    return (
        broadcast(batch.rows) if can_broadcast else hint_shuffle_hash(batch, row_bytes)
    )


def hint_shuffle_hash(batch: MaterializedBatch, row_bytes: int) -> DataFrame:
    """Mark the batch as the build side of a shuffle hash join, to avoid sorting the other side.

    A hash table cannot spill, so the hint is omitted if a partition might not fit in memory.
    """
    n_partitions = int(batch.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = batch.n_rows * row_bytes <= MAX_HASH_TABLE_BYTES * n_partitions
    return batch.rows.hint("shuffle_hash") if fits_in_memory else batch.rows


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key without blocking skew handling in a downstream join.

    Adaptive execution splits a hot key only if both sides of the join come straight from a shuffle.
    Grouping by the bare key would prevent that, by ending the aggregation in the join's own stage.
    """
    aggregated_df = df.groupBy(struct(key).alias("_key")).agg(*aggregates)
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])


def join_deduplicated(
    materialized_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join to ``lookup_df`` deduplicated on the join key, shuffling ``lookup_df`` only once."""
    # Materializing makes struct fields nullable. Cast first, or the join would add a second shuffle.
    aligned_df = lookup_df.withColumn(
        key, col(key).cast(materialized_df.schema[key].dataType)
    )
    return materialized_df.join(aligned_df.dropDuplicates([key]), key)


def hash_sample(df: DataFrame, key: str, sample_size: int, n_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` rows by lowest key hash, in hash order."""
    key_hash = xxhash64(lit("sample"), key)
    # Without this filter every partition would send its lowest ``sample_size`` rows to one task.
    candidates_df = df.filter(
        _may_be_among_lowest(key_hash, sample_size, max(n_rows, 1))
    )
    return candidates_df.orderBy(key_hash, key).limit(sample_size)


def prefilter_lowest_hashes(
    materialized_df: DataFrame, group_col: str, sample_size: int
) -> DataFrame:
    """Keep rows whose ``draw``, a 64-bit hash, may be among their group's ``sample_size`` lowest.

    About ``2 * sample_size`` rows remain however large the group, few enough to rank in one task.
    """
    group_counts = materialize(
        materialized_df.groupBy(group_col).agg(count("*").alias("_n_rows")),
        "group-sizes",
    )
    with_counts_df = materialized_df.join(
        broadcast_if_small(group_counts, row_bytes=128), group_col
    )
    is_candidate = _may_be_among_lowest(col("draw"), sample_size, col("_n_rows"))
    return with_counts_df.filter(is_candidate).drop("_n_rows")


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_col: str,
    bucket: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a running total of ``amount`` per group, excluding the current row.

    Null keys form their own group. ``bucket`` must be non-decreasing in ``order``. Rows are sorted
    per bucket rather than per group, and only the bucket totals are combined across a group.
    """
    bucketed_df = df.withColumn("_place", struct(group_col, bucket.alias("bucket")))
    totals_df = bucketed_df.groupBy("_place").agg(F.sum(amount).alias("_total"))
    group_window = Window.partitionBy(f"_place.{group_col}").orderBy("_place.bucket")
    offsets_df = totals_df.select(
        "_place", _exclusive_running_sum(col("_total"), group_window).alias("_base")
    )
    sum_in_bucket = _exclusive_running_sum(
        amount, Window.partitionBy("_place").orderBy(*order)
    )
    return bucketed_df.join(offsets_df, "_place").select(
        *df.columns, (col("_base") + sum_in_bucket).alias(output_col)
    )


def _may_be_among_lowest(
    hash_value: Column, sample_size: int, n_rows: Column | int
) -> Column:
    return hash_value / 2.0**64 + 0.5 <= (2 * sample_size + 100) / n_rows


def _exclusive_running_sum(amount: Column, window: Window) -> Column:
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount
