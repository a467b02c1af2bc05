"""Global ordering and row numbering without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from pleamar.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def range_partition_and_sort(
    df: DataFrame, *order: Column | str, n_ranges: int | None = None
) -> DataFrame:
    """Range-partition the rows into sorted partitions of roughly equal size.

    The source partition ID breaks ties, so even a hot key is split across partitions.
    """
    return (
        df.withColumn("came_from", spark_partition_id())
        .repartitionByRange(*([n_ranges] if n_ranges else []), *order, "came_from")
        .drop("came_from")
        .sortWithinPartitions(*order)
    )


def date_order() -> list[Column]:
    """Return the sort order of a stored panel: by date with nulls last, then by feed."""
    return [asc_nulls_last("fecha"), asc("feed_id")]


def cluster_by_date(panel: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Range-partition and sort the panel by date. Partitions overlap at most on a boundary date."""
    return range_partition_and_sort(panel, *date_order(), n_ranges=n_ranges)


def number_rows(df: DataFrame, *order: Column | str) -> DataFrame:
    """Prepend ``row_no``, a 1-based global row number in the given order.

    Rows are numbered within sorted partitions, then offset by the row count of earlier partitions.
    Range boundaries are sampled, so the partitions are materialized to keep both steps consistent.
    """
    indexed = range_partition_and_sort(df, *order).withColumns(
        {
            "range_no": spark_partition_id(),
            "place": monotonically_increasing_id() % (1 << _ROW_BITS),
        }
    )
    ranges = materialize(indexed, "sorted-ranges").rows
    # This collects only one count per shuffle partition to the driver.
    sizes = dict(ranges.groupBy("range_no").count().collect())
    ordered_sizes = [
        sizes.get(range_no, 0) for range_no in range(max(sizes, default=0))
    ]
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=1)
    )
    row_no = expr(f"array({offsets_sql})[range_no] + place")
    return ranges.select(row_no.alias("row_no"), *df.columns)


def with_previous_run(runs: DataFrame) -> DataFrame:
    """Add ``previous_run_id`` to distinct ``(feed_id, run_id)`` rows, dropping each feed's first.

    A window partitioned by feed would sort all runs of a skewed feed in one task, so this
    self-joins on consecutive row numbers instead.
    """
    numbered = number_rows(runs, "feed_id", "run_id")
    previous = numbered.select(
        (col("row_no") + 1).alias("row_no"),
        "feed_id",
        col("run_id").alias("previous_run_id"),
    )
    return numbered.join(previous, ["row_no", "feed_id"]).drop("row_no")
