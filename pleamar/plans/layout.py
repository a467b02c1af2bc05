"""Validate that a stored panel is sorted by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    sequence,
    unix_date,
)

# The epoch day of 10000-01-01, substituted for null dates so that they sort last.
_NULL_DATE_SENTINEL = 2_932_897
_DAYS_PER_BLOCK = 100


def find_unordered_files(parquet_df: DataFrame) -> DataFrame:
    """Return the files in a Parquet scan that are unsorted or overlap another file's date range.

    Two files may share a boundary date. Only the date column is read.
    """
    day_positions = (
        parquet_df.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("place"),
            coalesce(unix_date("fecha"), lit(_NULL_DATE_SENTINEL)).alias("day"),
        )
        .groupBy("file", "day")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )
    previous_end = lag("last_place").over(Window.partitionBy("file").orderBy("day"))
    file_ranges = (
        day_positions.withColumn("steps_back", col("first_place") < previous_end)
        .groupBy("file")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            bool_or("steps_back").alias("unsorted"),
        )
    )
    # Overlapping files share at least one block of days, so the window can be partitioned by block.
    first_block, last_block = (
        floor(col(c) / _DAYS_PER_BLOCK) for c in ("first_day", "last_day")
    )
    window = Window.partitionBy("block").orderBy("first_day", "last_day")
    previous_max_day = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_ranges.withColumn("block", explode(sequence(first_block, last_block)))
        .withColumn("overlapping", col("first_day") < previous_max_day)
        .filter("unsorted OR overlapping")
        .select("file")
        .distinct()
    )


def require_date_order(parquet_df: DataFrame) -> None:
    """Raise ``RuntimeError`` if :func:`find_unordered_files` returns any files."""
    if unordered := find_unordered_files(parquet_df).first():
        raise RuntimeError(f"{unordered.file} breaks the date order of its table")
