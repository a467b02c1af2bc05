"""Reshape between long format (one value per row) and wide format (one column per series)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from pleamar.catalog import Catalog

# A task can sort or group this many long rows in a few hundred MB of memory.
CELLS_PER_TASK = 1_000_000


def to_wide(
    df: DataFrame,
    catalog: Catalog,
    keys: Sequence[str],
    value: str = "valor",
    aggregate: str = "max({0})",
) -> DataFrame:
    """Pivot to one row per key, aggregating ``value`` for each catalog series (null if absent).

    ``aggregate`` is a SQL template with ``{0}`` as the placeholder for one series' values. Unlike
    ``pivot``, this is a single hash aggregate: rows are combined map-side, so the shuffle carries
    one wide row instead of one row per series.
    """
    agg_exprs = [
        expr(
            f"{aggregate} AS `{name}`".format(
                f"CASE WHEN ordinal = {ordinal} THEN {value} END"
            )
        )
        for ordinal, name in enumerate(catalog.names, start=1)
    ]
    return (
        df.withColumn("ordinal", catalog.ordinal_of("serie"))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def to_long(
    wide_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    value: str = "valor",
) -> DataFrame:
    """Unpivot to one row per input row and measure, keeping nulls, with the measure in ``serie``.

    Unlike ``unpivot``, this preserves the input partitioning, so the wide rows can be shuffled
    once and later per-series steps need no further shuffle.
    """
    stack_args = ", ".join(f"'{measure}', `{measure}`" for measure in measures)
    return wide_df.selectExpr(
        *keys, f"stack({len(measures)}, {stack_args}) AS (serie, {value})"
    )


def partition_for_cells(
    wide_df: DataFrame, keys: Sequence[str], n_cells: int
) -> DataFrame:
    """Repartition wide rows by key, with enough partitions for up to ``n_cells`` long rows.

    Spark sizes the shuffle from the wide rows and cannot foresee the fan-out in :func:`to_long`.
    An explicit partition count keeps task size steady as input grows and prevents AQE coalescing.
    """
    n_cores = wide_df.sparkSession.sparkContext.defaultParallelism
    return wide_df.repartition(max(math.ceil(n_cells / CELLS_PER_TASK), n_cores), *keys)


def wide_rows_per_task(n_measures: int) -> int:
    """How many rows of this width :func:`partition_for_cells` means one task to get."""
    return math.ceil(CELLS_PER_TASK / n_measures)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    The optimizer inlines a regular column's expression into each filter on it. Wrapping the
    expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def array_to_columns(
    df: DataFrame, passthrough_cols: Sequence[str], values: Column, names: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols``, then the array's elements as columns with the given names."""
    elements = [
        f"get(unpacked, {index}) AS `{name}`" for index, name in enumerate(names)
    ]
    return with_column_evaluated_once(df, "unpacked", values).selectExpr(
        *passthrough_cols, *elements
    )
