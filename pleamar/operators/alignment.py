"""Align the series of a snapshot by date.

Equivalent to joining all series on the date and deduplicating, but with a single scan and shuffle
of the observations. The distinct values for each run and date are collected into a set of *cells*;
callers filter to the dates they need, and only those are repartitioned and pivoted into wide rows.
Duplicates are dropped before the shuffle, and a skewed feed is partitioned by run and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pleamar.catalog import Catalog
from pleamar.functions.arrays import let
from pleamar.functions.values import is_not_missing, nan_to_null
from pleamar.functions.wide import NAN_TO_NULL_SQL, all_measures_non_null
from pleamar.operators.observations import dated_observations
from pleamar.operators.reshape import array_to_columns
from pleamar.operators.skew import number_copies, repeat_rows
from pleamar.schemas import RUN_DATE_KEY, measure_columns


def collect_cells(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Collect distinct non-missing ``(ordinal, valor)`` pairs into ``cells`` per run and date."""
    # Adding zero normalizes -0.0 to 0.0; collect_set would otherwise treat them as distinct.
    cell = struct(
        catalog.ordinal_of("serie").alias("ordinal"),
        (col("valor") + 0.0).alias("valor"),
    )
    return (
        dated_observations(observations, catalog)
        .select(*RUN_DATE_KEY, when(is_not_missing("valor"), cell).alias("cell"))
        .groupBy(*RUN_DATE_KEY)
        .agg(collect_set("cell").alias("cells"))
    )


def count_distinct_series() -> Column:
    """Count the distinct series in a date's ``cells``."""
    return size(array_distinct("cells.ordinal"))


def get_complete_dates(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the rows of :func:`collect_cells` that have a value for every catalog series."""
    return collect_cells(observations, catalog).filter(
        count_distinct_series() == len(catalog)
    )


def pivot_cells(dates: DataFrame, catalog: Catalog) -> DataFrame:
    """Pivot ``cells`` into one column per series, null where the series has no value.

    Series with multiple values on a date produce a Cartesian product, so a few rows can expand to
    millions. Combinations are indexed and distributed to tasks in chunks before each one is built.
    """
    ordinals = sequence(lit(1), lit(len(catalog)))

    def get_series_values(ordinal: Column) -> Column:
        return sort_array(F.filter("cells", lambda cell: cell.ordinal == ordinal).valor)

    # Fast path: nearly every date has one value per series and only needs a map lookup per column.
    has_conflicts = size("cells") > count_distinct_series()
    single_row = let(
        map_from_entries("cells"),
        lambda cell_map: transform(ordinals, lambda n: cell_map[n]),
    )
    passthrough_cols = [name for name in dates.columns if name != "cells"]
    with_candidates = dates.select(
        *passthrough_cols,
        when(has_conflicts, transform(ordinals, get_series_values)).alias("offers"),
        when(~has_conflicts, single_row).alias("only_row"),
    )
    # Multiply as doubles so that an oversized count raises an error instead of wrapping around.
    n_combinations = aggregate(
        "offers", lit(1.0), lambda acc, x: acc * _count_candidates(x)
    )
    numbered = number_copies(
        with_candidates,
        coalesce(n_combinations.cast("bigint"), lit(1)),
        passthrough_cols,
    )
    row_values = coalesce("only_row", _combination_at_index("offers", col("number")))
    return array_to_columns(numbered, passthrough_cols, row_values, catalog.names)


def align_series(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Pivot each snapshot into a wide table covering the union of its series' dates."""
    return pivot_cells(collect_cells(observations, catalog), catalog)


def build_complete_panel(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each snapshot's distinct wide rows for the dates on which every series has a value."""
    return pivot_cells(get_complete_dates(observations, catalog), catalog)


def join_series_pair(observations: DataFrame, left: str, right: str) -> DataFrame:
    """Full outer join two series on the date within each snapshot.

    Duplicate keys fan out as in any join, and null dates match each other. Spark cannot split a
    hot key in a full join, so duplicates are collapsed into a count and expanded after the join.
    """

    def build_join_side(name: str) -> DataFrame:
        # A struct key makes the join null-safe: null fields compare equal, unlike bare nulls.
        return (
            observations.filter(col("serie") == name)
            .groupBy(*RUN_DATE_KEY, nan_to_null("valor").alias(name))
            .count()
            .select(
                struct(*RUN_DATE_KEY).alias("key"),
                name,
                col("count").alias(f"n_{name}"),
            )
        )

    pairs = (
        build_join_side(left)
        .join(build_join_side(right), "key", "full")
        .select("key.*", "*")
    )
    n_left, n_right = (coalesce(f"n_{name}", lit(1)) for name in (left, right))
    return repeat_rows(pairs, n_left * n_right, [*RUN_DATE_KEY, left, right])


def is_complete(panel: DataFrame) -> Column:
    """Return true for wide panel rows that have a date and no null or NaN measure."""
    return isnotnull("fecha") & all_measures_non_null(
        measure_columns(panel), NAN_TO_NULL_SQL
    )


def _count_candidates(candidates: Column) -> Column:
    return greatest(size(candidates), lit(1))


def _combination_at_index(candidate_arrays: Column | str, index: Column) -> Column:
    """Select one value from each candidate array by decoding ``index`` as a mixed-radix number."""

    def select_candidate(acc: Column, candidates: Column) -> Column:
        selected = array_append(
            acc.picked, get(candidates, acc.rest % _count_candidates(candidates))
        )
        quotient = call_function("div", acc.rest, _count_candidates(candidates))
        return struct(selected.alias("picked"), quotient.alias("rest"))

    initial = struct(array().cast("array<double>").alias("picked"), index.alias("rest"))
    return aggregate(candidate_arrays, initial, select_candidate).picked
