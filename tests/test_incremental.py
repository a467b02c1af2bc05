"""Test series alignment and append-only loads against examples and a sequential reference."""

import itertools
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from pleamar.catalog import STANDARD_CATALOG, STANDARD_MEASURES, Catalog
from pleamar.operators.alignment import align_series, build_complete_panel
from pleamar.operators.incremental import new_rows, compute_run_outcomes
from pleamar.operators.skew import number_copies
from pleamar.schemas import HIGH_WATER_MARKS, OBSERVATIONS, RUN_KEY
from pleamar.scratch import MaterializedBatch
from tests.made_up import (
    ABC_CATALOG,
    NOON,
    make_df,
    march,
    make_snapshot,
    collect_sorted,
)

EXAMPLE_VALUES_BY_DAY = {
    1: ([840.0], [1050.0], [27300.0]),
    4: ([842.5, 842.5], [1030.0], [27400.0]),
    5: ([843.0], [None, math.nan], [27500.0]),
    6: ([844.0], [1005.0], []),
    7: ([845.0, 845.5], [990.0, 995.0], [27700.0]),
    8: ([], [None], []),
}
COMPLETE_ROWS = [
    (march(1), 840.0, 1050.0, 27300.0),
    (march(4), 842.5, 1030.0, 27400.0),
    *[(march(7), a, b, 27700.0) for a in (845.0, 845.5) for b in (990.0, 995.0)],
]


def example_snapshot(feed_id: int = 1) -> list[tuple]:
    return [
        (feed_id, 1, name, march(day), value, NOON)
        for day, series_values in EXAMPLE_VALUES_BY_DAY.items()
        for name, values in zip(ABC_CATALOG.names, series_values)
        for value in values
    ]


def load(spark, observations: list[tuple], hwm_by_feed: dict) -> tuple[list, list]:
    """Return the appended rows and run outcomes computed by the Spark implementation."""
    observations_df = make_df(spark, OBSERVATIONS, observations)
    hwm_lookup = MaterializedBatch(
        make_df(spark, HIGH_WATER_MARKS, hwm_by_feed.items()), len(hwm_by_feed)
    )
    appended_df = new_rows(observations_df, ABC_CATALOG, hwm_lookup)
    runs_df = (
        observations_df.select(*RUN_KEY).distinct().withColumn("failed", lit(False))
    )
    return collect_sorted(appended_df), collect_sorted(
        compute_run_outcomes(runs_df, appended_df, hwm_lookup)
    )


def reference_sequential_load(
    observations: list[tuple], hwm_by_feed: dict
) -> tuple[list, list]:
    """Compute the expected result of ``load`` by applying runs sequentially in plain Python."""
    hwm_by_feed = dict(hwm_by_feed)
    appended = []
    outcomes = []
    for run_key in sorted({row[:2] for row in observations}):
        valid_rows = [
            r
            for r in observations
            if r[:2] == run_key and r[4] is not None and r[4] == r[4]
        ]
        hwm = hwm_by_feed.get(run_key[0])
        rows = [
            (*run_key, day, *values)
            for day in {
                row[3] for row in valid_rows if row[3] and (not hwm or row[3] > hwm)
            }
            for values in itertools.product(
                *(
                    {row[4] for row in valid_rows if row[2:4] == (name, day)}
                    for name in ABC_CATALOG.names
                )
            )
        ]
        outcome = "initial" if not hwm else "incremental" if rows else "noop"
        outcomes.append((*run_key, hwm, len(rows), outcome))
        hwm_by_feed[run_key[0]] = max((row[2] for row in rows), default=hwm)
        appended += rows
    return sorted(appended), outcomes


def test_panel_contains_every_distinct_complete_combination(spark):
    panel_df = build_complete_panel(
        make_df(spark, OBSERVATIONS, example_snapshot()), ABC_CATALOG
    )
    assert collect_sorted(panel_df.drop(*RUN_KEY)) == COMPLETE_ROWS


def test_alignment_preserves_incomplete_dates(spark):
    aligned_df = align_series(
        make_df(spark, OBSERVATIONS, example_snapshot()), ABC_CATALOG
    )
    assert [
        row
        for row in collect_sorted(aligned_df.drop(*RUN_KEY))
        if row not in COMPLETE_ROWS
    ] == [
        (march(5), 843.0, None, 27500.0),
        (march(6), 844.0, 1005.0, None),
        (march(8), None, None, None),
    ]


@pytest.mark.parametrize("n_series", [1, 250])
def test_alignment_supports_any_number_of_series(spark, n_series):
    catalog = Catalog.of((f"code_{n}", f"s{n}") for n in range(n_series))
    observations_df = make_df(
        spark, OBSERVATIONS, make_snapshot(1, 2, [5], catalog.names)
    )
    assert collect_sorted(build_complete_panel(observations_df, catalog)) == [
        (1, 2, march(5), *[2.0] * n_series)
    ]


def make_conflicting_panel(spark, n_values: int):
    series_values = itertools.product(STANDARD_MEASURES, range(n_values))
    rows = [(1, 1, name, march(1), float(value), NOON) for name, value in series_values]
    return build_complete_panel(make_df(spark, OBSERVATIONS, rows), STANDARD_CATALOG)


def test_combinations_for_skewed_date_span_multiple_partitions(spark):
    panel_df = make_conflicting_panel(spark, 2)
    partition_sizes = [
        n for _, n in panel_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == panel_df.distinct().count() == 2**18
        and max(partition_sizes) < 2**18 / 3
    )


def test_number_copies_scales_to_billions_without_large_array(spark):
    assert len(number_copies(spark.range(1), lit(3 * 10**9), ["id"]).take(5)) == 5


def test_loads_only_dates_strictly_after_high_water_mark(spark):
    hwm_by_feed = {2: None, 3: march(1), 4: march(4), 5: march(7)}
    observations = [row for feed_id in range(1, 6) for row in example_snapshot(feed_id)]
    _, outcomes = load(
        spark, observations + make_snapshot(6, 1, [1], ["a"]), hwm_by_feed
    )
    assert [outcome[3:] for outcome in outcomes] == [
        (6, "initial"),
        (6, "initial"),
        (5, "incremental"),
        (4, "incremental"),
        (0, "noop"),
        (0, "initial"),
    ]


def test_skips_revisions_and_late_arriving_dates(spark):
    appended, _ = load(
        spark, make_snapshot(1, 1, [1, 3]) + make_snapshot(1, 2, [1, 2, 3, 4]), {}
    )
    assert [(row[1], row[2].day) for row in appended] == [(1, 1), (1, 3), (2, 4)]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(chance=st.randoms(use_true_random=True))
def test_batch_load_matches_sequential_reference(spark, chance):
    days = [None, *map(march, range(1, 7))]
    observations = [
        (*key, chance.choice([1.0, 1.0, 2.0, 3.0, math.inf, math.nan, None]), NOON)
        for key in itertools.product(
            range(15), range(-1, 4), [*ABC_CATALOG.names, "A"], days
        )
        for _ in range(chance.choice([0, 1, 1, 1, 3]))
    ]
    chance.shuffle(observations)
    hwm_by_feed = {feed_id: chance.choice(days) for feed_id in range(10)}
    assert load(spark, observations, hwm_by_feed) == reference_sequential_load(
        observations, hwm_by_feed
    )
