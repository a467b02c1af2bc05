"""Test data quality checks with no exact SQL equivalent: approximations and overflowing counts."""

import numpy as np

from pleamar.catalog import STANDARD_CATALOG, STANDARD_MEASURES
from pleamar.quality import queries
from pleamar.quality.snapshots import conflicting_values
from pleamar.schemas import OBSERVATIONS
from tests.comparison import run_sql
from tests.made_up import NOON, make_df, march, collect_sorted

CATALOG_ROWS = (
    "observations SEMI JOIN series_catalog USING (serie) WHERE fecha IS NOT NULL"
)


def test_approx_quantiles_are_within_rank_tolerance(
    spark, larger_sample_dir, awkward_dir
):
    exact_sql = f"""
        SELECT serie, date_trunc('month', fecha)::DATE AS month,
            list(valor ORDER BY valor) AS sorted
        FROM {CATALOG_ROWS} AND isfinite(valor) GROUP BY ALL ORDER BY serie, month"""
    for data_dir in (larger_sample_dir, awkward_dir):
        exact = run_sql(exact_sql, data_dir).to_pylist()
        estimated = collect_sorted(queries.approx_value_quantiles(spark, data_dir))
        for (serie, month, n_values, *estimates), group in zip(
            estimated, exact, strict=True
        ):
            assert (serie, month) == (group["serie"], group["month"])
            assert n_values == len(group["sorted"])
            assert estimates == sorted(estimates)
            for probability, estimate in zip((0.01, 0.5, 0.99), estimates):
                ranks = np.flatnonzero(np.array(group["sorted"]) == estimate) + 1
                assert (
                    np.abs(ranks - probability * n_values).min() <= 0.002 * n_values + 1
                )


def test_approx_distinct_counts_are_within_tolerance(
    spark, larger_sample_dir, awkward_dir
):
    exact_sql = f"""
        SELECT serie, fetched_at::DATE AS day, count(*) AS n_rows, count(DISTINCT (feed_id, fecha))
        FROM {CATALOG_ROWS} AND NOT isnan(valor)
        GROUP BY GROUPING SETS ((serie, day), (serie)) ORDER BY serie, day NULLS FIRST"""
    for data_dir in (larger_sample_dir, awkward_dir):
        exact = [
            tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
        ]
        estimated = collect_sorted(queries.approx_distinct_points(spark, data_dir))
        for (*key, estimate), (*exact_key, n_points) in zip(
            estimated, exact, strict=True
        ):
            assert key == exact_key
            assert abs(estimate - n_points) <= 2 + 0.05 * n_points


def test_row_count_is_null_on_bigint_overflow_unless_a_series_is_missing(spark):
    cases = [
        (STANDARD_MEASURES, 11),
        (STANDARD_MEASURES, 12),
        (STANDARD_MEASURES[1:], 20),
    ]
    rows = [
        (1, 1, name, march(day), float(value), NOON)
        for day, (names, n_values) in enumerate(cases, start=1)
        for name in names
        for value in range(n_values)
    ]
    conflicts = conflicting_values(make_df(spark, OBSERVATIONS, rows), STANDARD_CATALOG)
    counts = collect_sorted(conflicts.select("fecha", "panel_rows").distinct())
    assert counts == [(march(1), 11**18), (march(2), None), (march(3), 0)]
