"""Validate models against brute-force solutions on small data and simulated or held-out ground truth."""

import math
from datetime import date
from functools import cache
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from pleamar.catalog import STANDARD_MEASURES
from pleamar.models import queries, regimes
from pleamar.models.nowcast import RandomWalk, nowcast_incomplete_rows
from pleamar.models.parallel_rate import FEATURES, NextMoveModel
from pleamar.models.regimes import RegimeModel
from pleamar.models.revision_risk import RevisionRiskModel, build_revision_examples
from pleamar.models.segments import detect_level_segments
from pleamar.models.smoothing import hodrick_prescott
from pleamar.models.volatility import (
    MARKET_MEASURES,
    forecast_volatility,
    compute_log_returns,
)
from pleamar.operators.points import daily_values, series_arrays, series_points
from pleamar.schemas import OBSERVATIONS, panel_schema
from pleamar.workspace import Workspace
from tests.comparison import run_sql
from tests.made_up import (
    ABC_CATALOG,
    NOON,
    make_df,
    march,
    collect_sorted,
    write_data_dir,
)

MEASURES = list(STANDARD_MEASURES)


def one_series_per_feed(spark, series):
    rows = [
        (feed_id, march(day), value)
        for feed_id, values in enumerate(series)
        for day, value in enumerate([*values, math.nan, None])
    ]
    return make_df(spark, panel_schema(["a"]), rows)


def clipped_relative_changes(data_dir: str) -> dict[str, pd.Series]:
    """Return each measure's clipped relative changes by feed and date, with NaN where undefined."""
    panel = pd.read_parquet(f"{data_dir}/panel_target.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    values = panel.groupby(["feed_id", "fecha"]).max()
    changes = {}
    for name in MEASURES:
        points = values[name].dropna()
        previous = points.groupby("feed_id").shift().replace(0, np.nan)
        changes[name] = ((points - previous) / previous.abs()).clip(-0.1, 0.1)
    return changes


def test_hodrick_prescott_trend_matches_dense_solution(spark):
    rng = np.random.default_rng(0)
    series = [
        1e6 * rng.normal(size=n).cumsum() for n in (1, 2, 3, 4, 5, 7, 40, 63, 300)
    ]
    decomposition = hodrick_prescott(
        series_arrays(one_series_per_feed(spark, series)), 10_000
    ).toPandas()
    for feed_id, values in enumerate(series):
        actual = decomposition[decomposition.feed_id == feed_id].sort_values("fecha")
        second_differences = np.diff(np.eye(len(values)), 2, axis=0)
        system = (
            np.eye(len(values)) + 10_000 * second_differences.T @ second_differences
        )
        np.testing.assert_allclose(
            actual.trend, np.linalg.solve(system, values), atol=1e-2
        )
        np.testing.assert_allclose(actual.trend + actual.cyclical, values)


def test_segmentation_minimizes_cost(spark):
    rng = np.random.default_rng(1)
    series = [[0.1] * 23, [1.0] * 4]
    for n in (5, 9, 10, 17, 31, 60):
        series.append(
            1e6 + np.repeat(rng.normal(size=n) * 9, 7)[:n] + rng.normal(size=n)
        )
    segments = detect_level_segments(
        series_arrays(one_series_per_feed(spark, series)), 5
    ).toPandas()
    assert segments[segments.feed_id < 2].n_points.tolist() == [23]
    for feed_id, values in enumerate(series[2:], start=2):
        actual = segments[segments.feed_id == feed_id].sort_values("segment_no")
        segment_values = np.split(values, actual.n_points.cumsum()[:-1])
        assert actual.segment_no.tolist() == list(range(1, len(actual) + 1))
        assert actual.n_points.min() >= 5 and actual.n_points.sum() == len(values)
        np.testing.assert_allclose(
            actual.mean_valor, [segment.mean() for segment in segment_values]
        )
        cost = sum(segment_cost(segment, values) for segment in segment_values)
        assert cost == pytest.approx(optimal_segmentation_cost(values))


def segment_cost(segment: np.ndarray, values: np.ndarray) -> float:
    return len(segment) * segment.var() + np.log(len(values)) * values.var()


def optimal_segmentation_cost(values: np.ndarray) -> float:
    @cache
    def min_cost_from(start: int) -> float:
        ends = range(start + 5, len(values) + 1)
        costs = [
            segment_cost(values[start:end], values) + min_cost_from(end) for end in ends
        ]
        return min(costs, default=0 if start == len(values) else math.inf)

    return min_cost_from(0)


def test_factor_loadings_match_correlation_matrix_eigenvectors(
    spark, sample_dir, awkward_dir
):
    for data_dir in (sample_dir, awkward_dir):
        changes = pd.DataFrame(clipped_relative_changes(data_dir)).dropna()
        eigenvalues, eigenvectors = np.linalg.eigh(changes.corr())
        loadings = queries.panel_factors(spark, data_dir).toPandas()
        factors = loadings.set_index(["component", "serie"])
        assert len(factors) == 3 * len(MEASURES)
        for component in (1, 2, 3):
            actual = factors.loc[component].loc[MEASURES]
            expected = eigenvectors[:, -component]
            expected = expected * np.sign(max(expected, key=abs))
            np.testing.assert_allclose(actual.loading, expected, atol=1e-8)
            np.testing.assert_allclose(
                actual.explained_share, eigenvalues[-component] / 18
            )


def test_factors_are_empty_when_a_measure_has_constant_relative_change(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(1, march(day), 2.0**day, *rng.uniform(99, 101, 17)) for day in range(30)]
    assert queries.panel_factors(
        spark, write_data_dir(tmp_path, panel_target=rows)
    ).isEmpty()


def test_next_move_model_matches_least_squares_fit_on_training_data(
    spark, sample_dir, awkward_dir, home
):
    for data_dir in (sample_dir, awkward_dir):
        changes = clipped_relative_changes(data_dir)
        rate_changes = changes["dolar_paralelo"].to_frame("actual")
        rate_changes["known_on"] = rate_changes.index.get_level_values("fecha")
        labels = rate_changes.groupby("feed_id").shift(-1)
        examples = pd.DataFrame(changes)[FEATURES].assign(one=1.0).join(labels).dropna()
        is_train = examples.known_on < date(2024, 2, 1)
        features = examples[[*FEATURES, "one"]]
        weights = np.linalg.lstsq(features[is_train], examples.actual[is_train])[0]

        scored = queries.parallel_rate_model(spark, data_dir, home.path).toPandas()
        scored = scored.set_index(["feed_id", "fecha"]).sort_index()
        assert scored.index.equals(examples[~is_train].index)
        np.testing.assert_allclose(scored.actual, examples.actual[~is_train])
        np.testing.assert_allclose(
            scored.predicted, features[~is_train] @ weights, atol=1e-10
        )
        saved_model = NextMoveModel.load(home / "parallel_rate_model")
        assert [*saved_model.weights.values(), saved_model.intercept] == pytest.approx(
            weights
        )


def test_predictions_are_null_without_training_data(spark, awkward_dir):
    scored = queries.parallel_rate_model(spark, awkward_dir, cutoff=date(2000, 1, 1))
    assert collect_sorted(scored.select("predicted").distinct()) == [(None,)]


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        len(points[labels == k]) * points[labels == k].var(0).sum() for k in set(labels)
    )


def random_init_kmeans_cost(points: np.ndarray, rng) -> float:
    centroids = rng.choice(points, 3, replace=False)
    for _ in range(200):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return within_cluster_sum_of_squares(points, labels)


def test_regime_clustering_cost_is_near_best_of_kmeans_restarts(
    spark, larger_sample_dir, awkward_dir, home
):
    rng = np.random.default_rng(3)
    for data_dir in (larger_sample_dir, awkward_dir):
        changes = clipped_relative_changes(data_dir)["dolar_paralelo"].reset_index(
            name="move"
        )
        by_month = changes.groupby(
            ["feed_id", changes.fecha.map(lambda day: day.replace(day=1))]
        ).move
        features = by_month.agg(["mean", "std"])[by_month.count() >= 5].to_numpy()
        result = queries.market_regimes(spark, data_dir, home.path)
        actual = result.toPandas().sort_values(["feed_id", "month_start"])
        np.testing.assert_allclose(
            actual[["drift", "volatility"]], features, atol=1e-12
        )

        points = (features - features.mean(axis=0)) / features.std(axis=0)
        best_cost = min(random_init_kmeans_cost(points, rng) for _ in range(20))
        assert (
            within_cluster_sum_of_squares(points, actual.regime.to_numpy())
            <= 1.02 * best_cost
        )
        assert actual.groupby(
            "regime"
        ).volatility.mean().sort_values().index.tolist() == [1, 2, 3]
        saved_model = RegimeModel.load(home / "regime_model")
        assert result.where(saved_model.regime() != col("regime")).isEmpty()


@pytest.mark.parametrize(
    "months",
    [
        [(0.1, 0.3, 1)] * 3,
        [(0.1, 0.3, 1), (0.1, 0.3, 1), (0.2, 0.3, 2)],
        [(0.0, 0.01, 1), (0.0, 0.0100001, 2), (0.0, 0.09, 3)],
    ],
    ids=["all alike", "two kinds", "two kinds almost alike"],
)
def test_regime_count_is_reduced_only_with_too_few_distinct_points(spark, months):
    df = make_df(spark, "drift double, volatility double, regime int", months)
    assert (
        collect_sorted(df.withColumn("regime", RegimeModel.fit(df, 3).regime()))
        == months
    )


def test_regime_centroids_converge_from_poor_initialization(spark, monkeypatch):
    groups_spy = Mock(wraps=regimes._groups)
    monkeypatch.setattr(regimes, "_groups", groups_spy)
    points = spark.range(1000, numPartitions=1).selectExpr("double(id) AS x", "0D AS y")
    centroids = regimes._refine_centroids(
        points, [[float(n), 0.0] for n in range(8)], 8
    )
    assert (
        groups_spy.call_count > 50
        and regimes._refine_centroids(points, centroids, 8) == centroids
    )


def test_revision_risk_outperforms_per_series_base_rate(spark, larger_sample_dir, home):
    examples = run_sql(
        """
        SELECT feed_id, serie, fecha, arg_min(valor, run_id) <> arg_max(valor, run_id) AS truth
        FROM (SELECT feed_id, serie, fecha, run_id, max(valor) AS valor
              FROM observations SEMI JOIN series_catalog USING (serie)
              WHERE fecha IS NOT NULL AND isfinite(valor) GROUP BY ALL)
        GROUP BY ALL HAVING count(*) > 1""",
        larger_sample_dir,
    ).to_pandas()
    is_train = examples.fecha < march(20)
    train_labels = examples[is_train].groupby("serie").truth
    scored = queries.revision_risk_model(spark, larger_sample_dir, home.path).toPandas()
    held_out = examples[~is_train].merge(scored, how="outer")

    def log_loss(risk: pd.Series) -> float:
        return -np.log(risk.where(held_out.truth, 1 - risk)).mean()

    assert held_out.truth.equals(held_out.revised)
    assert held_out.risk.between(0, 1, inclusive="neither").all()
    base_rate = held_out.serie.map(
        (train_labels.sum() + 1) / (train_labels.count() + 2)
    )
    assert log_loss(held_out.risk) < 0.95 * log_loss(base_rate)
    saved_model = RevisionRiskModel.load(home / "revision_risk_model")
    assert saved_model.age_effects[3] > saved_model.age_effects[-1]


def test_point_age_is_computed_from_first_run(spark):
    earlier = NOON.replace(day=29)
    rows = [(1, 1, "a", march(28), 1.0, NOON), (1, 2, "a", march(28), 2.0, earlier)]
    examples = build_revision_examples(make_df(spark, OBSERVATIONS, rows), ABC_CATALOG)
    assert collect_sorted(examples) == [(1, "a", march(28), 3, True)]


def test_revision_model_has_no_label_leakage(spark, awkward_dir):
    scored = queries.revision_risk_model(spark, awkward_dir, cutoff=date(2000, 1, 1))
    assert collect_sorted(scored.select("risk").distinct()) == [(pytest.approx(0.5),)]


def simulate_garch(
    rng, n_days: int, alpha: float, beta: float
) -> tuple[np.ndarray, float]:
    """Return GARCH(1,1) prices with 1% long-run volatility, and the true next-day volatility."""
    variance, returns = 1e-4, []
    for shock in rng.normal(size=n_days):
        returns.append(math.sqrt(variance) * shock)
        variance = (
            (1 - alpha - beta) * 1e-4 + alpha * returns[-1] ** 2 + beta * variance
        )
    return 100 * np.exp(np.cumsum(returns)), math.sqrt(variance)


def fit_volatility(spark, series) -> pd.DataFrame:
    returns = compute_log_returns(series_points(one_series_per_feed(spark, series)))
    return forecast_volatility(returns, 0.99).toPandas().sort_values("feed_id")


def test_volatility_model_recovers_simulated_garch_parameters(spark):
    rng = np.random.default_rng(4)
    prices, true_volatility = zip(
        *(simulate_garch(rng, 1100 + 40 * n, 0.12, 0.83) for n in range(20))
    )
    for series in prices:
        series[500] *= 10
    fits = fit_volatility(spark, prices)
    assert fits.alpha.median() == pytest.approx(0.12, abs=0.02)
    assert fits.beta.median() == pytest.approx(0.83, abs=0.03)
    error = (fits.next_volatility - true_volatility).abs().mean()
    assert error < 0.3 * (fits.long_run_volatility - true_volatility).abs().mean()
    np.testing.assert_allclose(
        fits.value_at_risk, 2.326 * fits.next_volatility, rtol=0.05
    )


def test_volatility_forecast_outperforms_constant_baseline_on_held_out_days(
    spark, larger_sample_dir
):
    panel = Workspace(spark, larger_sample_dir).panel()
    points = series_points(panel, ["dolar_paralelo", "merval"])
    expanding_windows = (
        compute_log_returns(points)
        .selectExpr("*", "posexplode(returns) AS (n_returns, outcome)")
        .where("n_returns >= 20")
        .withColumn("returns", F.slice("returns", 1, "n_returns"))
    )
    scored = forecast_volatility(expanding_windows, 0.99).join(
        expanding_windows, ["feed_id", "serie", "n_returns"]
    )
    deviance_sql = "avg(2 * ln({0}) + pow(outcome / {0}, 2))"
    model_deviance, baseline_deviance = scored.selectExpr(
        deviance_sql.format("next_volatility"),
        deviance_sql.format("long_run_volatility"),
    ).first()
    assert model_deviance < baseline_deviance


def test_volatility_reacts_to_shock_in_short_series_and_is_zero_for_pegged_series(
    spark,
):
    short, pegged = fit_volatility(
        spark, [[100, 101, 100, 120], [5.0] * 40, [7.0]]
    ).itertuples()
    assert short.alpha == pytest.approx(0.1, abs=0.03)
    assert short.next_volatility > short.long_run_volatility
    assert (pegged.n_returns, pegged.next_volatility, pegged.value_at_risk) == (
        39,
        0,
        0,
    )


def test_nowcast_outperforms_forward_fill_on_masked_values(spark, larger_sample_dir):
    masked_columns = [
        "brecha_dolar_oficial_paralelo",
        "base_monetaria",
        "depositos",
        "merval",
    ]
    panel = Workspace(spark, larger_sample_dir).panel()
    cutoff = date(2024, 2, 20)
    loaded = panel.where(col("fecha") <= cutoff)
    held_out = daily_values(panel.where(datediff("fecha", lit(cutoff)).between(1, 3)))
    published = held_out.withColumns(
        dict.fromkeys(masked_columns, lit(None).cast("double"))
    )
    nowcast = nowcast_incomplete_rows(
        published, loaded, RandomWalk.fit(loaded)
    ).toPandas()

    nowcast = nowcast.set_index(["feed_id", "fecha"]).sort_index()
    expected = held_out.toPandas().set_index(["feed_id", "fecha"]).sort_index()
    last_values = (
        daily_values(loaded).toPandas().sort_values("fecha").groupby("feed_id").last()
    )
    assert nowcast.index.equals(expected.index)
    assert nowcast.prestamos[expected.prestamos.notna()].equals(
        expected.prestamos.dropna()
    )
    for name in masked_columns:
        error, naive_error = (
            (x[name] - expected[name]).abs().median() for x in (nowcast, last_values)
        )
        assert error < 0.5 * naive_error, name


def test_nowcast_skips_loaded_dates_and_ignores_outlier(spark):
    covariance = [[1e-4, 1e-4, 0], [1e-4, 1e-4, 0], [0, 0, 1e-4]]
    loaded = [(1, march(day), 100.0, 50.0, 7.0) for day in (4, 5, 6, 30)]
    published = [
        (1, march(5), 100.0, None, None),
        (1, march(7), 110.0, None, 70.0),
        (1, march(8), 121.0, None, None),
        (2, march(8), 5.0, None, None),
    ]
    nowcast = nowcast_incomplete_rows(
        make_df(spark, panel_schema("abc"), published),
        make_df(spark, panel_schema("abc"), loaded),
        RandomWalk(["a", "b", "c"], [0.0] * 3, covariance),
    )
    rounded = nowcast.withColumns({name: F.round(name, 2) for name in "abc"})
    assert collect_sorted(rounded) == [
        (1, march(7), 110.0, 55.0, 70.0, 1, "b"),
        (1, march(8), 121.0, 60.5, 7.0, 2, "b,c"),
        (2, march(8), 5.0, None, None, 0, ""),
    ]


def write_series_data_dir(tmp_path, values, **tables) -> str:
    """Write a single-feed data directory where every series has `values` on consecutive days."""
    rows = [
        (1, march(day), *[float(value)] * len(MEASURES))
        for day, value in enumerate(values)
    ]
    return write_data_dir(tmp_path, panel_target=rows, **tables)


@pytest.mark.parametrize(
    "values, expected", [([100] * 4 + [300] * 7, 300), ([100] * 10 + [1000], 100)]
)
def test_nowcast_job_tracks_level_shift_but_ignores_outlier(
    spark, tmp_path, values, expected
):
    published = [
        (1, 1, name, march(day), 7.0, NOON)
        for name in MEASURES[1:]
        for day in range(12)
    ]
    published += [
        (1, 1, MEASURES[0], march(day), float(v), NOON) for day, v in enumerate(values)
    ]
    data_dir = write_data_dir(tmp_path, observations=published)
    (row,) = queries.nowcast_missing_values(spark, data_dir).collect()
    assert (row.estimated_series, row[MEASURES[0]]) == (
        MEASURES[0],
        pytest.approx(expected, 1e-3),
    )


def test_volatility_job_fits_every_market_series(spark, tmp_path):
    fits = queries.volatility_model(
        spark, write_series_data_dir(tmp_path, [100, 101, 100, 120])
    )
    assert sorted(row.serie for row in fits.collect()) == sorted(MARKET_MEASURES)
    assert fits.where("n_returns = 3 AND alpha > 0 AND value_at_risk > 0").count() == 4


def test_trend_job_returns_zero_cycle_for_linear_series(spark, tmp_path):
    decomposition = queries.trend_cycle_split(
        spark, write_series_data_dir(tmp_path, range(9))
    ).toPandas()
    assert len(decomposition) == 9 * len(MEASURES)
    np.testing.assert_allclose(decomposition.cyclical, 0, atol=1e-8)


def test_level_shift_job_detects_change_point_in_each_rate(spark, tmp_path):
    segments = queries.rate_level_shifts(
        spark, write_series_data_dir(tmp_path, [40] * 8 + [75] * 8)
    )
    assert (
        sum(march(8) in tuple(row) for row in segments.collect())
        == 3
        == segments.count() / 2
    )
