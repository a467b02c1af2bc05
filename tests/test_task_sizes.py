"""Test that task count scales with panel size, keeping task size bounded and results unchanged."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract, spark_partition_id

from pleamar.catalog import STANDARD_MEASURES
from pleamar.jobs import discover_jobs
from pleamar.operators.points import series_points
from pleamar.operators.reshape import partition_for_cells
from tests.comparison import assert_matches_definition
from tests.made_up import make_df, march, collect_sorted, write_data_dir

JOBS = discover_jobs()
N_FEEDS, N_DAYS = 200, 24
N_CELLS = N_FEEDS * N_DAYS * len(STANDARD_MEASURES)
CELLS_PER_TASK = 5000


@pytest.fixture(scope="module")
def panel_dir(tmp_path_factory):
    """Write a panel of increasing series, each with a simulated decimal-point error on day 12."""
    values = {
        day: (100.0 + day) * (10 if day == 12 else 1) for day in range(1, N_DAYS + 1)
    }
    rows = [
        (feed_id, march(day), *[value + feed_id] * len(STANDARD_MEASURES))
        for feed_id in range(N_FEEDS)
        for day, value in values.items()
    ]
    return write_data_dir(tmp_path_factory.mktemp("panel"), panel_target=rows)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with far too few shuffle partitions for the panel."""
    monkeypatch.setattr("pleamar.operators.reshape.CELLS_PER_TASK", CELLS_PER_TASK)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def max_group_size(df, key) -> int:
    return df.groupBy(key).count().agg(F.max("count")).first()[0]


def test_long_table_write_limits_rows_per_task(session, panel_dir):
    long_df = JOBS["panel_to_long"](session, panel_dir)
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    assert max_group_size(long_df, task_id) <= 2 * CELLS_PER_TASK
    assert long_df.filter("n_rows = 1").count() == N_CELLS


@pytest.mark.parametrize("name", ["daily_changes", "rolling_statistics"])
def test_sort_limits_points_per_task(session, panel_dir, name):
    points = JOBS[name](session, panel_dir)
    assert max_group_size(points, spark_partition_id()) <= 2 * CELLS_PER_TASK
    assert_matches_definition(JOBS[name], session, panel_dir)


def test_spike_detection_limits_series_per_task(session, panel_dir):
    one_spike_per_series = JOBS["value_spikes"](session, panel_dir)
    assert (
        max_group_size(one_spike_per_series, spark_partition_id()) * N_DAYS
        <= 2 * CELLS_PER_TASK
    )
    assert_matches_definition(JOBS["value_spikes"], session, panel_dir)


def test_backtest_limits_cells_per_task(session, panel_dir, capsys):
    JOBS["forecast_backtest"](session, panel_dir).explain()
    (n_tasks,) = re.findall(
        r"hashpartitioning\(feed_id#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert N_CELLS / int(n_tasks) <= CELLS_PER_TASK
    assert_matches_definition(JOBS["forecast_backtest"], session, panel_dir)


@pytest.mark.parametrize(
    "name", ["rolling_statistics", "value_spikes", "forecast_backtest"]
)
def test_aggregation_limits_dates_per_task(
    session, panel_dir, name, monkeypatch, capsys
):
    monkeypatch.setattr("pleamar.operators.reshape.CELLS_PER_TASK", 100)
    JOBS[name](session, panel_dir).explain()
    n_tasks = re.findall(
        r"hashpartitioning\(feed_id#[^)]*, (\d+)\)", capsys.readouterr().out
    )
    assert N_FEEDS * N_DAYS / min(map(int, n_tasks)) <= 20


@pytest.mark.parametrize("direct", [False, True])
def test_skewed_date_is_spread_across_tasks_and_deduplicated(
    session, monkeypatch, direct
):
    shuffled_dfs = []

    def partition_spy(*args):
        shuffled_dfs.append(partition_for_cells(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr("pleamar.operators.points.partition_for_cells", partition_spy)
    skewed_df = session.range(40_000, numPartitions=40).selectExpr(
        "1L AS feed_id",
        "IF(id = 5, NULL, DATE '2024-03-01') AS fecha",
        "CASE id WHEN 5 THEN 9D WHEN 20000 THEN 2D WHEN 20001 THEN double('NaN') ELSE 1D END AS a",
        "IF(id = 39999, -3D, double('Infinity')) AS b",
        "double(NULL) AS c",
    )
    points = series_points(skewed_df, direct=direct)
    assert collect_sorted(points) == [(1, "a", march(1), 2.0), (1, "b", march(1), -3.0)]
    assert (
        max(max_group_size(df, spark_partition_id()) for df in shuffled_dfs) <= 12_000
    )


@pytest.mark.parametrize("crowded_feeds", [[], [1], [None], [None, 2]])
def test_only_skewed_feeds_are_shuffled_twice_and_edge_case_results_are_unchanged(
    session, monkeypatch, crowded_feeds
):
    shuffled_feed_ids = []

    def partition_spy(df, *args):
        shuffled_feed_ids.append({row.feed_id for row in df.collect()})
        return partition_for_cells(df, *args)

    monkeypatch.setattr("pleamar.operators.points.partition_for_cells", partition_spy)
    monkeypatch.setattr("pleamar.operators.reshape.CELLS_PER_TASK", 40)
    edge_cases = [(None, 9.0, 9.0), (march(1), 1.0, math.inf), (march(1), 2.0, -3.0)]
    edge_cases += [(march(2), math.nan, None)]
    feeds = [None, 1, 2]
    rows = [
        (feed_id, *row)
        for feed_id in feeds * 2 + crowded_feeds * 10
        for row in edge_cases
    ]
    panel = make_df(session, "feed_id bigint, fecha date, a double, b double", rows)
    points = series_points(panel, direct=True)
    expected_per_feed = [("a", march(1), 2.0), ("b", march(1), -3.0)]
    assert collect_sorted(points) == [
        (feed_id, *point) for feed_id in feeds for point in expected_per_feed
    ]
    assert shuffled_feed_ids[:-1] == ([{None, *crowded_feeds}] if crowded_feeds else [])
