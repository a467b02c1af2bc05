"""Test that hot keys and large groups of duplicates are spread across tasks without data loss."""

import pytest
from pyspark.sql.functions import spark_partition_id

from pleamar.operators.alignment import join_series_pair
from pleamar.operators.ordering import range_partition_and_sort
from pleamar.operators.skew import salted_left_join, deduplicate_within_batches
from pleamar.schemas import OBSERVATIONS
from tests.made_up import make_df, march, make_snapshot, collect_sorted


@pytest.fixture
def session(spark):
    """Return a session with AQE coalescing of small shuffle partitions disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def partition_sizes(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_sort_spreads_duplicate_keys_across_partitions(session):
    duplicates = session.range(8000, numPartitions=8).selectExpr("id DIV 8000 AS key")
    sizes = partition_sizes(range_partition_and_sort(duplicates, "key"))
    assert sum(sizes) == 8000 and max(sizes) <= 3000


def test_salted_join_spreads_hot_key_across_partitions(session):
    df = session.range(8000).selectExpr("id DIV 7999 AS key", "id")
    lookup = make_df(session, "key bigint, label string", [(0, "hot")])
    joined = salted_left_join(df, lookup, "key", spread_by="id")
    assert collect_sorted(joined.groupBy("label").count()) == [(None, 1), ("hot", 7999)]
    assert max(partition_sizes(joined)) <= 3000


def test_many_to_many_join_spreads_output_across_partitions(session):
    duplicates = make_snapshot(1, 1, [1] * 701, ["a"]) + make_snapshot(
        1, 1, [1] * 503, ["b"]
    )
    pairs = join_series_pair(make_df(session, OBSERVATIONS, duplicates), "a", "b")
    sizes = partition_sizes(pairs)
    assert sum(sizes) == 701 * 503 and max(sizes) < sum(sizes) / 3
    assert collect_sorted(pairs.distinct()) == [(1, 1, march(1), 1.0, 1.0)]


def test_batch_deduplication_preserves_keys_and_reduces_duplicates(session):
    df = session.range(40_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS key", "id"
    )
    deduplicated = deduplicate_within_batches(df, ["key"]).collect()
    assert {row.key for row in deduplicated} == {None, 1, 2} and len(deduplicated) <= 12
