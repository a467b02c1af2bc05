"""Tests that skewed keys are split across tasks, even with broadcast joins disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from pleamar.llm.components import _large_star
from pleamar.llm.frames import (
    prefilter_lowest_hashes,
    aggregate_for_skew_join,
    with_running_total,
)
from pleamar.llm.mixing import plan_mix, with_texts, word_count
from pleamar.llm.simhash import Pivots, find_spanning_edges


@pytest.fixture
def session(spark):
    """Return a session configured to plan small inputs as if they were large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def partition_sizes(df):
    """Count rows per partition, referencing every column so that no join is optimised away."""
    stats = df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash(*df.columns)))
    return [size for _, size, _ in stats.collect()]


def test_aggregate_join_splits_hot_key_across_tasks(session):
    df = session.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 99 = 0, id, 0) AS key", "id"
    )
    sizes = partition_sizes(
        df.join(aggregate_for_skew_join(df, "key", F.max("id").alias("last")), "key")
    )
    assert sum(sizes) == 40_000 and max(sizes) < 12_000


def test_large_star_splits_high_degree_node_across_tasks(session):
    nodes = session.range(1, 40_001, numPartitions=8)
    edges = nodes.selectExpr("id AS child", "IF(id % 99 = 1, id - 1, 1) AS parent")
    sizes = partition_sizes(_large_star(edges))
    assert sum(sizes) == 40_000 and max(sizes) < 12_000


def test_spanning_edges_split_hot_bucket_across_tasks(session):
    # These fingerprints differ in only one band, so they all share three buckets.
    fingerprints = [(int(f"{number:b}", 16),) for number in range(512)]
    edges = find_spanning_edges(
        session.createDataFrame(fingerprints, "fingerprint long"), Pivots(), 64
    )
    assert sum(size > 250 for size in partition_sizes(edges)) >= 6


def test_hash_prefilter_prunes_large_group_and_keeps_small_group(session):
    df = session.range(20_000).selectExpr("id < 30 AS is_rare", "xxhash64(id) AS draw")
    candidates = prefilter_lowest_hashes(df, "is_rare", 50).collect()
    expected = df.orderBy(desc("is_rare"), "draw").take(30 + 50)
    assert set(expected) <= set(candidates) and len(candidates) < 300


def test_null_id_rows_are_grouped_by_size_for_running_total_but_mixed_individually(
    spark, monkeypatch
):
    row_counts = []

    def running_total_spy(df, *args):
        row_counts.append(df.count())
        return with_running_total(df, *args)

    monkeypatch.setattr("pleamar.llm.mixing.with_running_total", running_total_spy)
    docs = spark.range(15_000).selectExpr(
        "bigint(NULL) AS doc_id", "'web' AS source", "id"
    )
    mix = plan_mix(docs, {"web": 1}, col("id") % 3)
    doc_counts = mix.documents.groupBy("size", "taken").count().collect()
    assert row_counts == [3] and sorted(doc_counts) == [
        (size, size, 5000) for size in range(3)
    ]


def test_text_join_splits_duplicate_rows_across_tasks(session, monkeypatch):
    monkeypatch.setattr("pleamar.llm.mixing.COPIES_PER_CHUNK", 100)
    rows = [(None, "web", "same")] * 6000 + [(n, "web", f"own{n}") for n in range(2000)]
    docs = session.createDataFrame(rows, "doc_id long, source string, text string")
    segments = with_texts(plan_mix(docs, {"web": 1}, word_count(col("text"))), docs)
    assert Counter(segments.select(docs.columns).collect()) == Counter(rows)
    assert max(partition_sizes(segments)) < 2000
