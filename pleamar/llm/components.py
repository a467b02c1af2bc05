"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, followed by a join that
adaptive query execution splits for skewed nodes. No step collects a node's edges or increases the
edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pleamar.llm.frames import aggregate_for_skew_join
from pleamar.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two columns, one per endpoint. Duplicate edges, self-loops and null endpoints
    are ignored.
    """
    endpoint_cols = raw_edges.columns
    oriented = raw_edges.select(
        greatest(*endpoint_cols).alias("child"), least(*endpoint_cols).alias("parent")
    )
    edges = materialize(oriented.filter("child != parent").distinct(), "links").rows
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "links").rows
    roots = edges.select("parent").distinct().select("parent", "parent")
    return edges.union(roots).toDF("node", "root")


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(
        edges, "child", F.min("parent").alias("lowest")
    ).withColumnRenamed("child", join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = edges.join(_get_min_parents(edges, "child"), "child")
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return joined.select(
        new_child.alias("child"), col("lowest").alias("parent")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, the one to its parent."""
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
