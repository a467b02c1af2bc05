"""Tests for the array and DataFrame helpers used by the corpus operators."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from pleamar.llm.batches import pack, slice_by_cost, segment_sums, unpack
from pleamar.llm.characters import CodePointBuffer
from pleamar.llm.components import connected_components
from pleamar.llm.frames import with_running_total


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@given(st.lists(st.integers(0, 30)))
def test_slice_by_cost_covers_every_item_once_within_budget(costs):
    chunks = [
        costs[chunk_slice] for chunk_slice in slice_by_cost(np.array(costs, int), 10)
    ]
    assert [cost for chunk in chunks for cost in chunk] == costs
    assert all(sum(chunk[1:]) < 10 for chunk in chunks)


@given(st.lists(st.lists(st.integers(-9, 9))))
def test_segment_sums_handles_empty_segments(segments):
    values = np.array([value for segment in segments for value in segment], int)
    lengths = np.array(list(map(len, segments)), int)
    assert segment_sums(values, lengths).tolist() == list(map(sum, segments))


def test_word_hashes_ignore_position_and_case():
    buffer = CodePointBuffer(["Ärger", "x", "äRGER", "ärgre", "ΟΔΟΣ", "οδος"])
    hashes = buffer.folded_hashes(buffer.starts[:-1], buffer.starts[1:] - 1)
    assert hashes[0] == hashes[2] and hashes[4] == hashes[5] and len(set(hashes)) == 4


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(5, 40))]
    edges += [(7, 50), (1, 1), (2, None)]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = dict.fromkeys(chain, 100) | dict.fromkeys([50, *range(5, 40)], 5)
    assert sorted(roots) == sorted(expected.items())


def test_running_totals_span_buckets_and_treat_null_as_a_group(spark):
    df = spark.range(40).selectExpr("nullif(id % 2, 0) AS side", "id")
    totals = with_running_total(
        df, "before", col("id"), "side", expr("id DIV 7"), ["id"]
    )
    expected = {row_id: sum(range(row_id % 2, row_id, 2)) for row_id in range(40)}
    assert dict(totals.select("id", "before").collect()) == expected
