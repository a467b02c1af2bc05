"""Test apportionment against sequential seat allocation and check source mix invariants."""

from collections import Counter
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pleamar.llm.apportionment import allocate_capped_shares, sainte_lague
from pleamar.llm.mixing import MixSettings, plan_mix, with_texts, word_count
from pleamar.llm.queries import source_mix
from tests.llm.corpora import make_df, edge_case_rows, generate_text, sorted_tuples

DOC_SIZES = "doc_id long, source string, words long"


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), max_size=6),
    st.integers(0, 40),
)
def test_sainte_lague_assigns_each_seat_to_highest_quotient(parties, n_seats):
    seats = [0] * len(parties)
    for _ in range(n_seats):
        if eligible := [
            n for n, (votes, cap) in enumerate(parties) if votes and seats[n] < cap
        ]:
            seats[
                max(eligible, key=lambda n: Fraction(parties[n][0], 2 * seats[n] + 1))
            ] += 1
    votes, caps = np.array(parties, int).reshape(-1, 2).T
    assert sainte_lague(votes.astype(float), caps, n_seats).tolist() == seats


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    shares = allocate_capped_shares(
        np.array([5.0, 2, 1, 0]), np.array([10, 50, 999, 999]), 100
    )
    assert shares.tolist() == [10, 50, 40, 0]


def test_mix_is_proportional_evenly_sharded_and_deterministic(spark):
    rows = [(n, "hot" if n % 3 else None, n % 97) for n in range(600)]
    rows += [
        (1, "rare", 700),
        (1, "rare", 700),
        (None, "rare", None),
        (2, "unweighted", 500),
    ]
    weights = {"hot": 1, None: 2, "rare": 5}
    mix_settings = MixSettings(shard_blocks=100)
    mix = plan_mix(make_df(spark, rows, DOC_SIZES), weights, col("words"), mix_settings)
    documents = mix.documents.collect()
    pieces = mix.pieces.collect()

    total_words = sum(words or 0 for _, _, words in rows)
    remaining_words = total_words - 4200
    targets = {
        "rare": 4200,
        None: remaining_words * 2 / 3,
        "hot": remaining_words / 3,
        "unweighted": 0,
    }
    assert len(documents) == len(rows)
    assert {row.source: row.target for row in documents} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in documents if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = sum(row.taken for row in source_rows) // source_rows[0].source_size
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )

    position_counts = Counter(
        (p.shard, p.slot, p.position + offset)
        for p in pieces
        for offset in range(p.end - p.start)
    )
    n_slots = sum(-(-round(target) // mix.block_tokens) for target in targets.values())
    slots = [divmod(slot, 100) for slot in range(n_slots)]
    lengths = dict.fromkeys(slots, mix.block_tokens)
    for source, target in targets.items():
        if remainder := round(target) % mix.block_tokens:
            lengths[max((p.shard, p.slot) for p in pieces if p.source == source)] = (
                remainder
            )
    assert position_counts == Counter(
        (*slot, position) for slot in slots for position in range(lengths[slot])
    )
    for shard, source, quota in mix.quotas.collect():
        assert quota == len(
            {p.slot for p in pieces if (p.shard, p.source) == (shard, source)}
        )
        assert (
            shard == slots[-1][0]
            or abs(quota - 100 * targets[source] / total_words) < 2
        )

    reordered_df = make_df(spark, rows[::-1], DOC_SIZES).repartition(5)
    rerun_mix = plan_mix(reordered_df, weights, col("words"), mix_settings)
    assert sorted_tuples(rerun_mix.pieces.collect()) == sorted_tuples(pieces)
    reseeded_mix = plan_mix(
        make_df(spark, rows, DOC_SIZES), weights, col("words"), MixSettings(seed=1)
    )
    assert sorted_tuples(reseeded_mix.documents.collect()) != sorted_tuples(documents)


def test_small_sources_reach_targets_under_extreme_skew(spark):
    small_source_rows = [
        (1, "word", 1),
        (2, "note", 250),
        (3, "note", 350),
        (4, None, 1000),
    ]
    rows = small_source_rows + [(n, "web", 10_000_000) for n in range(100, 310)]
    weights = dict.fromkeys(["word", "note", None, "web"], 1)
    mix = plan_mix(make_df(spark, rows, DOC_SIZES), weights, col("words"))
    tokens_by_source = dict(mix.documents.groupBy("source").sum("taken").collect())
    assert mix.block_tokens == 2048
    assert tokens_by_source == {
        "word": 3,
        "note": 1800,
        None: 3000,
        "web": 2_100_000_000 - 2 * 1601,
    }
    assert mix.pieces.agg(F.max("epoch")).first()[0] == 2


def test_partial_block_never_duplicates_tokens_within_an_epoch(spark):
    cases = [
        (size, target)
        for size in (1, 5, 8, 13, 29)
        for target in range(1, 3 * size + 1)
    ]
    weights = {f"{size}:{target}": target for size, target in cases}
    rows = [(1, f"{size}:{target}", size // 3) for size, target in cases]
    rows += [(2, f"{size}:{target}", size - size // 3) for size, target in cases]

    class FixedBlockSettings(MixSettings):
        def block_tokens(self, targets):
            return 8

    mix_settings = FixedBlockSettings(
        sum(weights.values()) / sum(size for size, _ in cases), shard_blocks=50
    )
    tokens_by_source = {source: [] for source in weights}
    for p in plan_mix(
        make_df(spark, rows, DOC_SIZES), weights, col("words"), mix_settings
    ).pieces.collect():
        tokens_by_source[p.source] += [
            (p.epoch, p.offset + token) for token in range(p.start, p.end)
        ]
        assert p.start < p.end
    for (size, target), tokens in zip(cases, tokens_by_source.values()):
        assert len(set(tokens)) == target
        assert sorted(epoch for epoch, _ in tokens) == [
            token // size for token in range(target)
        ]


def test_job_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ["B", "a", "é", "\uff5e", "𐐀", None]
    rows = [(n, generate_text(n, 100), sources[n % 6]) for n in range(48)]
    make_df(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    totals_df = (
        source_mix(spark, str(tmp_path))
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    expected = [(s, 800, 300.0 * w, 300 * w) for s, w in zip(sources, [5, 2, 1] * 2)]
    assert sorted_tuples(totals_df.collect()) == sorted_tuples(expected)


def test_edge_case_texts_have_correct_word_counts_and_round_trip(spark):
    docs_df = make_df(spark, edge_case_rows()).withColumn("source", lit("only"))
    mix_settings = MixSettings(budget=1.01, max_block_tokens=16)
    mix = plan_mix(docs_df, {"only": 1}, word_count(col("text")), mix_settings)
    expected_sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    ]
    assert sorted_tuples(
        mix.documents.select("doc_id", "size").collect()
    ) == sorted_tuples(expected_sizes)
    pieces = (
        with_texts(mix, docs_df)
        .filter("epoch = 0")
        .orderBy("offset", "start")
        .collect()
    )
    pieces_by_doc = groupby(pieces, lambda piece: (piece.offset, piece.doc_id))
    reconstructed = [
        (doc_id, "".join(piece.text for piece in group))
        for (_, doc_id), group in pieces_by_doc
    ]
    assert sorted_tuples(reconstructed) == sorted_tuples(edge_case_rows()[3:])


@pytest.mark.parametrize("rows", [[], [(1, "empty", 0)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = plan_mix(make_df(spark, rows, DOC_SIZES), {"empty": 1}, col("words"))
    assert [row.taken for row in mix.documents.collect()] == [0] * len(rows)
    assert mix.pieces.isEmpty()
