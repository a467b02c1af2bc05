"""Test nearest-neighbour search with adaptive dimension sampling against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from pleamar.llm.neighbours import SearchSettings, search, prune_candidate_pairs
from pleamar.llm.queries import nearest_embeddings
from pleamar.llm.vector_index import IndexSettings, VectorIndex, normalize_rows
from tests.llm.corpora import make_df

EMBEDDINGS = "vec_id long, embedding array<float>"


def compute_recall(neighbours, vectors, k):
    """Assert that neighbour scores, ranks and counts are correct, then return recall@k."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            n for n in np.lexsort((np.arange(len(scores)), -scores)) if n != query_id
        ]
        query_results = sorted(
            row[1:4] for row in neighbours if row.query_id == query_id
        )
        ids = sorted((vec_id for _, vec_id, _ in query_results), key=ranked_ids.index)
        assert query_results == [(rank, n, scores[n]) for rank, n in enumerate(ids, 1)]
        assert len(set(ids)) == k
        hits += [n in ids for n in ranked_ids[:k]]
    return np.mean(hits)


def test_job_meets_target_recall_with_exact_scores(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    neighbours = nearest_embeddings(spark, sample_dir).collect()
    assert (
        compute_recall(neighbours, np.array(table["embedding"].to_pylist()), 20) >= 0.9
    )
    assert neighbours[0].measured_recall >= 0.9


def test_handles_clustered_vectors_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(25, 40))[rng.integers(25, size=1500)]
    vectors += rng.normal(0, 0.3, vectors.shape)
    vectors = (
        (vectors * rng.uniform(0.5, 1.5, (1500, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS)
    index = VectorIndex.build(
        embeddings_df, IndexSettings(sample_rows=600, cell_rows=150)
    )
    result = search(
        index,
        embeddings_df.filter("vec_id % 20 = 0"),
        SearchSettings(k=10, lane_queries=8),
    )
    assert compute_recall(result.neighbours.collect(), vectors, 10) >= 0.9
    assert result.n_probes < len(index.layout.centroids) / 2
    cell_sizes = (
        index.lists.selectExpr("cell", "size(ids) AS n")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    assert sum(n for _, n in cell_sizes) == 1500 and max(n for _, n in cell_sizes) < 200


def test_hypothesis_test_prunes_distant_candidates_and_keeps_near_ones():
    rng = np.random.default_rng(1)
    points = normalize_rows(rng.normal(size=(2000, 64)))[0].astype(np.float32)
    blocks = np.split(points, 4, axis=1)
    distances = ((points[:50, None] - points) ** 2).sum(axis=2)
    left, right = prune_candidate_pairs(
        [b[:50] for b in blocks], blocks, np.full((50, 2000), 1.4), 3.0
    )
    assert (
        distances[left, right].max() <= 1.4001
        and len(left) >= 0.99 * (distances <= 1.4).sum()
    )
    # Within the radius, but all the distance is in the first block, so only the hypothesis test prunes it.
    skewed_blocks = np.split(np.eye(64, dtype=np.float32)[:2], 4, axis=1)
    assert prune_candidate_pairs(
        [b[:1] for b in skewed_blocks], skewed_blocks, np.full((1, 2), 2.5), 3.0
    )[1] == [0]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [2.0]),
        (11, [2.0]),
        (12, [2.0, 5.0]),
        (13, [-(2.0**100)]),
    ]
    embeddings_df = make_df(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, valid_rows[0], (None, [9.0, 9.0])],
        EMBEDDINGS,
    )
    neighbours_df = search(
        VectorIndex.build(embeddings_df), embeddings_df.filter("vec_id <= 10")
    ).neighbours
    assert sorted(neighbours_df.collect()) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, -(2.0**100)),
    ]


@pytest.mark.parametrize("indexed", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, indexed):
    index = VectorIndex.build(make_df(spark, indexed, EMBEDDINGS))
    assert search(index, make_df(spark, [(0, [1.0])], EMBEDDINGS)).neighbours.isEmpty()
