"""Maximum inner product search with adaptive dimension sampling (after Gao and Long, 2023).

A query probes the inverted lists with the nearest centroids. To enter its top k, a normalised
candidate must lie within a radius of the normalised query, derived from the two norms and the
current k-th best score. The distance is accumulated one column block at a time. After each block, a
hypothesis test prunes candidates that are unlikely to lie within the radius. The remaining
candidates are scored exactly.

A query first searches the cell of its nearest list, then uses the k-th best score from that cell as
the pruning threshold in its other cells. Queries are shuffled to the cells in salted buckets
(``lane``) of bounded size, and are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from pleamar.llm.batches import to_list_array, expand_ranges, slice_by_cost
from pleamar.llm.frames import hash_sample, broadcast_if_small
from pleamar.llm.vector_index import (
    PAIRS_PER_BATCH,
    IndexLayout,
    InvertedList,
    VectorIndex,
    normalize_rows,
    filter_valid_vectors,
)
from pleamar.scratch import materialize

# Allows for float32 rounding in the normalised vectors, so that exact ties are not pruned.
_PRUNING_TOLERANCE = 1e-4
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings that trade search cost against recall.

    ``sample_queries`` queries are searched by brute force to get ground truth. Half are used to
    tune the number of probes for ``aimed_recall``. The rest measure recall, and the probe count
    doubles while recall is below ``min_recall``. ``significance`` is the pruning threshold in
    standard deviations.
    """

    k: int = 20
    aimed_recall: float = 0.97
    min_recall: float = 0.93
    sample_queries: int = 400
    significance: float = 3.0
    lane_queries: int = 4096


@dataclass(frozen=True)
class SearchResult:
    """``neighbours`` (``query_id``, ``rank``, ``vec_id``, ``score``), probe count and recall."""

    neighbours: DataFrame
    n_probes: int
    recall: float


def search(
    index: VectorIndex, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> SearchResult:
    """Find up to ``k`` approximate nearest neighbours per query, excluding the query's own id.

    Scores are inner products of the original vectors in double precision, with ties broken by the
    smaller id. Only vectors that pass ``filter_valid_vectors`` are used, and shorter vectors are
    treated as zero-padded. Each id identifies one vector, and repeated rows are deduplicated. The
    result is empty if there are no queries or no candidates. Columns other than ``vec_id`` and
    ``embedding`` are ignored.
    """
    layout, k = index.layout, settings.k
    truncated = queries.withColumn(
        "embedding", F.slice("embedding", 1, len(layout.rotation))
    )
    valid_queries = filter_valid_vectors(truncated).groupBy(
        col("vec_id").alias("query_id")
    )
    valid_queries = valid_queries.agg(F.min("vector").alias("vector")).filter(
        lit(len(layout.centroids) > 0)
    )
    valid_queries = materialize(valid_queries, "queries")
    sample = hash_sample(
        valid_queries.rows, "query_id", settings.sample_queries, valid_queries.n_rows
    ).toArrow()
    ground_truth = materialize(
        find_exact_neighbours(index, sample, k), "true-neighbours"
    )
    n_tuning = len(sample) // 2
    n_probes = _estimate_n_probes(
        index,
        sample[:n_tuning],
        broadcast_if_small(ground_truth, 48),
        settings.aimed_recall,
    )
    expected = ground_truth.rows.filter(
        col("query_id").isin(sample["query_id"][n_tuning:].to_pylist())
    )
    n_expected = expected.count()
    while True:
        neighbours = materialize(
            scan(index, valid_queries.rows, n_probes, settings), "neighbours"
        ).rows
        n_hits = neighbours.join(
            broadcast(expected), ["query_id", "vec_id"], "left_semi"
        ).count()
        recall = n_hits / n_expected if n_expected else 1.0
        if recall >= settings.min_recall or n_probes >= len(layout.centroids):
            return SearchResult(neighbours, n_probes, recall)
        n_probes = min(2 * n_probes, len(layout.centroids))


def scan(
    index: VectorIndex, queries: DataFrame, n_probes: int, settings: SearchSettings
) -> DataFrame:
    """Return ranked neighbours for each query (``query_id``, ``vector``) from its nearest lists.

    A query probes ``n_probes`` lists, or more if those hold too few vectors to fill its top k.
    """
    layout = index.layout

    def route_batch(vectors: pa.Array) -> pa.Array:
        chunks = (
            layout.matrix(vectors[rows]) for rows in layout.row_slabs(len(vectors))
        )
        return pa.concat_arrays(
            [_route_queries(chunk, layout, n_probes, settings.k) for chunk in chunks]
        )

    routes = arrow_udf(route_batch, "reach double, home long, cells array<long>")(
        "vector"
    )
    routed = queries.withColumn("route", routes).select("query_id", "vector", "route.*")
    routed = materialize(routed, "query-routes").rows
    initial_probes = routed.withColumns(
        {"cell": col("home"), "floor": lit(None).cast("double")}
    )
    initial_candidates = materialize(
        _search_cells(index, initial_probes, settings), "first-neighbours"
    ).rows
    score_threshold = when(count("*") >= settings.k, F.min("score")).alias("floor")
    remaining_probes = routed.join(
        initial_candidates.groupBy("query_id").agg(score_threshold), "query_id", "left"
    )
    remaining_probes = remaining_probes.withColumn(
        "cell", explode(array_remove("cells", col("home")))
    )
    return _rank_top_k(
        initial_candidates.union(_search_cells(index, remaining_probes, settings)),
        settings.k,
    )


def find_exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact ranked neighbours of a small table of queries by scanning every list."""
    layout = index.layout

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKCandidates(queries, layout, k)
        for row in (row for batch in batches for row in batch.to_pylist()):
            inverted_list = InvertedList.of(row, layout)
            for query_indices in _split_query_batches(
                np.arange(len(queries)), inverted_list
            ):
                scores = top_k.vectors[query_indices] @ inverted_list.vectors.T
                tolerance = _PRUNING_TOLERANCE * np.outer(
                    top_k.norms[query_indices], inverted_list.norms
                )
                left, right = np.nonzero(
                    scores + tolerance >= top_k.floors[query_indices, None]
                )
                top_k.offer(query_indices[left], right, inverted_list)
        yield from top_k.found().to_batches()

    return _rank_top_k(index.lists.mapInArrow(scan_partition, _CANDIDATES_SCHEMA), k)


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    squared_radii: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of query-candidate pairs that may lie within their squared radius.

    Vectors are given as column blocks. Under a random rotation, the fraction of a squared distance
    that falls in ``d`` of ``D`` dimensions is Beta(d/2, (D-d)/2). A pair is pruned once its partial
    distance is more than ``significance`` standard deviations above that expected of a pair exactly
    on the radius. After the last block the test is exact.
    """
    cumulative_dims = np.cumsum([block.shape[1] for block in query_blocks])
    fractions = cumulative_dims / cumulative_dims[-1]
    std_devs = np.sqrt(2 * fractions * (1 - fractions) / (cumulative_dims[-1] + 2))
    max_fractions = np.minimum(fractions + significance * std_devs, 1)

    # Every pair needs the first block, so one matrix product is faster than gathering rows.
    distances = _squared_distances(query_blocks[0], candidate_blocks[0])
    remaining = np.flatnonzero(distances <= squared_radii * max_fractions[0])
    left, right = np.divmod(remaining, squared_radii.shape[1])
    limits = squared_radii.take(remaining)
    distances = distances.take(remaining)
    for query_block, candidate_block, max_fraction in zip(
        query_blocks[1:], candidate_blocks[1:], max_fractions[1:]
    ):
        diffs = query_block.take(left, axis=0)
        diffs -= candidate_block.take(right, axis=0)
        distances += np.einsum("ij,ij->i", diffs, diffs)
        remaining = np.flatnonzero(distances <= limits * max_fraction)
        left = left[remaining]
        right = right[remaining]
        limits = limits[remaining]
        distances = distances[remaining]
    return left, right


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.add.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


class _TopKCandidates:
    """The running top ``k`` candidates and score threshold (``floors``) for each query."""

    def __init__(self, queries: pa.Table, layout: IndexLayout, k: int):
        self.ids = queries["query_id"].to_numpy()
        self.vectors = layout.matrix(queries["vector"])
        self.norms = normalize_rows(self.vectors)[1]
        self.floors = np.full(len(queries), -np.inf)
        self._scores = np.full((len(queries), k), -np.inf)
        self._found = np.zeros((len(queries), k), np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        candidate_indices: np.ndarray,
        inverted_list: InvertedList,
    ) -> None:
        """Score the pairs and update the top k, summing in dimension order so equal vectors tie."""
        not_self_match = self.ids[query_indices] != inverted_list.ids[candidate_indices]
        query_indices = query_indices[not_self_match]
        candidate_indices = candidate_indices[not_self_match]
        scores = np.empty(len(query_indices))
        for chunk in slice_by_cost(
            np.full(len(query_indices), self.vectors.shape[1]), PAIRS_PER_BATCH
        ):
            products = (
                self.vectors[query_indices[chunk]]
                * inverted_list.vectors[candidate_indices[chunk]]
            )
            scores[chunk] = np.cumsum(products, axis=1)[:, -1]
        updated_queries = np.unique(query_indices)
        k = self._scores.shape[1]
        pair_queries = np.concatenate([np.repeat(updated_queries, k), query_indices])
        scores = np.concatenate([self._scores[updated_queries].ravel(), scores])
        candidate_ids = np.concatenate(
            [self._found[updated_queries].ravel(), inverted_list.ids[candidate_indices]]
        )
        order = np.lexsort((candidate_ids, -scores, pair_queries))
        top_indices = order[
            np.searchsorted(pair_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self._scores[updated_queries], self._found[updated_queries] = (
            scores[top_indices],
            candidate_ids[top_indices],
        )
        self.floors[updated_queries] = np.maximum(
            self.floors[updated_queries], self._scores[updated_queries, -1]
        )

    def found(self) -> pa.Table:
        """Return one row per query and top-k candidate."""
        filled = np.nonzero(self._scores > -np.inf)
        columns = [self.ids[filled[0]], self._found[filled], self._scores[filled]]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def _route_queries(
    vectors: np.ndarray, layout: IndexLayout, n_probes: int, k: int
) -> pa.Array:
    """Return each query's minimum affinity for probing, its initial cell and all of its cells."""
    affinities = layout.affinities(vectors)
    order = np.argsort(-affinities, axis=1)
    min_last_rank = (np.cumsum(layout.sizes[order], axis=1) <= k).sum(axis=1)
    last_rank = np.maximum(min_last_rank, n_probes - 1).clip(max=order.shape[1] - 1)
    rows = np.arange(len(vectors))
    min_affinity = affinities[rows, order[rows, last_rank]] - 1e-12
    query_indices, list_ids = np.nonzero(affinities >= min_affinity[:, None])
    first_cells = layout.first_cells[list_ids]
    probe_indices, cells = expand_ranges(
        first_cells, first_cells + layout.n_cells[list_ids]
    )
    stride = cells.max() + 1
    query_indices, cells = np.divmod(
        np.unique(query_indices[probe_indices] * stride + cells), stride
    )
    fields = [
        min_affinity,
        layout.first_cells[order[:, 0]],
        to_list_array(cells, np.bincount(query_indices)),
    ]
    return pa.StructArray.from_arrays(fields, ["reach", "home", "cells"])


def _search_cells(
    index: VectorIndex, probes: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return each probe's top candidates in its ``cell``, replicating cells per salt bucket."""
    layout = index.layout

    def scan_cell(queries: pa.Table, lists: pa.Table) -> pa.Table:
        top_k = _TopKCandidates(queries, layout, settings.k)
        top_k.floors[:] = queries["floor"].fill_null(-np.inf).to_numpy()
        blocks = layout.column_blocks(top_k.vectors)
        min_affinity = queries["reach"].to_numpy()
        for row in lists.sort_by("list").to_pylist():
            inverted_list = InvertedList.of(row, layout)
            should_probe = (
                top_k.vectors @ layout.centroids[row["list"]] / top_k.norms
                >= min_affinity
            )
            for query_indices in _split_query_batches(
                np.flatnonzero(should_probe), inverted_list
            ):
                min_cosines = np.outer(
                    top_k.floors[query_indices] / top_k.norms[query_indices],
                    1 / inverted_list.norms,
                )
                query_blocks = [block[query_indices] for block in blocks]
                squared_radii = 2 - 2 * min_cosines + _PRUNING_TOLERANCE
                left, right = prune_candidate_pairs(
                    query_blocks,
                    inverted_list.blocks,
                    squared_radii,
                    settings.significance,
                )
                top_k.offer(query_indices[left], right, inverted_list)
        return top_k.found()

    n_salts = ceil(count("*") / settings.lane_queries).alias("n_lanes")
    salts_per_cell = broadcast_if_small(
        materialize(probes.groupBy("cell").agg(n_salts), "cell-demand"), row_bytes=32
    )
    salted_queries = probes.join(salts_per_cell, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(query_id), n_lanes) AS lane",
        "query_id",
        "vector",
        "reach",
        "floor",
    )
    salts = expr("explode(sequence(0L, n_lanes - 1))")
    replicated_lists = index.lists.join(salts_per_cell, "cell").withColumn(
        "lane", salts
    )
    cogrouped = salted_queries.groupBy("cell", "lane").cogroup(
        replicated_lists.groupBy("cell", "lane")
    )
    return cogrouped.applyInArrow(scan_cell, _CANDIDATES_SCHEMA)


def _split_query_batches(
    query_indices: np.ndarray, inverted_list: InvertedList
) -> Iterator[np.ndarray]:
    return (
        query_indices[chunk]
        for chunk in slice_by_cost(
            np.full(len(query_indices), len(inverted_list.ids)), PAIRS_PER_BATCH
        )
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _estimate_n_probes(
    index: VectorIndex, queries: pa.Table, ground_truth: DataFrame, target_recall: float
) -> int:
    """Estimate how many lists the queries must probe to reach ``target_recall``."""
    members = index.lists.select("list", explode("ids").alias("vec_id"))
    neighbour_lists = (
        members.join(ground_truth, "vec_id")
        .groupBy("query_id")
        .agg(collect_list("list"))
    )
    neighbour_lists, required_probes = dict(neighbour_lists.collect()), []
    query_affinities = index.layout.affinities(index.layout.matrix(queries["vector"]))
    for query_id, affinities in zip(queries["query_id"].to_pylist(), query_affinities):
        required_probes += [
            (affinities >= affinities[list_id]).sum()
            for list_id in neighbour_lists.get(query_id, [])
        ]
    full_scan_probes = [len(index.layout.centroids)]
    return int(
        np.quantile(required_probes or full_scan_probes, target_recall, method="higher")
    )
