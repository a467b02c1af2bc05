"""Near-duplicate detection with SimHash and pivot-based candidate filtering.

A distance table holds each distinct fingerprint's Hamming distance to a set of reference
fingerprints, the pivots. By the triangle inequality, two fingerprints within ``r`` bits differ by
at most ``r`` in every pivot distance. Pairs with a larger difference are pruned, and the remaining
pairs are verified.

The same distances provide bucket keys, which avoids an all-pairs comparison. The 64 bits are
partitioned into zones, and most pivots differ from a base pivot in one zone only. Their distances,
minus the distance to the base, depend on that zone alone. Since ``r`` differing bits affect at most
``r`` zones, near duplicates agree on these values for all other zones, and so share a bucket
(``cell``).
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pleamar.functions.arrays import let
from pleamar.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    slice_by_cost,
    segment_sums,
)
from pleamar.llm.components import connected_components
from pleamar.llm.frames import aggregate_for_skew_join, sanitize_text
from pleamar.scratch import materialize

HASH_SEED = 42
_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Pivots:
    """The reference fingerprints for finding all pairs within ``max_distance`` bits.

    Each cell is keyed on ``shared_zones`` zones. Two are enough for up to a few billion
    fingerprints; higher values make cells smaller but assign each fingerprint to more of them.
    For a given ``max_distance``, no setting changes which pairs match.
    """

    max_distance: int = 2
    shared_zones: int = 2
    per_zone: int = 12
    n_free: int = 16
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_distance < 0
            or self.shared_zones < 1
            or self.n_zones > 64
            or self.n_free < 1
        ):
            raise ValueError(f"no pivots fit {self}")

    @property
    def n_zones(self) -> int:
        """The number of zones needed for every matching pair to agree on ``shared_zones`` zones."""
        return self.max_distance + self.shared_zones

    def distances(self, fingerprint_col: str) -> Column:
        """Return Hamming distances to the free pivots (base first), then to each zone's pivots."""
        rng = random.Random(self.seed)
        pivots = [rng.getrandbits(64) for _ in range(self.n_free)]
        for zone in range(self.n_zones):
            zone_mask = sum(1 << bit for bit in range(zone, 64, self.n_zones))
            pivots += [
                pivots[0] ^ (rng.getrandbits(64) & zone_mask)
                for _ in range(self.per_zone)
            ]
        pivot_literals = ", ".join(
            f"{pivot}L" for pivot in np.array(pivots, np.uint64).view(np.int64)
        )
        return expr(
            f"transform(array({pivot_literals}), p -> tinyint(bit_count({fingerprint_col} ^ p)))"
        )

    def cells(self, distances: Column) -> Column:
        """Derive cell keys from pivot distances, one per combination of ``shared_zones`` zones."""

        def hash_zone(zone: int) -> Column:
            zone_distances = F.slice(
                distances, self.n_free + zone * self.per_zone + 1, self.per_zone
            )
            return xxhash64(
                lit(zone),
                transform(zone_distances, lambda distance: distance - distances[0]),
            )

        def build_cell_keys(zone_keys: Column) -> Column:
            key_combinations = combinations(
                [zone_keys[zone] for zone in range(self.n_zones)], self.shared_zones
            )
            return array(*[xxhash64(*keys) for keys in key_combinations])

        return let(array(*map(hash_zone, range(self.n_zones))), build_cell_keys)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, pivots: Pivots = Pivots()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for
    every input row, including duplicate rows. Null and blank texts have fingerprint zero and are
    matched like any other. ``component_id`` is null only if every id in the component is null.
    Fingerprints are deduplicated before matching, however many copies there are. Long texts are
    not truncated, other columns are ignored, and empty input gives an empty result.
    """
    hashed = docs.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints").rows
    distinct = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_docs")
    )
    distinct = materialize(distinct, "distinct-fingerprints").rows
    edges = find_spanning_edges(distinct.select("fingerprint"), pivots)
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR n_docs > 1"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    members = materialize(members, "grouped-fingerprints").rows
    component_ids = aggregate_for_skew_join(
        members, "root", F.min("first_id").alias("component_id")
    )
    components = members.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return hashed.join(components, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    Text is split on ASCII whitespace with A-Z lowercased. A bit is set if it is set in the XXH64 of
    more than half the shingles, counting duplicates. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [_compute_simhash(text.as_py(), shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return arrow_udf(hash_texts, "long")(sanitize_text(text).cast("binary"))


def find_spanning_edges(
    fingerprints: DataFrame, pivots: Pivots, tile_rows: int = 1024
) -> DataFrame:
    """Return edges that give the same components as all fingerprint pairs within ``max_distance``.

    Cells with more than ``tile_rows`` fingerprints are hash-partitioned into tiles, and each pair
    of tiles is a separate unit of work. Tasks return a spanning forest of the edges they verified.
    """
    distances = pivots.distances("fingerprint").alias("distances")
    distance_table = fingerprints.select("fingerprint", distances)
    cell_members = distance_table.select(
        "fingerprint", explode(pivots.cells(distance_table.distances)).alias("cell")
    )
    candidate_cells = aggregate_for_skew_join(
        cell_members, "cell", count("*").alias("count")
    ).filter("count > 1")
    candidate_cells = candidate_cells.select(
        "cell", ceil(col("count") / tile_rows).alias("n_tiles")
    )
    tiled = cell_members.join(candidate_cells, "cell").select(
        "cell",
        "fingerprint",
        pmod(xxhash64("fingerprint"), col("n_tiles")).alias("own"),
        explode(sequence(lit(0), col("n_tiles") - 1)).alias("other"),
    )
    tile_pair_keys = ["cell", "first", "second"]
    tiled = tiled.selectExpr(
        "*", "least(own, other) AS first", "greatest(own, other) AS second"
    )
    # Otherwise groupBy reuses the join's partitioning, leaving a cell's tile pairs in one partition.
    tiled = tiled.repartition(*tile_pair_keys)
    # Recomputing pivot distances is cheaper than shuffling them for the many singleton cells.
    member = struct(
        (col("own") > col("other")).alias("is_second"), "fingerprint", distances
    )
    tile_pairs = tiled.withColumn("member", member).groupBy(tile_pair_keys)
    tile_pairs = tile_pairs.agg(
        sort_array(collect_list("member")).alias("members"),
        every(col("own") == col("other")).alias("one_tile"),
    )
    find_edges = partial(_find_tile_edges, max_distance=pivots.max_distance)
    return tile_pairs.select("members", "one_tile").mapInArrow(
        find_edges, "fingerprint long, linked long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        fingerprints = members.field("fingerprint").to_numpy()
        distance_table = (
            members.field("distances")
            .flatten()
            .to_numpy()
            .reshape(len(fingerprints), -1)
            .T.copy()
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _generate_tile_pairs(batch):
            for pivot_distances in distance_table:
                is_candidate = (
                    np.abs(pivot_distances[left] - pivot_distances[right])
                    <= max_distance
                )
                left = left[is_candidate]
                right = right[is_candidate]
            hamming_distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            )
            is_match = hamming_distances <= max_distance
            roots = _union_components(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "linked": nodes[roots[is_non_root]]}
        )


def _generate_tile_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within one tile or across two, as indices into the batch's flattened members."""
    sizes = batch["members"].value_lengths().to_numpy()
    is_second = (
        batch["members"].flatten().field("is_second").to_numpy(zero_copy_only=False)
    )
    is_single_tile = np.repeat(batch["one_tile"].to_numpy(zero_copy_only=False), sizes)
    stops = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    n_candidates = np.repeat(segment_sums(is_second, sizes), sizes) * ~is_second
    starts = np.where(is_single_tile, np.arange(len(stops)) + 1, stops - n_candidates)
    for chunk in slice_by_cost(stops - starts, _PAIRS_PER_BATCH):
        left, right = expand_ranges(starts[chunk], stops[chunk])
        yield left + chunk.start, right


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components joined by these edges and return each node's smallest reachable node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
