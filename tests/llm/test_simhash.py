"""Test SimHash connected components against a brute-force implementation."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from pleamar.llm.queries import simhash_components
from pleamar.llm.simhash import Pivots, find_near_duplicates, find_spanning_edges
from tests.llm.corpora import make_df, edge_case_rows, generate_text, sorted_tuples


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components


def near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_job_matches_brute_force(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n % 12, 400)} {generate_text(n, n % 5)}")
        for n in range(150)
    ] + edge_case_rows()
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = connected_components(
        fingerprints.values(), near_pairs(set(fingerprints.values()), 2)
    )
    min_doc_ids = {
        fingerprint: min(
            (n for n, fp in fingerprints.items() if fp in component and n is not None),
            default=None,
        )
        for fingerprint, component in components.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", min_doc_ids[fingerprints[n]]) for n, _ in rows
    ]
    assert sorted_tuples(
        simhash_components(spark, str(tmp_path)).collect()
    ) == sorted_tuples(expected)
    assert max(map(len, components.values())) > 3


@pytest.mark.parametrize(
    ("pivots", "tile_rows"),
    [(Pivots(2), 1024), (Pivots(2), 3), (Pivots(3, 1, 2, 1), 16), (Pivots(0), 8)],
)
def test_tiling_preserves_connected_components_in_dense_clusters(
    spark, pivots, tile_rows
):
    rng = random.Random(0)
    centres = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    bits = [1 << bit for bit in range(44, 64)]
    flip_masks = [sum(rng.sample(bits, rng.randint(0, 6))) for _ in range(600)]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, pivots, tile_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_pairs(fingerprints, pivots.max_distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_df(spark, [])).isEmpty()
