"""Tests for SimHash fingerprints, vantage-point tree search and clustering against an all-pairs reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quaywatch.llm import queries, vantage_tree
from quaywatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, count_row_values, documents, generate_text


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_reference_clusters(fingerprints, max_distance: int = 4) -> dict:
    points = np.array(sorted(set(fingerprints)), np.uint64)
    pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return find_connected_components(points.tolist(), points[pairs].tolist())


def compute_reference_components(rows) -> Counter:
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    clusters = compute_reference_clusters(fingerprints)
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        min_doc_ids.setdefault(clusters[fp], doc_id)
    return Counter(
        (row[0], f"{fp:016x}", min_doc_ids.get(clusters[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def generate_fingerprint_chains(
    seed: int, num_chains: int, chain_length: int
) -> np.ndarray:
    """Generate distinct fingerprints from random walks that flip up to eight bits per step."""
    rng = np.random.default_rng(seed)
    bit_flips = rng.integers(
        2, size=(num_chains, chain_length, 8), dtype=np.uint64
    ) << rng.integers(64, size=(num_chains, chain_length, 8), dtype=np.uint64)
    cumulative_masks = np.bitwise_xor.accumulate(
        np.bitwise_xor.reduce(bit_flips, axis=2), axis=1
    )
    return np.unique(
        cumulative_masks ^ rng.integers(1 << 64, size=(num_chains, 1), dtype=np.uint64)
    )


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_sharded_linking_matches_all_pairs_components(spark, max_distance):
    dense_cluster = np.array(
        [1 << first | 1 << second for first in range(40) for second in range(40)],
        np.uint64,
    )
    points = np.union1d(
        generate_fingerprint_chains(max_distance, 300, 8), dense_cluster
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    edges = np.array(
        link_fingerprints(
            fingerprints_df, max_distance, shard_fingerprints=300
        ).collect()
    ).view(np.uint64)
    assert find_connected_components(
        points.tolist(), edges.tolist()
    ) == compute_reference_clusters(points.tolist(), max_distance)
    assert len(edges) < 4 * len(points)


def test_deep_tree_search_prunes_most_leaves():
    points = generate_fingerprint_chains(0, 1 << 15, 1)
    tree = vantage_tree.build_tree(
        points, vantage_tree.make_band_masks(len(points) / 8), 8
    )
    leaf_visits = vantage_tree.find_candidate_leaves(
        tree, points[::128], np.zeros(256, np.int8), 4
    )
    assert (
        sum(len(queries) for _, queries, _ in leaf_visits) / 256 < len(points) / 8 / 10
    )


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 600)
    long_text = generate_text(2, 100_000)
    rows = [
        (7, text),
        (3, text.upper().replace(" ", "\n ")),
        (5, f"{text} more"),
        (None, text),
        (8, long_text),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + rows)
    actual = count_row_values(
        find_near_duplicate_groups(docs_df),
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0'))",
        "component_id",
    )
    assert actual == compute_reference_components(EDGE_CASE_ROWS + rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_values(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (3, 8, 900, 903, 904, 904, None, -5)
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_all_pairs_reference(spark, medium_data):
    rows = list(
        count_row_values(
            queries.read_table(spark, medium_data, "documents"), "doc_id", "text"
        )
    )
    assert count_row_values(
        queries.simhash_groups(spark, medium_data), "*"
    ) == compute_reference_components(rows)
