"""Near-duplicate document clustering with SimHash (Charikar, 2002), using vantage-point trees for exact search.

Fingerprints are deduplicated first. The top levels of a tree, built on a bounded sample, partition them into
shards, and fingerprints near a boundary are replicated to the neighbouring shards as queries. Each shard builds
its own subtree and emits only enough edges to connect its components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm import vantage_tree
from quaywatch.llm.arrays import counts_to_offsets, expand_group_indices
from quaywatch.llm.rows import WORD, keep_rows, select_keyed_texts, let
from quaywatch.llm.tasks import Batches, Columns, map_partitions
from quaywatch.operators.joins import join_salted, with_group_aggregate
from quaywatch.operators.network import connected_components
from quaywatch.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_FINGERPRINTS = 1 << 19
MIN_SHARDS = 8
MAX_SAMPLE = 1 << 20

_SAMPLES_PER_SHARD = 256
_LEAF_POINTS = 128
_PAIR_BATCH_SIZE = 1 << 16
_LOW_BITS = 0x0101010101010101


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are lowercased.
    A text with fewer than `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    positions = f"sequence(1, greatest(size(words) - {shingle_words - 1}, 1))"
    shingle_hashes = f"transform({positions}, place -> xxhash64(concat_ws(' ', slice(words, place, {shingle_words}))))"
    hashes = let(
        f"if(size(words) = 0, array(), {shingle_hashes})",
        words=f"regexp_extract_all(translate(text, '{alphabet.upper()}', '{alphabet}'), {WORD}, 0)",
    )
    return map_partitions(
        select_keyed_texts(docs).selectExpr("doc_id", "row_key", f"{hashes} AS hashes"),
        lambda batches: (
            (batch["doc_id"], batch["row_key"], _majority_bits(batch["hashes"]))
            for batch in batches
        ),
        "doc_id long, row_key string, fingerprint long",
    )


def _majority_bits(column: pa.ListArray) -> np.ndarray:
    """Compute the bitwise majority of each row's hashes.

    Each 64-bit sum packs eight one-byte counters, so hashes are summed in chunks of 255 to avoid overflow.
    """
    hashes = column.flatten().to_numpy().view(np.uint64)
    sizes = column.value_lengths().to_numpy()
    chunk_counts = -(-sizes // 255)
    rows, chunk_indices = expand_group_indices(chunk_counts)
    starts = counts_to_offsets(sizes)[rows] + 255 * chunk_indices
    first_chunks = counts_to_offsets(chunk_counts[sizes > 0])[:-1]
    counts = np.zeros((len(sizes), 8, 8), np.int64)
    for bit in range(8):
        sums = (
            np.add.reduceat(hashes >> bit & _LOW_BITS, starts)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        counts[sizes > 0, :, bit] = np.add.reduceat(sums, first_chunks, dtype=np.int64)
    return np.packbits(2 * counts > sizes[:, None, None], bitorder="little").view("<i8")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_fingerprints: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Link fingerprints within Hamming distance `max_distance` and label each component with its smallest id.

    Returns one row per input row: `doc_id`, `row_key`, `fingerprint` and `component_id`. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows are linked by text only, not by a shared id. Rows
    with a null id are also linked but sort last; `component_id` is null if every id in the component is null.
    `shard_fingerprints` bounds per-task memory and does not affect the result.
    """
    fingerprints_df = materialize(fingerprints(docs, shingle_words))
    members = materialize(
        _group_fingerprints(fingerprints_df, max_distance, shard_fingerprints)
    )
    labeled = with_group_aggregate(
        members, "root", "min(first_copy) AS first", spread_by="fingerprint"
    )
    return join_salted(
        fingerprints_df, labeled, "fingerprint", spread_by="row_key"
    ).selectExpr("doc_id", "row_key", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, from each `find_near_duplicate_groups` group."""
    members = _group_fingerprints(
        fingerprints(docs, shingle_words), max_distance, SHARD_FINGERPRINTS
    )
    return keep_rows(
        docs, members.groupBy("root").agg(F.expr("min(first_copy).row_key AS row_key"))
    )


def _group_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, shard_fingerprints: int
) -> DataFrame:
    """Return each distinct fingerprint with its first row and the `root` fingerprint of its component."""
    first_copy = F.expr(
        "min(named_struct('last', doc_id IS NULL, 'doc_id', doc_id, 'row_key', row_key)) AS first_copy"
    )
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(first_copy))
    edges = materialize(
        link_fingerprints(
            distinct_df.select("fingerprint"), max_distance, shard_fingerprints
        )
    )
    members = distinct_df.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, shard_fingerprints: int
) -> DataFrame:
    """Return edges (`node` > `other`) that form the same components as all pairs within `max_distance`.

    Expects distinct fingerprints. The top levels of the tree are fitted on at most MAX_SAMPLE of them; the
    sample only affects shard balance.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be from 0 to 64")
    total = max(distinct_df.count(), 1)
    n_shards = max(MIN_SHARDS, total / shard_fingerprints)
    bands = vantage_tree.make_band_masks(total / _LEAF_POINTS)
    fraction = min(0.25, min(n_shards * _SAMPLES_PER_SHARD, MAX_SAMPLE) / total)
    sample = (
        distinct_df.sample(fraction, seed=0)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    routing_tree = distinct_df.sparkSession.sparkContext.broadcast(
        vantage_tree.build_tree(sample, bands, 1.5 * len(sample) / n_shards)
    )

    def assign_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            queries = batch["fingerprint"].to_numpy().view(np.uint64)
            for leaf, points, used_distance in vantage_tree.find_candidate_leaves(
                routing_tree.value,
                queries,
                np.zeros(len(queries), np.int8),
                max_distance,
            ):
                yield np.full(len(points), leaf.number), np.full(
                    len(points), leaf.depth
                ), used_distance, points.view(np.int64)

    sharded = map_partitions(
        distinct_df,
        assign_shards,
        "shard int, depth byte, spent byte, fingerprint long",
    )
    search = partial(_link_shards, bands=bands, max_distance=max_distance)
    edges = map_partitions(
        sharded.repartition("shard").sortWithinPartitions("shard", "spent"),
        search,
        "a long, b long",
    )
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )


def _link_shards(
    batches: Batches, bands: Sequence[int], max_distance: int
) -> Iterator[Columns]:
    """Yield each shard's edges. Local fingerprints sort first and are held in memory; replicas are streamed."""
    for (_, depth, is_replica), runs in groupby(_runs(batches), key=lambda run: run[0]):
        if is_replica:
            for _, points, used_distance in runs:
                yield shard.links_of(points, used_distance)
        else:
            shard = _Shard(
                np.concatenate([points for _, points, _ in runs]),
                bands[depth:],
                max_distance,
            )
            yield shard.own_links()


def _runs(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int, bool], np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        shards, depths, used_distance, points = (
            column.to_numpy() for column in batch.columns
        )
        boundaries = [
            0,
            *np.flatnonzero(np.diff(2 * shards + (used_distance > 0))) + 1,
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield (shards[start], depths[start], used_distance[start] > 0), points[
                start:end
            ].view(np.uint64), used_distance[start:end]


class _Shard:
    """A vantage-point tree over a shard's local fingerprints, with a union-find of their connected components."""

    def __init__(self, points: np.ndarray, bands: Sequence[int], max_distance: int):
        self._points = np.sort(points)
        self._max_distance = max_distance
        self._tree = vantage_tree.build_tree(self._points, bands, _LEAF_POINTS)
        zero_distance = np.zeros(len(points), np.int8)
        leaf_assignments = vantage_tree.find_candidate_leaves(
            self._tree, self._points, zero_distance, 0
        )
        self._residents = {
            leaf: np.searchsorted(self._points, leaf_points)
            for leaf, leaf_points, _ in leaf_assignments
        }
        self._parents = np.arange(len(points))
        for queries, neighbours in self._pairs(self._points, zero_distance):
            self._unite(np.searchsorted(self._points, queries), neighbours)

    def _pairs(
        self, points: np.ndarray, used_distance: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for leaf, queries, _ in vantage_tree.find_candidate_leaves(
            self._tree, points, used_distance, self._max_distance
        ):
            indices = self._residents[leaf]
            leaf_points = self._points[indices]
            step = max(_PAIR_BATCH_SIZE // len(indices), 1)
            for start in range(0, len(queries), step):
                distances = np.bitwise_count(
                    queries[start : start + step, None] ^ leaf_points
                )
                if len(matches := np.flatnonzero(distances <= self._max_distance)):
                    yield queries[start + matches // len(indices)], indices[
                        matches % len(indices)
                    ]

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            roots := self._parents[indices], grandparents := self._parents[roots]
        ):
            self._parents[indices] = grandparents
        return roots

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (
            is_disjoint := (left := self._roots(left)) != (right := self._roots(right))
        ).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            self._parents[np.maximum(left, right)] = np.minimum(left, right)

    def own_links(self) -> Columns:
        """Return an edge from each non-root local fingerprint to the root of its component."""
        roots = self._points[self._roots(np.arange(len(self._points)))]
        return [
            endpoints[roots != self._points].view(np.int64)
            for endpoints in (self._points, roots)
        ]

    def links_of(self, replicas: np.ndarray, used_distance: np.ndarray) -> Columns:
        """Return one edge from each replicated fingerprint to each local component in which it has a neighbour."""
        edges = set()
        for queries, neighbours in self._pairs(replicas, used_distance):
            roots = self._points[self._roots(neighbours)]
            is_new = np.concatenate(
                [[True], (np.diff(queries) != 0) | (np.diff(roots) != 0)]
            )
            edges.update(
                zip(
                    queries[is_new].view(np.int64).tolist(),
                    roots[is_new].view(np.int64).tolist(),
                )
            )
        return list(zip(*edges))
