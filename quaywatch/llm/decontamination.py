"""Detect benchmark contamination in training documents, including reordered or split passages.

A *seed* is an n-gram of `min_match` words. Every tile consists of seeds shared by both sides, so a Bloom
filter first reduces each document to the words in seeds that may occur in the benchmark (none, for most
documents). Joining on seeds yields candidate pairs, which are scored by how much of the item their tiles cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import (
    KarpRabin,
    tokenize_lowercase,
    to_list_array,
    expand_group_indices,
)
from quaywatch.llm.bloom import BloomFilter
from quaywatch.llm.rows import TEXT, drop_rows, select_keyed_texts, let
from quaywatch.llm.tasks import Batches, Columns, map_partitions, map_texts
from quaywatch.llm.tiling import greedy_string_tiling
from quaywatch.operators.joins import join_salted
from quaywatch.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_TILES_TYPE = "array<struct<item_start: int, start: int, length: int>>"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """For each document, find the `benchmark` items (`item_id`, `text`) with word coverage >= `min_coverage`.

    Returns one row per input row, even for null or duplicate ids, with `doc_id`, `row_key` and `items`.
    `items` holds structs of `item_id`, `coverage` and `tiles` (word offsets in the item and the document),
    sorted by descending coverage, then id. Words are case-insensitive runs of letters and digits; null text
    has no words. Items shorter than `min_match` words never match, and duplicate items count once. Neither
    table needs to be small, since only a fixed-size Bloom filter is broadcast.
    """
    excerpts, overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage)
    items_expr = "sort_array(collect_list(struct(-coverage, item_id, (item_id, coverage, tiles) AS overlap))).overlap"
    items_by_row = overlaps.groupBy("row_key").agg(F.expr(f"{items_expr} AS items"))
    joined = excerpts.join(items_by_row, "row_key", "left")
    return joined.selectExpr("doc_id", "row_key", "coalesce(items, array()) AS items")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop rows that cover at least `min_coverage` of any benchmark item, preserving all columns."""
    _, overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage)
    return drop_rows(docs, materialize(overlaps.select("row_key").distinct()))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return each row's excerpt and the (row, item) pairs that meet `min_coverage`."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(
        map_texts(
            benchmark.selectExpr(
                "bigint(item_id) AS item_id", f"{TEXT} AS text"
            ).distinct(),
            partial(_extract_item_seeds, min_match=min_match),
            "item_id long, item_words array<long>, seeds array<long>",
        ).withColumn("item", F.monotonically_increasing_id())
    )
    item_seeds = items.selectExpr(
        "item", "size(item_words) AS n_words", "posexplode(seeds) AS (place, seed)"
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds, "seed")
    )
    excerpts = materialize(
        map_texts(
            select_keyed_texts(docs),
            lambda batch: _extract_excerpts(batch, broadcast_filter.value, min_match),
            "doc_id long, row_key string, words array<long>, places array<int>, seeds array<long>",
        )
    )
    candidate_docs = excerpts.filter("size(seeds) > 0").dropDuplicates(["row_key"])
    doc_seeds = candidate_docs.selectExpr(
        "row_key", "explode(array_distinct(seeds)) AS seed"
    )
    selective_seeds = _prune_frequent_seeds(
        item_seeds, doc_seeds, min_match, min_coverage
    )
    seed_matches = join_salted(doc_seeds, selective_seeds, "seed", spread_by="row_key")
    candidate_pairs = materialize(seed_matches.select("row_key", "item").distinct())
    tiled_pairs = map_partitions(
        join_salted(candidate_pairs, items.drop("seeds"), "item", spread_by="row_key")
        .join(candidate_docs, "row_key")
        .select("row_key", "item_id", "item_words", "words", "places"),
        partial(_tile_pairs, min_match=min_match),
        f"row_key string, item_id long, coverage double, tiles {_TILES_TYPE}",
    )
    return excerpts, tiled_pairs.filter(F.col("coverage") >= min_coverage)


def _extract_item_seeds(batch: pa.RecordBatch, min_match: int) -> Columns:
    words = tokenize_lowercase(batch["text"], digits=True)
    hashes = words.hashes()
    rows, positions = expand_group_indices(
        np.maximum(np.diff(words.bounds) - min_match + 1, 0)
    )
    starts = words.bounds[rows] + positions
    seeds = KarpRabin(hashes).windows(min_match)[starts].view(np.int64)
    return (
        batch["item_id"],
        to_list_array(words.bounds, hashes.view(np.int64)),
        to_list_array(starts.searchsorted(words.bounds), seeds),
    )


def _extract_excerpts(
    batch: pa.RecordBatch, seed_filter: BloomFilter, min_match: int
) -> Columns:
    """For each text, extract the words, word positions and hashes of the seeds that pass the Bloom filter."""
    words = tokenize_lowercase(batch["text"], digits=True)
    hashes, bounds = words.hashes(), words.bounds
    seeds = KarpRabin(hashes).windows(min_match)
    starts = seed_filter.find(seeds)
    starts = starts[starts + min_match <= bounds[bounds.searchsorted(starts, "right")]]
    word_indices = np.unique(starts[:, None] + np.arange(min_match))
    offsets = word_indices.searchsorted(bounds)
    return (
        batch["doc_id"],
        batch["row_key"],
        to_list_array(offsets, hashes[word_indices].view(np.int64)),
        to_list_array(
            offsets,
            (word_indices - np.repeat(bounds[:-1], np.diff(offsets))).astype(np.int32),
        ),
        to_list_array(starts.searchsorted(bounds), seeds[starts].view(np.int64)),
    )


def _prune_frequent_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds while their combined coverage stays below `min_coverage`.

    This is prefix filtering: a document that meets the threshold must share a remaining seed, so no match is
    lost, but a common phrase no longer produces a cross product of the documents and items containing it.
    """
    by_frequency_expr = "sort_array(collect_list(named_struct('rarity', -count, 'place', place, 'seed', seed))) AS shared"
    remaining_seeds_expr = let(
        f"slice(shared.seed, int((array_position(covered, decisive) - 1) DIV {min_match}) + 1, size(shared))",
        covered=f"flatten(transform(shared, own -> sequence(own.place, own.place + {min_match - 1})))",
        decisive=f"get(filter(array_distinct(covered), (own, nth) -> (nth + 1) / n_words >= {min_coverage}D), 0)",
    )
    return (
        join_salted(
            item_seeds, doc_seeds.groupBy("seed").count(), "seed", spread_by="item"
        )
        .groupBy("item", "n_words")
        .agg(F.expr(by_frequency_expr))
        .selectExpr("item", f"explode(array_distinct({remaining_seeds_expr})) AS seed")
    )


def _tile_pairs(batches: Batches, min_match: int) -> Iterator[Columns]:
    for batch in batches:
        coverages, tilings = [], []
        for pair in zip(batch["item_words"], batch["words"], batch["places"]):
            item_words, doc_words, positions = (
                values.values.to_numpy() for values in pair
            )
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiles = greedy_string_tiling(
                item_words.tolist(),
                np.insert(doc_words.astype(object), gaps, None),
                min_match,
            )
            positions = np.insert(positions, gaps, -1)
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
            tilings.append(
                sorted(
                    (tile.in_pattern, positions[tile.in_text], tile.length)
                    for tile in tiles
                )
            )
        yield batch["row_key"], batch["item_id"], coverages, tilings
