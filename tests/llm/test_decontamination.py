"""Tests for greedy string tiling and benchmark overlap detection against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from quaywatch.llm import queries
from quaywatch.llm.bloom import BloomFilter
from quaywatch.llm.decontamination import drop_contaminated, find_benchmark_overlaps
from quaywatch.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    generate_text,
    table,
)


def compute_reference_tiles(
    pattern, text, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        matches = {}
        for left in reversed(range(len(pattern))):
            for right, token in enumerate(text):
                if token is not None and token == pattern[left]:
                    matches[left, right] = 1 + matches.get((left + 1, right + 1), 0)
        (left, right), length = min(
            matches.items(),
            key=lambda match: (-match[1], match[0]),
            default=((0, 0), 0),
        )
        if length < min_match:
            return tiles
        pattern[left : left + length] = text[right : right + length] = [None] * length
        tiles.append((left, right, length))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def items(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def test_greedy_string_tiling_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (
            rng.choices([1, 1, 1, 2, 2, 2, 3, None], k=rng.randrange(40))
            for _ in range(2)
        )
        min_match = rng.randint(1, 4)
        assert greedy_string_tiling(
            pattern, text, min_match
        ) == compute_reference_tiles(pattern, text, min_match)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(1 << 64, size=100_000, dtype=np.uint64)
    hits = BloomFilter.of(
        spark.createDataFrame(pa.table({"seed": hashes[:1000].view(np.int64)})), "seed"
    ).find(hashes)
    assert hits[:1000].tolist() == list(range(1000)) and len(hits) < 1050


def test_finds_all_overlaps_when_most_seeds_are_shared(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    benchmark = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randrange(1, 20))))
        for item_id in range(20)
    ]
    expected = {}
    for (doc_id, text), (item_id, item) in (
        (row, item) for row in rows for item in benchmark
    ):
        tiles = sorted(compute_reference_tiles(tokenize(item), tokenize(text), 3))
        if (
            coverage := sum(length for *_, length in tiles) / len(tokenize(item))
        ) >= 0.6:
            expected[doc_id, item_id] = (coverage, tiles)
    actual = find_benchmark_overlaps(
        documents(spark, rows), items(spark, benchmark), 3, 0.6
    ).collect()
    assert {
        (row.doc_id, item.item_id): (item.coverage, item.tiles)
        for row in actual
        for item in row.items
    } == expected
    assert len(expected) > 50


def test_detects_reordered_passages_and_handles_edge_cases(spark):
    words = generate_text(1, 40).split()
    passages = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    contaminated_rows = [
        (1, " — “and” ".join(reversed(passages)).upper()),
        (2, f"{generate_text(2, 100_000, 'x y z')} {' '.join(words[:20])}"),
        (None, " ".join(words)),
        (904, " ".join(words)),
        (904, " ".join(words)),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (3, " ".join(words[:19])),
        (4, " ".join(words[:10] * 5)),
    ]
    benchmark_df = items(
        spark,
        [(7, " ".join(words)), (7, " ".join(words)), (8, None), (None, "the same row")],
    )
    docs_df = documents(spark, contaminated_rows + clean_rows)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert count_row_values(decontaminated_df, "doc_id", "text") == Counter(clean_rows)


def test_empty_inputs_return_no_overlaps(spark):
    result_df = find_benchmark_overlaps(
        documents(spark, EDGE_CASE_ROWS), items(spark, [])
    )
    assert count_row_values(result_df, "doc_id", "size(items)") == Counter(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_benchmark_overlaps(
        documents(spark, []), items(spark, [(1, generate_text(1, 20))])
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    item_texts = [
        " ".join(tokenize(row.text))
        for row in queries.read_table(spark, medium_data, "benchmark").collect()
    ]
    rows = queries.read_table(spark, medium_data, "documents").collect()
    texts = {row.doc_id: " ".join(tokenize(row.text)) for row in rows}
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item_text in text for item_text in item_texts)
    }
    results = queries.benchmark_contamination(spark, medium_data).collect()
    flagged_ids = {row.doc_id for row in results if row.contaminated}
    assert len(results) == len(texts)
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
