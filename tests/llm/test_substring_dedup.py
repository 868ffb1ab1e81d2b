"""Tests for the FM-index and substring deduplication against a brute-force n-gram lookup."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quaywatch.llm import definitions, queries
from quaywatch.llm.fm_index import SEPARATOR, FmIndex, WaveletTree
from quaywatch.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_values,
    documents,
    generate_text,
    run_sql,
    split_words,
)


def run_reference_dedup(rows, window: int) -> Counter:
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        )

    min_doc_ids, results = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate_ngrams(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        results[
            doc_id,
            len(retained_words) + len(removed_positions),
            len(removed_positions),
            " ".join(retained_words),
        ] += 1
    return results


def run_spark_dedup(spark, rows, *args, **kwargs) -> Counter:
    deduplicated_df = remove_repeated_passages(documents(spark, rows), *args, **kwargs)
    return count_row_values(deduplicated_df, "doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize("size", [1, 63, 64, 65, 300])
def test_wavelet_tree_ranks_match_prefix_counts(size):
    symbols = np.random.default_rng(size).integers(11, size=size)
    query_symbols, positions = np.divmod(np.arange(11 * (size + 1)), size + 1)
    expected = [
        np.count_nonzero(symbols[:pos] == symbol)
        for symbol, pos in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 11).rank(query_symbols, positions).tolist() == expected


@pytest.mark.parametrize("alphabet", [1, 2, 40, 5000])
def test_wavelet_tree_compresses_skewed_input_near_entropy_and_preserves_ranks(
    alphabet,
):
    rng = np.random.default_rng(alphabet)
    symbols = rng.zipf(1.5, size=20_000) % alphabet
    tree = WaveletTree(symbols, alphabet)
    probabilities = np.unique(symbols, return_counts=True)[1] / len(symbols)
    assert (
        tree.bits / len(symbols) < -(probabilities * np.log2(probabilities)).sum() + 0.2
    )

    query_symbols = rng.integers(alphabet, size=500)
    positions = rng.integers(len(symbols) + 1, size=(2, 500))
    expected = [
        [
            np.count_nonzero(symbols[:pos] == symbol)
            for symbol, pos in zip(query_symbols, row)
        ]
        for row in positions
    ]
    assert tree.rank(query_symbols, positions).tolist() == expected


def test_matching_statistics_match_brute_force_search_of_earlier_passages():
    def concat_passages(passages):
        return np.array(
            [symbol for passage in passages for symbol in (*passage, SEPARATOR)]
        )

    rng = random.Random(0)
    for _ in range(60):
        indexed, unindexed = (
            [
                bytes(rng.choices(symbols, k=rng.randrange(25)))
                for _ in range(rng.randint(1, 12))
            ]
            for symbols in ([1, 1, 1, 2, 3], [1, 1, 1, 2, 3, 4])
        )
        doc_ids, limits = (
            np.array([rng.randrange(6) for _ in passages])
            for passages in (indexed, unindexed + indexed)
        )
        expected = []
        for query, limit in zip(unindexed + indexed, limits):
            earlier_text = b"\0".join(
                passage for passage, doc_id in zip(indexed, doc_ids) if doc_id < limit
            )
            for start in range(len(query) + 1):
                expected.append(
                    max(
                        end
                        for end in range(start, len(query) + 1)
                        if query[start:end] in earlier_text
                    )
                    - start
                )
        index = FmIndex(
            concat_passages(indexed),
            np.repeat(doc_ids, [len(passage) + 1 for passage in indexed]),
            5,
        )
        assert (
            index.matching_statistics(
                concat_passages(unindexed + indexed), limits
            ).tolist()
            == expected
        )


def test_handles_threshold_length_matches_and_edge_cases(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 50_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(words)),
        (2, " ".join(["x", *words[10:59], "y"])),
        (3, "\n".join(["x", *words[10:60], "y", *words[100:170]])),
        (3, "\n".join(["x", *words[10:60], "y", *words[100:170]])),
        (None, " ".join(words)),
        (4, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (4, generate_text(3, 70)),
        (5, "again " * 500),
        (6, "again " * 50),
        (7, long_text),
        (8, f"start {long_text[1000:]} end"),
    ]
    assert run_spark_dedup(spark, rows) == run_reference_dedup(rows, 50)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 500, "max_passages_per_anchor": 20}]
)
def test_sharding_and_anchor_skew_do_not_affect_results(spark, options):
    rng = random.Random(1)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(120)
    ]
    assert run_spark_dedup(spark, rows, 7, **options) == run_reference_dedup(rows, 7)


def test_empty_input_returns_no_rows(spark):
    assert not run_spark_dedup(spark, [])


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, "documents", definitions.REPEATED_WORDS_SQL)
    assert_tables_equal(queries.substring_dedup(spark, medium_data), expected)
