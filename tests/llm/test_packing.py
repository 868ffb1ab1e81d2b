"""Tests for chunking and sequence packing against a sequential best-fit decreasing reference."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quaywatch.llm import queries
from quaywatch.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from quaywatch.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, count_row_values, documents, generate_text

TOKENIZER_FILE = "byte_bpe_50k.json"


def compute_reference_bin_loads(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def compute_reference_chunks(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            chunks[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    return chunks


def assert_packed_by_best_fit(packed_df, capacity: int) -> None:
    chunks = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in chunks:
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert sorted(bin_loads.values()) == compute_reference_bin_loads(
        [length for *_, length in chunks], capacity
    )


def test_packing_plan_matches_sequential_best_fit():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 70)
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(8)], k=rng.randrange(120)
        )
        bin_loads = Counter()
        for step in best_fit_decreasing(Counter(lengths), capacity):
            for rank in range(step.end_rank - step.first_rank):
                bin_loads[
                    step.first_sequence + rank // step.per_sequence
                ] += step.length
        assert sorted(bin_loads.values()) == compute_reference_bin_loads(
            lengths, capacity
        )


def test_packing_plan_size_is_bounded_for_large_chunk_counts():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**12) for length in range(1, 1025)}
    assert len(list(best_fit_decreasing(histogram, 1024))) < 10_000


def test_chunks_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
        (4, generate_text(1, 20_000)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 2, 64
        ),
        64,
    )
    assert count_row_values(
        packed_df, "doc_id", "piece", "start", "length", "crc32(ids)"
    ) == compute_reference_chunks(rows, 64)
    assert_packed_by_best_fit(packed_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert queries.compute_packing_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 3"):
        pack_pieces(spark.range(5).toDF("length"), 3)


def test_query_packs_all_chunks_by_best_fit(spark, small_data):
    packed_df = queries.best_fit_packing(spark, small_data)
    rows = count_row_values(
        queries.read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    assert count_row_values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == compute_reference_chunks(rows, 1024)
    assert_packed_by_best_fit(packed_df, 1024)
