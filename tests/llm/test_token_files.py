"""Tests for per-unit tokenization, the range coder and token file round trips."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quaywatch.llm import queries, range_coder
from quaywatch.llm.token_files import read_token_files, write_token_files
from quaywatch.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, count_row_values, documents, generate_text

TOKENIZER_FILE = "word_bpe_49k.json"
NO_SPLIT_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": True,
    "trim_offsets": True,
    "use_regex": False,
}


@pytest.mark.parametrize(
    "name, changes",
    [
        (TOKENIZER_FILE, {}),
        ("byte_bpe_50k.json", {}),
        ("byte_bpe_50k.json", {"pre_tokenizer": NO_SPLIT_PRE_TOKENIZER}),
    ],
)
def test_encoder_matches_tokenizers_library(name, changes):
    tokenizer_json = json.dumps(
        json.loads(Path(get_tokenizer_path(name)).read_text("utf-8")) | changes
    )
    rng = random.Random(0)
    fragments = [
        *"      \n\n\t\r\x1c\x85  　.,!?#'09éàßΣİǅ́가Å漢😀\0",
        *"the The word WORD 's 'll <|endoftext|> <|startoftext|> </w> aaaaaaa".split(),
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
        generate_text(1, 5000),
        "",
    ]
    encoder = Encoder(tokenizer_json, end_id=7)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts, texts[::-1], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            [*encoding.ids, 7]
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("count", [1, 2, 511, 513, 70_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 200_000])
def test_range_coder_round_trips_random_ids(count, vocabulary):
    ids = np.random.default_rng(count).integers(vocabulary, size=count, dtype=np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids) -> float:
        encoded = range_coder.encode(np.array(ids, np.uint32))
        assert range_coder.decode(encoded).tolist() == list(ids)
        return 8 * len(encoded) / len(ids)

    rng, order2_ids = random.Random(0), [0, 1]
    for _ in range(100_000):
        order2_ids.append(
            rng.randrange(16)
            if rng.random() < 0.02
            else (order2_ids[-1] + 3 * order2_ids[-2]) % 16
        )
    assert 4 < measure_bits_per_id(rng.choices(range(16), k=100_000)) < 4.4
    assert (
        measure_bits_per_id(rng.choices(range(16), [200] + [1] * 15, k=100_000)) < 1.2
    )
    assert measure_bits_per_id([position % 5000 for position in range(100_000)]) < 3
    assert measure_bits_per_id(order2_ids) < 1


def assert_round_trip(actual, rows) -> None:
    """Assert that `actual` holds the tokenized rows in `doc_id` order with contiguous offsets.

    Its columns must be `doc_id`, `start`, `n_tokens` and a CRC32 of the token IDs.
    """
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    expected = Counter()
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected[doc_id, len(ids), zlib.crc32(ids)] += 1
    actual = sorted(actual.collect(), key=lambda row: row.start)
    assert Counter((row[0], *row[2:]) for row in actual) == expected
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    for row in actual:
        assert row.start == start
        start += row.n_tokens


def test_edge_case_rows_round_trip_in_order_across_files_and_blocks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(0, 50_000)),
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(40, 0, -1)),
    ]
    files_df = write_token_files(
        documents(session, rows),
        tmp_path,
        get_tokenizer_path(TOKENIZER_FILE),
        1,
        block_ids=200,
    )
    assert files_df.count() == len(list(tmp_path.iterdir())) > 3
    assert_round_trip(
        read_token_files(spark, tmp_path).selectExpr(
            "doc_id", "start", "n_tokens", "crc32(ids)"
        ),
        rows,
    )

    corrupt_file = min(tmp_path.iterdir())
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="fails its checksum"):
        read_token_files(spark, tmp_path).collect()


def test_empty_input_writes_no_files(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), tmp_path, get_tokenizer_path(TOKENIZER_FILE), 1
    ).isEmpty()
    assert read_token_files(spark, tmp_path).isEmpty()


def test_query_round_trips_all_documents(spark, small_data):
    rows = count_row_values(
        queries.read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    assert_round_trip(queries.token_file_round_trip(spark, small_data), rows)
