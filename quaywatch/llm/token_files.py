"""Read and write a tokenized corpus as compressed binary files.

Sorted by name, the files in a folder contain the documents in ascending id order. Each file is a sequence of
blocks of whole documents. Each block is encoded with a fresh model, so it can be decoded independently:

    magic "QWTK", document count u32, token count u64, body bytes u64, body CRC-32 u32, token ids CRC-32 u32
    body: per document (doc_id i64, has_id u8, n_tokens u32), then the output of `range_coder.encode`
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm import files, range_coder
from quaywatch.llm.arrays import counts_to_offsets, from_byte_buffer
from quaywatch.llm.rows import select_texts
from quaywatch.llm.tasks import (
    Batches,
    Columns,
    iter_rows,
    map_partitions,
    iter_text_slices,
)
from quaywatch.llm.tokenizing import SLICE_BYTES, Encoder, broadcast_encoder
from quaywatch.llm.unit_cache import TOKEN_ID_DTYPE
from quaywatch.operators.ordered import preceding_sum, with_window_columns
from quaywatch.session import get_shuffle_partitions
from quaywatch.sources.scratch import materialize

SUFFIX = ".tokens"
TOKENS_PER_BLOCK = 1 << 21

_MAGIC = b"QWTK"
_HEADER = struct.Struct("<4sIQQII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class _Header(NamedTuple):
    magic: bytes
    n_documents: int
    n_tokens: int
    body_bytes: int
    body_crc: int
    ids_crc: int


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Tokenize every text, append `end_id`, and write one file per `doc_id` range into an empty folder.

    Returns each file's `path`, `n_documents`, `n_tokens` and `n_bytes`. Every row is a document: rows with
    the same id are adjacent, ordered by text hash, and null ids sort last. A null or empty text encodes to
    just `end_id`. A block ends with the document that brings it to `block_ids` tokens, regardless of that
    document's length. An empty DataFrame writes no files.
    """
    spark = docs.sparkSession
    folder = files.resolve_output_folder(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        blocks = _encode_blocks(batches, encoder.value, block_ids)
        if (first_block := next(blocks, None)) is None:
            return
        path = files.get_partition_path(folder, SUFFIX)
        n_documents = 0
        n_tokens = 0
        n_bytes = 0
        with files.create(path) as stream:
            for documents, ids in chain([first_block], blocks):
                n_bytes += stream.write(_serialize_block(documents, ids))
                n_documents, n_tokens = n_documents + len(documents), n_tokens + len(
                    ids
                )
        yield [path], [n_documents], [n_tokens], [n_bytes]

    sorted_texts = select_texts(docs).orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    )
    return materialize(
        map_partitions(
            sorted_texts,
            write_partition,
            "path string, n_documents long, n_tokens long, n_bytes long",
        )
    )


def _serialize_block(documents: np.ndarray, ids: np.ndarray) -> bytes:
    body = documents.tobytes() + range_coder.encode(ids)
    return (
        _HEADER.pack(
            _MAGIC,
            len(documents),
            len(ids),
            len(body),
            zlib.crc32(body),
            zlib.crc32(ids),
        )
        + body
    )


def _encode_blocks(
    batches: Batches, encoder: Encoder, block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    documents = np.zeros(0, _DOCUMENT_DTYPE)
    ids = np.zeros(0, TOKEN_ID_DTYPE)
    for batch in iter_text_slices(batches, SLICE_BYTES):
        new_ids, offsets = encoder.encode(batch["text"])
        new_documents = np.zeros(len(batch), _DOCUMENT_DTYPE)
        new_documents["doc_id"], new_documents["has_id"] = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
        )
        new_documents["n_tokens"] = np.diff(offsets)
        documents = np.concatenate([documents, new_documents])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= block_ids:
            offsets = counts_to_offsets(documents["n_tokens"])
            n_documents = np.searchsorted(offsets, block_ids)
            yield documents[:n_documents], ids[: offsets[n_documents]]
            documents = documents[n_documents:]
            ids = ids[offsets[n_documents] :]
    if len(documents):
        yield documents, ids


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` is binary, with four little-endian bytes per token id. Blocks are decoded in parallel. A block that
    is truncated or fails a checksum raises an error with its file path and offset.
    """
    paths = files.list_files(spark, folder, f"*{SUFFIX}").select("path")
    blocks = materialize(
        map_partitions(paths, _list_blocks, "path string, offset long, n_tokens long")
    )
    blocks_with_start = with_window_columns(
        blocks.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["path", "offset"],
        {"start": preceding_sum("n_tokens")},
    )
    repartitioned = blocks_with_start.select("path", "offset", "start").repartition(
        get_shuffle_partitions(spark)
    )
    return map_partitions(
        repartitioned,
        _read_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_header(stream: BinaryIO, path: str) -> _Header | None:
    offset = stream.tell()
    data = stream.read(_HEADER.size)
    if data and (len(data) < _HEADER.size or not data.startswith(_MAGIC)):
        raise ValueError(f"{path} has no block header at byte {offset}")
    return _Header(*_HEADER.unpack(data)) if data else None


def _list_blocks(batches: Batches) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        blocks, offset = [], 0
        with files.open_file(path) as stream:
            while header := _read_header(stream, path):
                blocks.append((path, offset, header.n_tokens))
                offset = stream.seek(offset + _HEADER.size + header.body_bytes)
        yield list(zip(*blocks))


def _read_blocks(batches: Batches) -> Iterator[Columns]:
    for path, offset, start in (row.values() for row in iter_rows(batches)):
        with files.open_file(path) as stream:
            stream.seek(offset)
            header = _read_header(stream, path)
            body = stream.read(header.body_bytes)
        if zlib.crc32(body) != header.body_crc:
            raise ValueError(f"the block of {path} at byte {offset} fails its checksum")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, header.n_documents)
        ids = range_coder.decode(body[documents.nbytes :])
        if len(ids) != header.n_tokens or zlib.crc32(ids) != header.ids_crc:
            raise ValueError(
                f"the ids decoded from {path} at byte {offset} fail their checksum"
            )
        token_offsets = counts_to_offsets(documents["n_tokens"])
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        yield doc_ids, start + token_offsets[:-1], np.diff(
            token_offsets
        ), from_byte_buffer(ids, token_offsets * TOKEN_ID_DTYPE.itemsize, pa.binary())
