"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, as are sequences with equal free space. The packing plan can
therefore be computed from the length histogram, whose size depends only on the capacity, and then applied
to the pieces on the executors. The result matches a single sequential pass over the whole corpus, with no
loss at partition boundaries. See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import (
    counts_to_offsets,
    from_byte_buffer,
    expand_group_indices,
)
from quaywatch.llm.rows import select_texts
from quaywatch.llm.tasks import Columns, map_texts
from quaywatch.llm.tokenizing import SLICE_BYTES, broadcast_encoder
from quaywatch.llm.unit_cache import TOKEN_ID_DTYPE
from quaywatch.session import get_shuffle_partitions
from quaywatch.sources.scratch import materialize


class Placement(NamedTuple):
    """An assignment of a rank range of equal-length pieces to consecutive sequences, `per_sequence` pieces each."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, bucketed by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits `length`, or None, using a single tree descent."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Make sequences available for later pieces, unless they are full."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        """Remove and return a range of sequence ids with the given free space."""
        sequence_ids = self._runs[free_space].pop()
        self._update(free_space)
        return sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each piece, longest first, to the sequence with the least free space that fits it.

    A sequence remains the best fit until another piece of that length no longer fits, so a range of
    sequences is filled in one step. This more than halves their free space, and each length creates at most
    two new ranges, so there are O(capacity * log(capacity)) placements regardless of the number of pieces.
    """
    sequences = OpenSequences(capacity)
    n_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space = sequences.tightest(length) or capacity
            per_sequence = min(free_space // length, count - n_placed)
            n_needed = (count - n_placed) // per_sequence
            if free_space == capacity:
                sequence_ids = range(n_sequences, n_sequences + n_needed)
                n_sequences = n_sequences + n_needed
            else:
                sequence_ids = sequences.take(free_space)
            sequences.add(free_space, sequence_ids[n_needed:])
            sequences.add(free_space - per_sequence * length, sequence_ids[:n_needed])
            n_pieces = per_sequence * len(sequence_ids[:n_needed])
            yield Placement(
                length,
                n_placed,
                n_placed + n_pieces,
                sequence_ids.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed += n_pieces


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of `capacity` tokens, with the remainder first.

    Returns `doc_id`, `piece`, `start` (token offset in the document), `length` and `ids` (binary, four
    bytes per id, little-endian). Each row is a separate document, even if its id is null or duplicated.
    Null or empty text produces a single piece containing only `end_id`.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, bounds = encoder.value.encode(batch["text"])
        full_pieces, remainders = np.divmod(np.diff(bounds) - 1, capacity)
        rows, piece_indices = expand_group_indices(full_pieces + 1)
        lengths = np.where(piece_indices == 0, remainders[rows] + 1, capacity)
        offsets = counts_to_offsets(lengths)
        pieces = from_byte_buffer(
            token_ids, offsets * TOKEN_ID_DTYPE.itemsize, pa.binary()
        )
        return (
            batch["doc_id"].take(rows),
            piece_indices,
            offsets[:-1] - bounds[rows],
            lengths,
            pieces,
        )

    return map_texts(
        select_texts(docs),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
        SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign `sequence_id` and `offset` to each row, preserving other columns. `length` must be in [1, `capacity`].

    Duplicate rows are packed as separate pieces. The placement of equal-length pieces depends only on their
    content and the session's number of shuffle partitions, so it is deterministic across task retries.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(
        list(best_fit_decreasing(histogram, capacity)), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = spark.createDataFrame(pa.table(list(placements.T), names=Placement._fields))
    return (
        _rank_within_length(pieces)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Assign a zero-based rank within each length. Salting avoids skew, since most pieces may share one length."""
    n_salts = 4 * get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.selectExpr(
        "length", "struct(*) AS piece", f"pmod(xxhash64(*), {n_salts}) AS salt"
    )
    rank_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .selectExpr(
            "length",
            "salt",
            "sum(count) OVER (PARTITION BY length ORDER BY salt) - count AS earlier",
        )
    )
    rank_expr = (
        "earlier + row_number() OVER (PARTITION BY length, salt ORDER BY piece) - 1"
    )
    return salted.join(rank_offsets, ["length", "salt"]).selectExpr(
        "length", "piece", f"{rank_expr} AS rank"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids` and collect its pieces' `doc_ids` and `offsets` for attention masking."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list((offset, doc_id, ids))) AS pieces")
    )
    ids_expr = "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part))"
    return grouped.selectExpr(
        "sequence_id",
        f"{ids_expr} AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
