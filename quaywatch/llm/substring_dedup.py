"""Substring deduplication: remove long passages that occur in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content. A window's
*anchor* is its minimizer (the smallest hash of its word n-grams), and consecutive windows with the same anchor
form a *passage*. Equal windows have equal anchors, so a passage is only searched in its anchor's shard.

1. Shuffle only hashes to find anchors that occur under at least two ids. No other window can be a duplicate.
2. Deduplicate the passages of those anchors and send each one to its shard once.
3. Index each shard and query it with its own passages using backward search. Emit an interval wherever the
   match with an earlier document is at least one window long.
4. Join the intervals back to every occurrence of the passage and remove those words from the documents.

Boilerplate can cause skew by giving many distinct passages the same anchor. Windows with such a hot anchor are
partitioned by their own hash instead, which distributes them evenly and still co-locates equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.llm.arrays import (
    KarpRabin,
    counts_to_offsets,
    to_list_array,
    mix64,
    tokenize_whitespace,
    expand_group_indices,
)
from quaywatch.llm.bloom import BloomFilter
from quaywatch.llm.fm_index import SEPARATOR, FmIndex
from quaywatch.llm.rows import select_texts
from quaywatch.llm.tasks import Batches, Columns, map_partitions, map_texts
from quaywatch.operators.joins import join_salted
from quaywatch.sources.scratch import materialize

WINDOW = 50
ANCHOR_WORDS = 10
SHARD_BYTES = 1 << 21
MAX_PASSAGES_PER_ANCHOR = 4096

_INTERVALS_TYPE = "array<struct<start: int, end: int>>"
_ROW_KEY = "concat_ws(':', doc_id, text_hash) AS row_key"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `removed` (word index intervals, end
    exclusive) and `text` (the remaining words joined by single spaces). Windows are matched against the original
    input. Duplicates within a document, or among rows with the same id, are ignored. Rows with a null id are
    excluded from matching. A null text has no words. `shard_bytes` and `max_passages_per_anchor` bound per-task
    memory and do not affect the result.
    """
    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    occurrences, passages = _find_shared_passages(texts_with_id, window)
    hot_anchors = (
        passages.groupBy("anchor").count().filter(f"count > {max_passages_per_anchor}")
    )
    if not hot_anchors.isEmpty():
        occurrences, passages = _find_shared_passages(
            texts_with_id, window, BloomFilter.of(hot_anchors, "anchor")
        )

    # Both joins against the texts use the same columns and join key, so they can reuse one shuffle.
    keyed_texts = texts.selectExpr(_ROW_KEY, "doc_id", "text")
    passages_by_row = passages.groupBy(F.expr(_ROW_KEY)).agg(
        F.expr("collect_list((anchor, passage, last_id, start, length)) AS wanted")
    )
    passage_texts = map_texts(
        keyed_texts.join(passages_by_row, "row_key"),
        _extract_passage_texts,
        "anchor long, passage long, first_id long, last_id long, text binary",
    )
    matches = map_partitions(
        passage_texts.repartition("anchor").sortWithinPartitions("anchor"),
        partial(_search_shards, window=window, shard_bytes=shard_bytes),
        f"anchor long, passage long, first_id long, in_first {_INTERVALS_TYPE}, in_later {_INTERVALS_TYPE}",
    )
    return map_texts(
        keyed_texts.join(_intervals_by_row(occurrences, matches), "row_key", "left"),
        _remove_intervals,
        f"doc_id long, n_words long, n_removed long, removed {_INTERVALS_TYPE}, text string",
    )


def _find_shared_passages(
    texts: DataFrame, window: int, hot_anchors: BloomFilter | None = None
) -> tuple[DataFrame, DataFrame]:
    """For anchors shared by multiple ids, return all passage occurrences and each passage's first occurrence."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(hot_anchors)
    schema = (
        "doc_id long, text_hash long, anchor long, passage long, start int, length int"
    )
    all_occurrences = materialize(
        map_texts(
            texts,
            lambda batch: _find_passages(batch, window, broadcast_filter.value),
            schema,
        )
    )

    # A bitmask records which of the 64 salts each anchor uses, so the join is salted without an extra pass.
    salted = all_occurrences.withColumn("salt", F.expr("pmod(hash(doc_id), 64)"))
    shared_anchors = (
        salted.groupBy("anchor")
        .agg(
            F.expr("min(doc_id) < max(doc_id) AS shared"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .filter("shared")
        .selectExpr(
            "anchor",
            "explode(filter(sequence(0, 63), salt -> getbit(salts, salt) = 1)) AS salt",
        )
    )
    occurrences = materialize(
        salted.join(shared_anchors, ["anchor", "salt"], "left_semi").drop("salt")
    )
    passages = occurrences.groupBy("anchor", "passage").agg(
        F.expr("min((doc_id, text_hash, start, length)) AS first"),
        F.expr("max(doc_id) AS last_id"),
    )
    return occurrences, materialize(
        passages.select("anchor", "passage", "first.*", "last_id")
    )


def _find_passages(
    batch: pa.RecordBatch, window: int, hot_anchors: BloomFilter | None
) -> Columns:
    words = tokenize_whitespace(batch["text"])
    hashes = KarpRabin(words.hashes())
    rows, positions = expand_group_indices(
        np.maximum(np.diff(words.bounds) - window + 1, 0)
    )
    if not len(rows):
        return ()
    starts = words.bounds[rows] + positions
    anchor_words = min(ANCHOR_WORDS, (window + 1) // 2)
    anchors = mix64(
        _sliding_minimum(hashes.windows(anchor_words), window - anchor_words + 1)[
            starts
        ]
    )
    if hot_anchors:
        hot_windows = hot_anchors.find(anchors)
        anchors[hot_windows] = hashes.between(
            starts[hot_windows], starts[hot_windows] + window
        )

    # Periodic text keeps the same anchor indefinitely, so runs are also split every `window` windows.
    run_starts = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    first_windows = np.flatnonzero(
        expand_group_indices(np.diff(run_starts, append=len(rows)))[1] % window == 0
    )
    lengths = np.diff(first_windows, append=len(rows)) + window - 1
    passage_hashes = hashes.between(
        starts[first_windows], starts[first_windows] + lengths
    )
    doc_keys = batch.select(["doc_id", "text_hash"]).take(rows[first_windows])
    return (
        *doc_keys.columns,
        anchors[first_windows].view(np.int64),
        passage_hashes.view(np.int64),
        positions[first_windows],
        lengths,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return map(bytes.split, batch["text"].cast(pa.binary()).to_pylist())


def _extract_passage_texts(batch: pa.RecordBatch) -> Columns:
    anchors, passage_hashes, last_ids, starts, lengths = (
        batch["wanted"].flatten().flatten()
    )
    rows, _ = expand_group_indices(batch["wanted"].value_lengths().to_numpy())
    words = list(_split_texts(batch))
    spans = zip(rows.tolist(), starts.to_pylist(), lengths.to_pylist())
    passage_texts = [
        b" ".join(words[row][start : start + length]) for row, start, length in spans
    ]
    return anchors, passage_hashes, batch["doc_id"].take(rows), last_ids, passage_texts


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted passages into shards, each ending at the first anchor boundary at or past `shard_bytes`."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        offsets = counts_to_offsets(pc.binary_length(buffer["text"]).to_numpy())
        start = 0
        for boundary in np.flatnonzero(anchors[1:] != anchors[:-1]) + 1:
            if offsets[boundary] - offsets[start] >= shard_bytes:
                yield buffer[start:boundary]
                start = boundary
        buffer = buffer[start:]
    if buffer:
        yield buffer


def _search_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Search each passage once for its first document, and once more for all later documents that contain it."""
    for shard in _iter_shards(batches, shard_bytes):
        words = pc.split_pattern(shard["text"], " ")
        symbols, counts = (
            words.flatten().dictionary_encode(),
            words.value_lengths().to_numpy(),
        )
        text = np.insert(symbols.indices.to_numpy() + 1, np.cumsum(counts), SEPARATOR)
        ids = np.concatenate(
            [shard["first_id"].to_numpy(), shard["last_id"].to_numpy()]
        )
        first_ranks, last_ranks = np.unique(ids, return_inverse=True)[1].reshape(2, -1)
        index = FmIndex(
            text, np.repeat(first_ranks, counts + 1), len(symbols.dictionary) + 1
        )

        in_first = index.matching_statistics(text, first_ranks)
        in_later, is_duplicated = np.zeros_like(in_first), np.repeat(
            last_ranks > first_ranks, counts + 1
        )
        in_later[is_duplicated] = index.matching_statistics(
            text[is_duplicated], last_ranks[last_ranks > first_ranks]
        )
        intervals = [
            _find_maximal_matches(match_lengths, counts_to_offsets(counts + 1), window)
            for match_lengths in (in_first, in_later)
        ]
        yield shard["anchor"], shard["passage"], shard["first_id"], *intervals


def _find_maximal_matches(
    match_lengths: np.ndarray, offsets: np.ndarray, window: int
) -> pa.ListArray:
    """Return each passage's matches of at least `window` words that are not contained in a longer match."""
    positions = np.flatnonzero(
        (match_lengths >= window) & (match_lengths >= np.roll(match_lengths, 1))
    )
    starts = (
        positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
    ).astype(np.int32)
    intervals = pa.StructArray.from_arrays(
        [starts, starts + match_lengths[positions]], ["start", "end"]
    )
    return to_list_array(np.searchsorted(positions, offsets), intervals)


def _intervals_by_row(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    nonempty_matches = matches.filter("size(in_first) + size(in_later) > 0").selectExpr(
        "(anchor, passage) AS content", "first_id", "in_first", "in_later"
    )
    keyed_occurrences = occurrences.selectExpr(
        "(anchor, passage) AS content", _ROW_KEY, "doc_id", "start AS shift"
    )
    return (
        join_salted(keyed_occurrences, nonempty_matches, "content", spread_by="doc_id")
        .selectExpr(
            "row_key", "shift", "inline(if(doc_id = first_id, in_first, in_later))"
        )
        .groupBy("row_key")
        .agg(
            F.expr(
                "sort_array(collect_list(array(shift + start, shift + end))) AS intervals"
            )
        )
    )


def _remove_intervals(batch: pa.RecordBatch) -> Columns:
    results = []
    for words, intervals in zip(_split_texts(batch), batch["intervals"].to_pylist()):
        n_words, removed = len(words), []
        for start, end in intervals or ():
            if removed and start <= removed[-1][1]:
                removed[-1] = (removed[-1][0], max(removed[-1][1], end))
            else:
                removed.append((start, end))
        for start, end in reversed(removed):
            del words[start:end]
        results.append((n_words, n_words - len(words), removed, b" ".join(words)))
    return batch["doc_id"], *zip(*results)
