"""Write WARC archives, and read them in parallel splits without an index.

A split can start mid-record, and a payload may itself contain whole records, so a successful parse does not prove
a record boundary. A boundary is valid only if a chain of successors reaches it from the start of the file:

1. Each task lists every offset in its split at which a record parses, with the offset of its successor.
2. Pointer jumping within the split resolves each candidate's chain to the offset where it exits the split.
3. Pointer jumping across splits, using joins, finds the offsets reachable from offset 0 in log(splits) rounds.
4. Each split is read from the one verified offset at which the chain enters it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.llm import files
from quaywatch.llm.tasks import Batches, Columns, iter_rows, map_partitions
from quaywatch.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    format_record,
    read_record,
)
from quaywatch.operators.joins import join_salted
from quaywatch.session import get_shuffle_partitions
from quaywatch.sources.scratch import materialize

SPLIT_BYTES = 1 << 22
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_LOCATION_COLUMNS = ["path", "offset"]


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to an empty folder, one archive per partition.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest id becomes a
    response, and the others become revisits of it. Rows tied for the highest id are all responses, and a null
    id sorts lowest. Null html is written as an empty payload, and a null URL as about:blank.
    Returns each file's `path` and `n_records`. Empty input writes no files.
    """
    spark = pages.sparkSession
    folder = files.resolve_output_folder(spark, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    salted_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "binary(url) AS url",
            "binary(coalesce(html, '')) AS payload",
        )
        .withColumn("content", F.expr("unhex(sha2(payload, 256))"))
        .withColumn(
            "salt", F.expr(f"pmod(hash(page_id), {4 * get_shuffle_partitions(spark)})")
        )
    )
    duplicate_payloads = (
        salted_pages.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(
            F.expr("max(page_id) AS original"),
            F.expr("count(*) AS copies"),
            F.expr("collect_set(salt) AS salts"),
        )
        .filter("copies > 1")
        .selectExpr("content", "original", "explode(salts) AS salt")
    )
    pages_with_original = salted_pages.join(
        materialize(duplicate_payloads), ["content", "salt"], "left"
    ).drop("salt")
    write_partition = partial(
        _write_archive, folder=folder, compress=compress, date=date
    )
    return materialize(
        map_partitions(
            pages_with_original, write_partition, "path string, n_records long"
        )
    )


def _write_archive(
    batches: Batches, folder: str, compress: bool, date: str
) -> Iterator[Columns]:
    rows = iter_rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    path = files.get_partition_path(folder, ".warc.gz" if compress else ".warc")
    n_records = 0
    with files.create(path) as stream:
        for row in chain([first_row], rows):
            stream.write(format_record(*_build_page_record(**row, date=date), compress))
            n_records += 1
    yield [path], [n_records]


def _build_page_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    content: bytes,
    original: int | None,
    date: str,
) -> tuple[dict[str, object], bytes]:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}:{content.hex()}').urn}>"

    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every record from the folder's `.warc` and `.warc.gz` files, including those written by other tools.

    Returns `path`, `offset`, `fields` (keyed by lower-case name), `payload` and its base32 SHA-1 `payload_digest`.
    Records nested in payloads are not returned. If a record chain breaks before the end of its file, reading
    raises an error with the file path and offset.
    """
    archives = materialize(
        files.list_files(spark, folder, "*.{warc,warc.gz}").filter("length > 0")
    )
    splits = archives.selectExpr(
        "*", f"explode(sequence(0, length - 1, {split_bytes})) AS offset"
    )
    candidates = map_partitions(
        splits.repartition(get_shuffle_partitions(spark)),
        partial(_find_candidates, split_bytes=split_bytes),
        "path string, offset long, successor long, target long",
    )
    num_rounds = (
        ((archives.agg(F.max("length")).first()[0] or 1) - 1) // split_bytes
    ).bit_length()
    entry_offsets = _find_reachable_offsets(
        archives.selectExpr("path", "0L AS offset"), materialize(candidates), num_rounds
    )
    return map_partitions(
        entry_offsets.join(archives, "path")
        .filter("offset < length")
        .repartition(get_shuffle_partitions(spark)),
        partial(_read_splits, split_bytes=split_bytes),
        "path string, offset long, fields map<string, string>, payload binary, payload_digest string",
    )


def _iter_splits(
    batches: Batches, split_bytes: int
) -> Iterator[tuple[str, int, int, int]]:
    """Yield each row's file path, file length, offset, and the end offset of the split that contains it."""
    for row in iter_rows(batches):
        end = (row["offset"] // split_bytes + 1) * split_bytes
        yield row["path"], row["length"], row["offset"], min(end, row["length"])


def _find_candidates(batches: Batches, split_bytes: int) -> Iterator[Columns]:
    for path, length, start, end in _iter_splits(batches, split_bytes):
        compressed, links = path.endswith(".gz"), []
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        with files.open_file(path) as stream:
            stream.seek(start)
            for match in re.finditer(
                re.escape(magic), stream.read(end - start + len(magic) - 1)
            ):
                offset = stream.seek(start + match.start())
                if read_record(stream, length, compressed, skip_block=True):
                    links.append((offset, stream.tell()))
        if links:
            offsets, successors = np.array(links).T
            yield [path] * len(links), offsets, successors, _find_chain_ends(
                offsets, successors
            )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    successor_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    jumps = np.where(
        offsets[successor_idx] == successors, successor_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        jumps = jumps[jumps]
    return successors[jumps]


def _find_reachable_offsets(
    start_offsets: DataFrame, candidates: DataFrame, num_rounds: int
) -> DataFrame:
    """Return the first `2**num_rounds` offsets at which each chain from `start_offsets` enters a split or ends."""
    targets = (
        candidates.selectExpr("path", "target AS offset")
        .union(start_offsets)
        .distinct()
    )
    entry_candidates = candidates.join(targets, _LOCATION_COLUMNS, "left_semi")
    jumps = entry_candidates.select(*_LOCATION_COLUMNS, "target")
    reachable = start_offsets
    for round_idx in range(num_rounds):
        if round_idx:
            jumps = jumps.join(
                jumps.toDF("path", "target", "further"), ["path", "target"]
            )
            jumps = jumps.selectExpr(*_LOCATION_COLUMNS, "further AS target")
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(
                jumps.join(reachable, _LOCATION_COLUMNS, "left_semi").select(
                    "path", "target"
                )
            )
        )
    return reachable


def _read_splits(batches: Batches, split_bytes: int) -> Iterator[Columns]:
    for path, length, start, end in _iter_splits(batches, split_bytes):
        rows, buffered_bytes = [], 0
        with files.open_file(path) as stream:
            stream.seek(start)
            while (offset := stream.tell()) < end:
                if not (record := read_record(stream, length, path.endswith(".gz"))):
                    raise ValueError(
                        f"the chain of records in {path} breaks at byte {offset}"
                    )
                payload = record.payload
                rows.append((path, offset, record.fields, payload, _digest(payload)))
                if (buffered_bytes := buffered_bytes + len(payload)) >= SPLIT_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        yield list(zip(*rows))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index of the pages written by `write_warc`.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. A revisit gets the size,
    digest and page id (as `refers_to`) of the response it references, or nulls if that response is missing.
    """
    metadata = materialize(
        records.selectExpr(
            "try_cast(fields['page-id'] AS long) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response",
        )
    )
    responses = metadata.filter("record_type = 'response'")
    originals = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    revisits = metadata.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    resolved_revisits = join_salted(
        revisits, originals, "response", spread_by="page_id", how="left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )
