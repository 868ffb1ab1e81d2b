"""Raw layer ingestion: feed messages, the port dimension and the event archive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.operators import feed
from quaywatch.operators.joins import fingerprints, narrow_to
from quaywatch.operators.ports import (
    refused_updates,
    seed_dimension,
    get_dimension_upserts,
)
from quaywatch.operators.staging import get_as_of_time
from quaywatch.sources.scratch import cached, materialize
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse

UNDATED = "undated"

# Minimum batch size at which it is worth identifying lines with duplicate events up front.
MIN_BULK_LINES = 20_000


def filter_ingested_as_of(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw rows ingested at or before `as_of`."""
    return raw.filter(F.col("ingested_at") <= as_of)


def append_raw(raw: Table, rows: DataFrame, **progress: int) -> None:
    """Append raw rows and checkpoint the latest ingestion time, so later lookups avoid a full scan."""
    raw.append(rows, **progress)
    raw.record(
        newest_ingestion=clock.to_micros(get_latest_ingestion_time(raw)),
        newest_version=raw.version,
    )


def get_latest_ingestion_time(raw: Table) -> datetime:
    """Return the raw table's latest ingestion time, which the warehouse treats as the current time."""
    checkpoint = raw.progress
    appended = (
        raw.appended_since(checkpoint["newest_version"])
        if "newest_version" in checkpoint
        else None
    )
    if appended is None:
        return get_as_of_time(raw.read())
    return max(
        clock.from_micros(checkpoint["newest_ingestion"]), get_as_of_time(appended)
    )


def get_unprocessed_rows(
    raw: Table, checkpoint: Mapping[str, int], as_of: datetime
) -> tuple[DataFrame, dict[str, int]]:
    """Return the raw rows ingested by `as_of` that are new since `checkpoint`, and the next checkpoint.

    Each raw row is returned exactly once, even if it is appended with an ingestion time that is
    behind the checkpoint's watermark.
    """
    progress = {"raw_version": raw.version, "ingested_through": clock.to_micros(as_of)}
    if "raw_version" not in checkpoint:
        return filter_ingested_as_of(raw.read(), as_of), progress

    progress["ingested_through"] = max(
        progress["ingested_through"], checkpoint["ingested_through"]
    )
    appended = raw.appended_since(checkpoint["raw_version"])
    watermark = clock.from_micros(checkpoint["ingested_through"])
    if appended is None:
        raise RuntimeError(
            f"{raw.path} may only be appended to, but was changed in another way"
        )
    new_rows = filter_ingested_as_of(raw.read(), as_of).filter(
        F.col("ingested_at") > watermark
    )
    return new_rows.union(filter_ingested_as_of(appended, watermark)), progress


def ingest_feed(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append new feed events to the raw table, quarantine the other lines, and return the appended rows.

    Each line is classified once, and the results are committed to a ledger in a single write. The raw and
    quarantine tables are then updated from the ledger. This makes the job idempotent: replaying lines or
    failing at any point never duplicates an event or rejects a line as a duplicate of itself.
    """
    version_before = warehouse.raw_events.version
    _apply_ledger_changes(warehouse)
    with cached(
        feed.parse_lines(_get_unclassified_lines(warehouse.feed_ledger, lines))
    ) as parsed:
        if line_count := parsed.count():
            existing_events = warehouse.raw_events.read()
            warehouse.feed_ledger.append(
                feed.classify_lines(
                    parsed, existing_events, bulk=line_count >= MIN_BULK_LINES
                )
            )
    _apply_ledger_changes(warehouse)
    return warehouse.raw_events.appended_since(version_before)


def _get_unclassified_lines(ledger: Table, lines: DataFrame) -> DataFrame:
    """Return the lines not yet in the ledger, scanning only their `received_at` range.

    A restart replays all lines, so large batches are anti-joined on their keys first. This avoids
    shuffling the payloads of lines that are already classified.
    """
    if not ledger.version:
        return lines
    join_keys = ["line_id", "received_at"]
    range_exprs = ("unix_micros(min(received_at))", "unix_micros(max(received_at))")
    line_count, *time_range = lines.selectExpr("count(*)", *range_exprs).first()
    ledger_in_range = ledger.read().filter(
        F.col("received_at").between(
            *(clock.from_micros(micros or 0) for micros in time_range)
        )
    )
    classified = narrow_to(ledger_in_range, fingerprints(lines, join_keys), join_keys)
    if line_count >= MIN_BULK_LINES and not ledger_in_range.isEmpty():
        unmatched_filter = materialize(
            fingerprints(
                lines.select(*join_keys).join(classified, join_keys, "left_anti"),
                join_keys,
            )
        )
        lines = narrow_to(lines, unmatched_filter, join_keys)
        classified = narrow_to(ledger_in_range, unmatched_filter, join_keys)
    return lines.join(classified, join_keys, "left_anti")


def _apply_ledger_changes(warehouse: Warehouse) -> None:
    ledger = warehouse.feed_ledger
    version = warehouse.feed_ledger.version
    for table, append, select in (
        (warehouse.raw_events, append_raw, feed.accepted_events),
        (warehouse.refused_lines, Table.append, feed.refused_lines),
    ):
        processed_version = table.progress.get("ledger_version", 0)
        if processed_version < version:
            append(
                table,
                select(ledger.appended_since(processed_version)),
                ledger_version=version,
            )


def load_ports(warehouse: Warehouse, seed: DataFrame, updates: DataFrame) -> None:
    """Seed the port dimension on the first run, then upsert valid updates and quarantine invalid ones.

    The latest version of each port is kept, so updates may arrive out of order or be replayed.
    """
    if not warehouse.ports.version:
        warehouse.ports.replace(seed_dimension(seed))
    quarantine = warehouse.refused_updates
    quarantine.append(
        refused_updates(updates).join(quarantine.read(), "update_id", "left_anti")
    )
    warehouse.ports.upsert(get_dimension_upserts(warehouse.ports.read(), updates))


def get_current_ports(warehouse: Warehouse, seed: DataFrame) -> DataFrame:
    """Return the stored port dimension, or the seed rows if `load_ports` has not run yet."""
    return warehouse.ports.read() if warehouse.ports.version else seed


def archive_events(warehouse: Warehouse, as_of: datetime) -> None:
    """Add unarchived raw rows ingested by `as_of` to the archive's date partitions.

    Each partition that receives rows is compacted into a few large files; the others are untouched.
    """
    archive = warehouse.archive
    archive.finish()
    unprocessed, progress = get_unprocessed_rows(
        warehouse.raw_events, archive.progress, as_of
    )
    if progress == archive.progress:
        return
    new_rows = unprocessed.withColumn(
        "event_day",
        F.coalesce(clock.utc_date("event_timestamp").cast("string"), F.lit(UNDATED)),
    )
    # There are few enough distinct days to broadcast, which lets Spark prune the other partitions.
    affected_days = F.broadcast(new_rows.select("event_day").distinct())
    existing_rows = archive.read().join(affected_days, "event_day", "left_semi")
    archive.publish(new_rows.unionByName(existing_rows), **progress)
