"""Staging table loads: full rebuild, incremental merge and high-water mark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.jobs.ingest import filter_ingested_as_of, get_unprocessed_rows
from quaywatch.operators import staging
from quaywatch.operators.joins import (
    fingerprints,
    find_duplicate_fingerprints,
    split_by,
)
from quaywatch.operators.merge import DELETED, REPLACED, with_replaced_row
from quaywatch.operators.quality import flag_unknown_ports, hash_port_codes
from quaywatch.sources.scratch import cached, materialize, materialized
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse

_IS_NEWER = f"{REPLACED} IS NULL OR ingested_at > {REPLACED}.ingested_at"
_EVENT_KEY = ["event_id"]
_PORT_KEY = ["port_code"]

# Minimum number of raw rows at which it is worth identifying up front which ones need a shuffle.
MIN_BULK_ROWS = 50_000


def _add_updated_at(events: DataFrame, run_time: datetime) -> DataFrame:
    return events.withColumn("updated_at", F.lit(run_time))


def _is_bulk_load(raw: DataFrame) -> bool:
    return raw.count() >= MIN_BULK_ROWS


def _stage_full_load(table: Table, raw: DataFrame) -> tuple[DataFrame, bool]:
    """Stage raw rows, and return the events and whether to repartition them by date before writing.

    Most events have no duplicates, so in a bulk load they bypass the deduplication shuffle.
    """
    if not _is_bulk_load(raw):
        return staging.stage_events(raw), True
    duplicate_rows, unique_rows = split_by(
        raw,
        materialize(
            find_duplicate_fingerprints(staging.filter_valid_events(raw), _EVENT_KEY)
        ),
        _EVENT_KEY,
    )
    unique_events = staging.stage_unique_events(unique_rows)
    deduplicated = staging.stage_events(duplicate_rows)
    needs_repartition = table.is_scattered(unique_events)
    return (
        unique_events.union(
            deduplicated
            if needs_repartition
            else deduplicated.hint("rebalance", table.partition)
        ),
        needs_repartition,
    )


@contextmanager
def _stage_incremental_load(table: Table, raw: DataFrame) -> Iterator[DataFrame]:
    """Stage raw rows and yield the events, each joined to its existing version in the table.

    In a bulk load, only events that are duplicated or already stored are shuffled.
    """

    def stage_and_join_existing(reports: DataFrame, key_filter: DataFrame) -> DataFrame:
        existing = table.lookup(key_filter, _EVENT_KEY).select(
            *_EVENT_KEY, *table.remembered
        )
        return with_replaced_row(staging.stage_events(reports), existing, _EVENT_KEY)

    with materialized(fingerprints(raw, _EVENT_KEY)) as batch_filter:
        if not _is_bulk_load(raw):
            yield stage_and_join_existing(raw, batch_filter)
            return
        event_ids = (
            staging.filter_valid_events(raw)
            .select(*_EVENT_KEY)
            .union(table.lookup(batch_filter, _EVENT_KEY).select(*_EVENT_KEY))
        )
        duplicate_filter = materialize(
            find_duplicate_fingerprints(event_ids, _EVENT_KEY)
        )
    duplicate_rows, unique_rows = split_by(raw, duplicate_filter, _EVENT_KEY)
    yield stage_and_join_existing(duplicate_rows, duplicate_filter).unionByName(
        staging.stage_unique_events(unique_rows), allowMissingColumns=True
    )


def write_staging(
    warehouse: Warehouse,
    events: DataFrame,
    run_time: datetime,
    *,
    gather: bool = True,
    **progress: int,
) -> None:
    """Overwrite the staging table with staged events. `gather` is passed to `Table.replace`."""
    warehouse.staged_events.replace(
        _add_updated_at(events, run_time), gather=gather, **progress
    )


def _build_staging(
    warehouse: Warehouse, raw: DataFrame, run_time: datetime, **progress: int
) -> None:
    events, needs_repartition = _stage_full_load(warehouse.staged_events, raw)
    write_staging(warehouse, events, run_time, gather=needs_repartition, **progress)


def merge_into_staging(
    warehouse: Warehouse, raw: DataFrame, run_time: datetime, **progress: int
) -> None:
    """Stage raw rows and upsert new events and newer versions. Handles late and out-of-order rows."""
    table = warehouse.staged_events
    if not table.version:
        _build_staging(warehouse, raw, run_time, **progress)
        return
    with _stage_incremental_load(table, raw) as events:
        table.upsert(_add_updated_at(events.filter(_IS_NEWER), run_time), **progress)


def rebuild_staging(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild staging from the raw rows ingested by `as_of`. Downstream tables catch up on their next refresh."""
    raw, progress = get_unprocessed_rows(warehouse.raw_events, {}, as_of)
    _build_staging(warehouse, raw, as_of, **progress)
    for quarantine in (warehouse.quarantined_events, warehouse.quarantined_visits):
        if quarantine.version:
            quarantine.replace(quarantine.read().filter("false"))


def refresh_staging(warehouse: Warehouse, as_of: datetime) -> None:
    """Merge all unprocessed raw rows ingested by `as_of` into the staging table."""
    if is_quarantine_enabled(warehouse):
        rebuild_staging(warehouse, as_of)
    checkpoint = warehouse.staged_events.progress
    unprocessed, progress = get_unprocessed_rows(
        warehouse.raw_events, checkpoint, as_of
    )
    if not progress.items() <= checkpoint.items():
        merge_into_staging(warehouse, unprocessed, as_of, **progress)


def is_quarantine_enabled(warehouse: Warehouse) -> bool:
    """Return whether the models were last built with quarantine enabled for rows that fail data quality tests."""
    return "quarantine_version" in warehouse.staged_events.progress


@contextmanager
def _quarantine_unknown_ports(
    warehouse: Warehouse, raw: DataFrame, events: DataFrame, ports: DataFrame
) -> Iterator[DataFrame]:
    """Overwrite the quarantine with events at unknown ports, and yield all events with those marked `DELETED`.

    Unknown port codes are identified from the underlying raw rows, so the other events skip the join.
    """
    with cached(
        fingerprints(
            raw.select(*_PORT_KEY).distinct().join(ports, _PORT_KEY, "left_anti"),
            _PORT_KEY,
        )
    ) as unknown_port_filter:
        candidates, valid_events = split_by(events, unknown_port_filter, _PORT_KEY)
        with cached(flag_unknown_ports(materialize(candidates), ports)) as flagged:
            warehouse.quarantined_events.replace(
                flagged.filter("failed_test IS NOT NULL")
            )
            all_events = flagged.unionByName(valid_events, allowMissingColumns=True)
            yield all_events.withColumn(DELETED, F.expr("failed_test IS NOT NULL"))


def rebuild_staging_with_quarantine(
    warehouse: Warehouse, ports: DataFrame, as_of: datetime
) -> None:
    """Rebuild staging and quarantine events at unknown ports. This also enables quarantine for impossible visits.

    The staging table records the matching quarantine version in case a run fails between the two writes.
    """
    raw, progress = get_unprocessed_rows(warehouse.raw_events, {}, as_of)
    staged, needs_repartition = _stage_full_load(warehouse.staged_events, raw)
    with _quarantine_unknown_ports(warehouse, raw, staged, ports) as events:
        progress |= {
            "quarantine_version": warehouse.quarantined_events.version,
            "ports": hash_port_codes(ports),
        }
        write_staging(
            warehouse,
            events.filter(f"NOT {DELETED}"),
            as_of,
            gather=needs_repartition,
            **progress,
        )


def refresh_screened_staging(
    warehouse: Warehouse, ports: DataFrame, as_of: datetime
) -> None:
    """Update staging incrementally to match `rebuild_staging_with_quarantine`; rebuild if a port in use was removed.

    Quarantined events are reprocessed on every run, so they are released once their port is added.
    """
    table = warehouse.staged_events
    quarantine = warehouse.quarantined_events
    ports_hash = hash_port_codes(ports)
    removed_ports = (
        table.read()
        .select("port_code")
        .distinct()
        .join(ports, "port_code", "left_anti")
    )
    if not is_quarantine_enabled(warehouse) or (
        ports_hash != table.progress.get("ports") and not removed_ports.isEmpty()
    ):
        rebuild_staging_with_quarantine(warehouse, ports, as_of)
        return
    unprocessed, progress = get_unprocessed_rows(
        warehouse.raw_events, table.progress, as_of
    )
    input_rows = unprocessed.unionByName(
        quarantine.read(table.progress["quarantine_version"]), allowMissingColumns=True
    )
    with (
        _stage_incremental_load(table, input_rows) as staged,
        cached(staged.filter(_IS_NEWER)) as upserts,
        _quarantine_unknown_ports(warehouse, input_rows, upserts, ports) as events,
    ):
        changes = events.filter(f"NOT {DELETED} OR {REPLACED} IS NOT NULL")
        table.upsert(
            _add_updated_at(changes, as_of),
            quarantine_version=quarantine.version,
            ports=ports_hash,
            **progress,
        )


def load_above_high_water_mark(
    warehouse: Warehouse, raw: DataFrame, run_time: datetime
) -> None:
    """Stage only the raw rows after the latest stored event timestamp, and upsert them by event ID.

    This is the cheapest load because both predicates are pushed down to the scan, but it permanently skips
    late events and corrections. `merge_into_staging` backfills them, and `refresh_staging` never skips them.
    """
    table = warehouse.staged_events
    new_rows = filter_ingested_as_of(raw, run_time).filter(
        F.col("event_timestamp")
        > staging.get_max_timestamp(table.read(), "event_timestamp")
    )
    if not table.version:
        _build_staging(warehouse, new_rows, run_time)
        return
    with _stage_incremental_load(table, new_rows) as events:
        table.upsert(_add_updated_at(events, run_time))


def quarantine_rejected_reports(warehouse: Warehouse, raw: DataFrame) -> None:
    """Store the raw rows that fail validation, with all their columns and the rejection reason."""
    warehouse.rejected_reports.replace(staging.rejected_reports(raw))
