"""Streaming jobs that incrementally update the warehouse's core tables.

Each micro-batch uses the same merges as the scheduled job. State is held in the tables themselves,
so late data is never dropped and reprocessing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quaywatch.functions import clock
from quaywatch.jobs import alerting, marts
from quaywatch.jobs.dashboard import DashboardState, publish_panels
from quaywatch.jobs.ingest import append_raw, ingest_feed, get_latest_ingestion_time
from quaywatch.jobs.staging import refresh_staging
from quaywatch.operators.alerts import DEFAULT_THRESHOLD
from quaywatch.sources.channels import Channel
from quaywatch.streaming.runner import is_new_batch, start
from quaywatch.warehouse import Warehouse


def start_feed_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each new event from a stream of feed lines to the raw table once, and quarantine the other lines."""
    return start(
        lines,
        warehouse,
        "feed_ingest",
        lambda batch_df, _: ingest_feed(warehouse, batch_df),
        every,
    )


def start_live_warehouse(
    lines: DataFrame,
    warehouse: Warehouse,
    ports: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    channels: Sequence[Channel] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Update the raw table, models, alerts and dashboard panels from a stream of feed lines.

    Updates are not gated by data quality tests. If `channels` is given, each batch also sends the alerts it logs.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest_feed(warehouse, batch_df)
        as_of = _stage_raw_events(warehouse)
        marts.refresh_scores(warehouse, ports, as_of)
        alerting.raise_alerts(
            warehouse,
            marts.read_scores(warehouse, since=as_of),
            ports,
            as_of,
            threshold,
        )
        if channels:
            alerting.deliver_new_alerts(warehouse, ports, channels, as_of)
        publish_panels(warehouse, DashboardState.of(warehouse, ports, as_of))

    return start(lines, warehouse, "live_warehouse", process_batch, every)


def _stage_raw_events(warehouse: Warehouse) -> datetime:
    as_of = get_latest_ingestion_time(warehouse.raw_events)
    refresh_staging(warehouse, as_of)
    return as_of


def _start_staging_stream(
    raw: DataFrame,
    warehouse: Warehouse,
    name: str,
    after_staging: Callable[[datetime], None],
    every: str | None,
) -> StreamingQuery:
    """Append each batch to the raw table, stage it and call `after_staging`. Run only one such stream per warehouse."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(warehouse.raw_events, batch_id):
            append_raw(warehouse.raw_events, batch_df, batch_id=batch_id)
        after_staging(_stage_raw_events(warehouse))

    return start(raw, warehouse, name, process_batch, every)


def start_staging(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the staging table from a stream of raw events."""
    return _start_staging_stream(raw, warehouse, "staging", lambda as_of: None, every)


def start_visits(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the staging and visit tables from a stream of raw events."""
    return _start_staging_stream(
        raw,
        warehouse,
        "visits",
        lambda as_of: marts.refresh_visits(warehouse, as_of),
        every,
    )


def start_scores(
    raw: DataFrame, warehouse: Warehouse, ports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the staging, visit and score tables from a stream of raw events."""
    return _start_staging_stream(
        raw,
        warehouse,
        "scores",
        lambda as_of: marts.refresh_scores(warehouse, ports, as_of),
        every,
    )


def start_alerts(
    raw: DataFrame,
    warehouse: Warehouse,
    ports: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Log alerts from a stream of raw events. Only the current hour is scored, and scores are not persisted."""

    def evaluate_alerts(as_of: datetime) -> None:
        scores_df = marts.compute_scores_from_activity(
            warehouse, ports, as_of, since=clock.truncate(as_of, clock.HOUR)
        )
        alerting.raise_alerts(warehouse, scores_df, ports, as_of, threshold)

    return _start_staging_stream(raw, warehouse, "alerts", evaluate_alerts, every)
