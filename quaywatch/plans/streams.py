"""Queries that replay the input through a streaming job, stopping and resuming it between input batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions import clock
from quaywatch.jobs.alerting import import_alert_log
from quaywatch.jobs.ingest import get_latest_ingestion_time
from quaywatch.jobs.marts import compute_scores_from_activity, read_scores
from quaywatch.operators.alerts import find_breaches
from quaywatch.operators.panels import filter_since
from quaywatch.plans.common import (
    aggregate_by_port,
    result,
    create_seeded_warehouse,
    join_port_metrics,
    count_stored_rows,
    create_warehouse_with_alert_log,
)
from quaywatch.schemas import (
    CONFIRMED_DELIVERIES,
    HOURLY_COUNTS,
    SCORES,
    STAGED_EVENTS,
    VISITS,
)
from quaywatch.sources.inputs import Inputs
from quaywatch.streaming import live, models
from quaywatch.streaming.replay import TableReplay, run_replays
from quaywatch.warehouse import Warehouse


def _replay_raw_events(spark: SparkSession, folder: str) -> TableReplay:
    return TableReplay(Inputs(spark, folder).vessel_events, "ingested_at")


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed messages and return the events appended to the raw table."""
    inputs = Inputs(spark, folder)
    warehouse = create_seeded_warehouse(inputs)
    start_version = warehouse.raw_events.version
    run_replays(
        partial(models.start_feed_ingest, warehouse=warehouse),
        TableReplay(inputs.event_feed, "received_at"),
    )
    return result(warehouse.raw_events.appended_since(start_version))


def stream_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw events and return the resulting staging table."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        partial(models.start_staging, warehouse=warehouse),
        _replay_raw_events(spark, folder),
    )
    return result(warehouse.staged_events.read(), STAGED_EVENTS)


def stream_turnaround_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw events and return the resulting visits table."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        partial(models.start_visits, warehouse=warehouse),
        _replay_raw_events(spark, folder),
    )
    return result(warehouse.visits.read(), VISITS)


def stream_scores_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw events and return the resulting scores table."""
    warehouse = Warehouse.scratch(spark)
    ports = Inputs(spark, folder).ports
    run_replays(
        partial(models.start_scores, warehouse=warehouse, ports=ports),
        _replay_raw_events(spark, folder),
    )
    return result(warehouse.scores.read(), SCORES)


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts raised in the stream's last hour that are confirmed by that hour's final scores."""
    warehouse = create_warehouse_with_alert_log(spark, folder)
    ports = Inputs(spark, folder).ports
    start_version = warehouse.alert_log.version
    run_replays(
        partial(models.start_alerts, warehouse=warehouse, ports=ports),
        _replay_raw_events(spark, folder),
    )

    as_of = get_latest_ingestion_time(warehouse.raw_events)
    latest_hour = clock.truncate(as_of, clock.HOUR)
    join_keys = ["port_code", "alert_type"]
    final_breaches = find_breaches(
        compute_scores_from_activity(warehouse, ports, as_of, latest_hour), ports
    )
    raised_alerts = filter_since(
        warehouse.alert_log.appended_since(start_version), "triggered_at", latest_hour
    )
    return result(
        final_breaches.selectExpr(
            *join_keys, "score_hour", "congestion_score AS final_score"
        ).join(
            raised_alerts.selectExpr(
                *join_keys, "threshold_value", "congestion_score AS logged_score"
            ),
            join_keys,
        )
    )


def stream_feed_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed through one end-to-end stream and return each port's row counts, panel metrics and active alert."""
    inputs = Inputs(spark, folder)
    warehouse = create_seeded_warehouse(inputs)
    ports = inputs.ports
    import_alert_log(warehouse, inputs.alert_log)
    start_version = warehouse.alert_log.version
    feed_replay = TableReplay(inputs.event_feed, "received_at")
    run_replays(
        partial(models.start_live_warehouse, warehouse=warehouse, ports=ports),
        feed_replay,
    )

    latest_hour = clock.truncate(
        get_latest_ingestion_time(warehouse.raw_events), clock.HOUR
    )
    join_keys = ["port_code", "alert_type"]
    final_breaches = find_breaches(
        filter_since(read_scores(warehouse, latest_hour), "score_hour", latest_hour),
        ports,
    ).select(*join_keys)
    active_alerts = final_breaches.join(
        filter_since(
            warehouse.alert_log.appended_since(start_version),
            "triggered_at",
            latest_hour,
        ),
        join_keys,
        "left_semi",
    )
    live_feed = warehouse.panel("live_event_feed", {"port_code": "string"}).read()
    scores_panel = warehouse.panel(
        "current_scores",
        {name: SCORES[name] for name in ("port_code", "congestion_score")},
    )
    return result(
        join_port_metrics(
            count_stored_rows(warehouse, ports),
            aggregate_by_port(live_feed, "count(*) AS live_feed_rows"),
        )
        .drop("score_rows")
        .join(
            scores_panel.read().withColumnRenamed("congestion_score", "current_score"),
            "port_code",
            "left",
        )
        .join(active_alerts, "port_code", "left")
    )


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live arrival and departure counts per port and hour after the stream ends."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        partial(live.start_hourly_counts, warehouse=warehouse),
        _replay_raw_events(spark, folder),
    )
    return result(warehouse.hourly_counts.read(), HOURLY_COUNTS)


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return final counts per port for hourly windows closed by the watermark, excluding events dropped as late."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        partial(live.start_closed_hours, warehouse=warehouse),
        _replay_raw_events(spark, folder),
    )
    return warehouse.closed_hours.read()


def stream_vessel_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's last reported location, in-port status and planned departure time."""
    warehouse = Warehouse.scratch(spark)
    run_replays(
        partial(live.start_vessel_status, warehouse=warehouse),
        _replay_raw_events(spark, folder),
    )
    return result(warehouse.vessel_status.read())


def stream_alert_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful deliveries made within 15 minutes of their alert."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    replays = TableReplay(inputs.alert_log, "triggered_at"), TableReplay(
        inputs.alert_deliveries, "attempted_at"
    )
    run_replays(partial(live.start_receipt_matching, warehouse=warehouse), *replays)
    return result(warehouse.confirmed_deliveries.read(), CONFIRMED_DELIVERIES)
