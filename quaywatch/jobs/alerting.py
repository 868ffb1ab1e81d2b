"""Jobs that raise alerts, dispatch them and track delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.operators import alerts
from quaywatch.operators.alerts import DEFAULT_THRESHOLD
from quaywatch.sources.channels import Channel, send_alerts
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse


def import_alert_log(warehouse: Warehouse, alert_log_df: DataFrame) -> None:
    """Seed the warehouse alert log from an existing log, unless it is already initialized."""
    if not warehouse.alert_log.version:
        warehouse.alert_log.replace(alert_log_df)


def _append_and_get_new_rows(table: Table, df: DataFrame) -> DataFrame:
    previous_version = table.version
    table.append(df)
    return table.appended_since(previous_version)


def raise_alerts(
    warehouse: Warehouse,
    scores: DataFrame,
    ports: DataFrame,
    as_of: datetime,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Log and return alerts for ports at or above the threshold in the current hour, skipping existing alerts."""
    alert_log = warehouse.alert_log
    return _append_and_get_new_rows(
        alert_log,
        alerts.build_new_alerts(scores, ports, alert_log.read(), as_of, threshold),
    )


def backfill_alerts(
    warehouse: Warehouse,
    scores: DataFrame,
    ports: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Log and return missing alerts for threshold breaches across all hours."""
    alert_log = warehouse.alert_log
    return _append_and_get_new_rows(
        alert_log,
        alerts.build_backfill_alerts(scores, ports, alert_log.read(), threshold),
    )


def mark_delivered(warehouse: Warehouse, deliveries_df: DataFrame) -> DataFrame:
    """Mark pending alerts with a successful delivery receipt as notified, and return them."""
    alert_log = warehouse.alert_log
    previous_version = warehouse.alert_log.version
    alert_log.upsert(alerts.mark_delivered_alerts(alert_log.read(), deliveries_df))
    return alert_log.upserted_since(previous_version)


def write_outbox(
    warehouse: Warehouse,
    alert_log_df: DataFrame,
    deliveries_df: DataFrame,
    ports: DataFrame,
) -> DataFrame:
    """Overwrite the outbox with one JSON line per undelivered alert for an external sender, and return its rows."""
    warehouse.outbox.publish(alerts.outbox(alert_log_df, deliveries_df, ports))
    return warehouse.outbox.read()


def dispatch_alerts(
    warehouse: Warehouse,
    ports: DataFrame,
    channels: Sequence[Channel],
    run_time: datetime,
) -> DataFrame:
    """Send each pending alert, trying channels in order until one succeeds, and return receipts for all attempts.

    Receipts are written before the alert log is updated, and alerts with a successful receipt are never resent.
    Delivery is at-least-once: a task that fails between sending and writing its receipts resends on retry.
    """
    deliveries = warehouse.alert_deliveries
    pending_df = alerts.outbox(warehouse.alert_log.read(), deliveries.read(), ports)
    receipts_df = _send_and_record_receipts(deliveries, pending_df, channels, run_time)
    mark_delivered(warehouse, deliveries.read())
    return receipts_df


def deliver_new_alerts(
    warehouse: Warehouse, ports: DataFrame, channels: Sequence[Channel], as_of: datetime
) -> None:
    """Send alerts as `dispatch_alerts` does, but only those raised at `as_of` and not yet attempted.

    Retrying a run that failed after logging the alerts sends them. Repeating a completed run sends nothing.
    """
    alert_log = warehouse.alert_log
    deliveries = warehouse.alert_deliveries
    is_current_run = F.col("attempted_at") == as_of
    raised_df = alerts.get_alerts_raised_at(alert_log.read(), as_of)
    receipts_df = deliveries.read().filter(is_current_run)
    _send_and_record_receipts(
        deliveries,
        alerts.outbox(raised_df, receipts_df, ports).filter("failed_attempts = 0"),
        channels,
        as_of,
    )
    alert_log.upsert(
        alerts.mark_delivered_alerts(
            raised_df, deliveries.read().filter(is_current_run)
        )
    )


def _send_and_record_receipts(
    deliveries: Table,
    outbox_df: DataFrame,
    channels: Sequence[Channel],
    run_time: datetime,
) -> DataFrame:
    audit_columns = {
        "delivery_id": F.expr(f"xxhash64(alert_id, attempt, {deliveries.version})"),
        "attempted_at": F.lit(run_time),
    }
    return _append_and_get_new_rows(
        deliveries, send_alerts(outbox_df, channels).withColumns(audit_columns)
    )
