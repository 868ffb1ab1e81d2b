"""Queries that raise alerts and track their delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions import clock
from quaywatch.jobs import alerting
from quaywatch.operators import alerts
from quaywatch.operators.alerts import DEFAULT_THRESHOLD
from quaywatch.plans.common import (
    derive_models,
    result,
    create_warehouse_with_alert_log,
)
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse


def current_breaches(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ports at or above the threshold this hour, highest score first, including those already alerted."""
    models = derive_models(spark, folder)
    breaches = alerts.find_breaches(
        models.scores(clock.truncate(models.as_of, clock.HOUR)), models.ports, threshold
    )
    columns = [
        "port_code",
        "port_name",
        "alert_type",
        "congestion_score",
        "berth_utilisation_pct",
        "avg_wait_hours",
    ]
    return result(breaches, columns).orderBy("congestion_score", ascending=False)


def alert_check(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Log and return new alerts for ports at or above the threshold this hour."""
    models = derive_models(spark, folder)
    scores = models.scores(clock.truncate(models.as_of, clock.HOUR))
    new_alerts = alerting.raise_alerts(
        create_warehouse_with_alert_log(spark, folder),
        scores,
        models.ports,
        models.as_of,
        threshold,
    )
    return result(new_alerts.drop("notified_at"))


def alert_backfill(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Backfill and return missing alerts for all breaches in the score history."""
    models = derive_models(spark, folder)
    new_alerts = alerting.backfill_alerts(
        create_warehouse_with_alert_log(spark, folder),
        models.scores(),
        models.ports,
        threshold,
    )
    return result(
        new_alerts,
        [
            "port_code",
            "triggered_at",
            "alert_type",
            "congestion_score",
            "threshold_value",
        ],
    )


def mark_notified(spark: SparkSession, folder: str) -> DataFrame:
    """Merge delivery receipts into the alert log and return it with a `changed` flag on each row."""
    warehouse = create_warehouse_with_alert_log(spark, folder)
    updated_alerts = alerting.mark_delivered(
        warehouse, Inputs(spark, folder).alert_deliveries
    )
    return (
        warehouse.alert_log.read()
        .select(
            "alert_id",
            "port_code",
            "alert_type",
            "triggered_at",
            "notified",
            "notified_at",
        )
        .join(
            updated_alerts.selectExpr("alert_id", "true AS changed"), "alert_id", "left"
        )
        .fillna({"changed": False})
    )


def alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write the email and webhook payloads for undelivered alerts to the outbox and return them."""
    inputs = Inputs(spark, folder)
    return alerting.write_outbox(
        Warehouse.scratch(spark),
        inputs.alert_log,
        inputs.alert_deliveries,
        inputs.ports,
    )


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count breach hours, affected ports and breach onsets for each threshold from 50 to 100."""
    return alerts.sweep_thresholds(derive_models(spark, folder).scores())


def alert_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report attempts, deliveries, and median and maximum delivery latency by day and alert type."""
    inputs = Inputs(spark, folder)
    return alerts.build_delivery_report(inputs.alert_log, inputs.alert_deliveries)
