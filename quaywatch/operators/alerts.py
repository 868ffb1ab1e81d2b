"""Generate alerts from scores, and reconcile the alert log with delivery receipts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.functions.identifiers import stable_uuid
from quaywatch.operators.ordered import group_total, preceding_sum, with_window_columns
from quaywatch.schemas import ALERT_LOG_SCHEMA, conform_to_schema
from quaywatch.sources.scratch import materialize

DEFAULT_THRESHOLD = 75.0
CANDIDATE_THRESHOLDS = tuple(range(50, 101, 5))

# Alert templates: the symbol for each level, the message lines and the e-mail subject prefix.
LEVEL_SYMBOLS = {"LOW": "🟢", "MODERATE": "🟡", "HIGH": "🟠", "CRITICAL": "🔴"}
MESSAGE_LINES = (
    "%s PORT CONGESTION ALERT — %s (%s)",
    "Level: %s | Score: %s/100",
    "Berth utilisation: %s%% (%s/%s berths)",
    "Avg wait time: %s hrs",
    "Threshold: %s",
)
SUBJECT_PREFIX = "[PORT ALERT] Congestion at "

_ALERT_KEY = ["port_code", "alert_type"]


def format_alert_message(threshold: float) -> Column:
    """Format the alert message for a score row. Requires a `port_name` column."""
    symbols = ", ".join(
        f"{level!r}, {symbol!r}" for level, symbol in LEVEL_SYMBOLS.items()
    )
    values = (
        f"map({symbols})[congestion_level]",
        "port_name",
        "port_code",
        "congestion_level",
        "bround(congestion_score, 1)",
        "bround(berth_utilisation_pct, 1)",
        "active_vessels",
        "berth_capacity",
        "bround(avg_wait_hours, 1)",
        f"'{float(threshold)}'",
    )
    return F.format_string(
        "\n".join(MESSAGE_LINES),
        *(F.expr(f"coalesce(string({value}), 'n/a')") for value in values),
    )


def find_breaches(
    scores: DataFrame, ports: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the score rows at or above the threshold, with `port_name` and `alert_type` added."""
    return (
        scores.filter(f"congestion_score >= {float(threshold)}")
        .join(ports.selectExpr("port_code", "port_name"), "port_code")
        .withColumn("alert_type", F.expr("concat('CONGESTION_', congestion_level)"))
    )


def _alert_id(hour_start_us: str) -> Column:
    return stable_uuid("alert", hour_start_us, "alert_type", "port_code")


def get_alerts_raised_at(alert_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the alerts logged by a check at `as_of`. Imported alerts with the same timestamp are excluded by id."""
    expected_id = _alert_id(str(clock.floor_hour(as_of) * clock.HOUR_US))
    return alert_log.filter(
        (F.col("triggered_at") == as_of) & (F.col("alert_id") == expected_id)
    )


def _to_alert_log_rows(
    breaches: DataFrame, threshold: float, triggered_at: Column
) -> DataFrame:
    columns = {
        "alert_id": _alert_id("unix_micros(score_hour)"),
        "threshold_value": F.lit(threshold),
        "message": format_alert_message(threshold),
        "notified": F.lit(False),
        "notified_at": F.lit(None),
        "triggered_at": triggered_at,
    }
    return conform_to_schema(breaches.withColumns(columns), ALERT_LOG_SCHEMA)


def build_new_alerts(
    scores: DataFrame,
    ports: DataFrame,
    alert_log: DataFrame,
    as_of: datetime,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build log rows for breaches in `as_of`'s hour with no alert for that port and type since the hour began."""
    hour = F.lit(clock.truncate(as_of, clock.HOUR))
    breaches = find_breaches(
        scores.filter(F.col("score_hour") == hour), ports, threshold
    )
    existing_keys = (
        alert_log.filter(F.col("triggered_at") >= hour)
        .selectExpr(*_ALERT_KEY)
        .distinct()
    )
    return _to_alert_log_rows(
        breaches.join(existing_keys, _ALERT_KEY, "left_anti"), threshold, F.lit(as_of)
    )


def build_backfill_alerts(
    scores: DataFrame,
    ports: DataFrame,
    alert_log: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build log rows, timestamped at `score_hour`, for all breaches with no alert for that port, type and hour."""
    breaches = find_breaches(scores, ports, threshold).withColumn(
        "hour", clock.epoch_hour("score_hour")
    )
    existing_keys = alert_log.select(
        *_ALERT_KEY, clock.epoch_hour("triggered_at").alias("hour")
    ).distinct()
    return _to_alert_log_rows(
        breaches.join(existing_keys, [*_ALERT_KEY, "hour"], "left_anti"),
        threshold,
        F.col("score_hour"),
    )


def mark_delivered_alerts(alert_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the pending alerts that were delivered, marked as notified at their earliest successful delivery."""
    first_deliveries = (
        deliveries.filter("delivered AND attempted_at IS NOT NULL")
        .groupBy("alert_id")
        .agg(F.expr("true AS notified"), F.expr("min(attempted_at) AS notified_at"))
    )
    return (
        alert_log.filter("NOT notified")
        .drop("notified", "notified_at")
        .join(first_deliveries, "alert_id")
        .selectExpr(*ALERT_LOG_SCHEMA)
    )


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each alert's distinct attempt count, failed attempt count and first successful delivery time."""
    return (
        deliveries.selectExpr("delivery_id", "alert_id", "attempted_at", "delivered")
        .distinct()
        .groupBy("alert_id")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(NOT delivered) AS failed_attempts"),
            F.expr("min(attempted_at) FILTER (WHERE delivered) AS delivered_at"),
        )
    )


def outbox(alert_log: DataFrame, deliveries: DataFrame, ports: DataFrame) -> DataFrame:
    """Build the e-mail and webhook body for each alert that neither the log nor a receipt shows as delivered."""
    return (
        alert_log.filter("NOT notified")
        .join(summarize_deliveries(deliveries), "alert_id", "left")
        .filter("delivered_at IS NULL")
        .join(ports.selectExpr("port_code", "port_name"), "port_code", "left")
        .selectExpr(
            "alert_id",
            "port_code",
            "triggered_at",
            "coalesce(failed_attempts, 0) AS failed_attempts",
            f"concat({SUBJECT_PREFIX!r}, coalesce(port_name, port_code)) AS email_subject",
            "message AS email_body",
            "to_json(struct(message AS text)) AS webhook_body",
        )
    )


def sweep_thresholds(
    scores: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the breach hours, affected ports and breach onsets for each threshold."""
    previous_score = "lag(congestion_score) OVER (PARTITION BY port_code ORDER BY score_hour) AS score_before"
    count_exprs = ["count(*) AS hours"]
    for i, threshold in enumerate(thresholds):
        count_exprs += [
            f"count_if(congestion_score >= {threshold}) AS breaches_{i}",
            f"count_if(congestion_score >= {threshold} AND (score_before >= {threshold}) IS NOT TRUE) AS onsets_{i}",
        ]
    totals_sql = ", ".join(
        f"""struct({threshold} AS threshold,
                   coalesce(sum(breaches_{i}), 0) AS breach_hours,
                   count_if(breaches_{i} > 0) AS ports_affected,
                   coalesce(sum(onsets_{i}), 0) AS onsets,
                   100 * sum(breaches_{i}) / sum(hours) AS breach_pct)"""
        for i, threshold in enumerate(thresholds)
    )
    port_counts = (
        scores.selectExpr("*", previous_score)
        .groupBy("port_code")
        .agg(*map(F.expr, count_exprs))
    )
    return port_counts.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )


def build_delivery_report(alert_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Report delivery counts, attempts and latency per UTC day and alert type.

    The median is exact. `median()` would hold a whole day's latencies in one task's memory, so the
    two middle values are selected by rank instead.
    """
    group_keys = ["utc_date", "alert_type"]
    alerts = alert_log.join(
        summarize_deliveries(deliveries), "alert_id", "left"
    ).select(
        clock.utc_date("triggered_at").alias("utc_date"),
        "alert_type",
        "alert_id",
        "attempts",
        clock.micros_between("triggered_at", "delivered_at").alias("latency_us"),
    )
    is_delivered = "int(latency_us IS NOT NULL)"
    window_columns = {
        "faster": preceding_sum(is_delivered),
        "delivered": group_total(is_delivered),
    }
    return (
        with_window_columns(
            materialize(alerts), group_keys, ["latency_us", "alert_id"], window_columns
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS alerts"),
            F.expr("coalesce(sum(attempts), 0) AS attempts"),
            F.expr("count_if(attempts IS NULL) AS never_attempted"),
            F.expr("count(latency_us) AS delivered_alerts"),
            F.expr(
                "avg(latency_us) FILTER (WHERE abs(2 * faster + 1 - delivered) <= 1) / 1e6 AS median_latency_s"
            ),
            F.expr("max(latency_us) / 1e6 AS max_latency_s"),
        )
    )
