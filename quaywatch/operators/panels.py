"""Dashboard panel queries, each returning a small result from scores, visits, raw events or the alert log."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock, exact, levels

ALL_PORTS = "All"


def filter_since(df: DataFrame, timestamp_column: str, start: datetime) -> DataFrame:
    """Keep rows at or after `start`. The bound is a literal, so the filter is pushed down to the Parquet scan."""
    return df.filter(
        f"{timestamp_column} >= timestamp_micros({clock.to_micros(start)})"
    )


def filter_from_today(
    df: DataFrame, timestamp_column: str, as_of: datetime
) -> DataFrame:
    """Keep rows from the start of the UTC day containing `as_of`, including future-dated rows."""
    return filter_since(df, timestamp_column, clock.truncate(as_of, clock.DAY))


def filter_current_hour(scores: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the scores for the hour containing `as_of`."""
    return scores.filter(F.col("score_hour") == clock.truncate(as_of, clock.HOUR))


def filter_ports(
    df: DataFrame, port_codes: str | Iterable[str] | None = ALL_PORTS
) -> DataFrame:
    """Filter to one or more port codes. Passing "All" or None keeps every row."""
    if port_codes is None or port_codes == ALL_PORTS:
        return df
    return df.filter(
        F.col("port_code").isin(
            [port_codes] if isinstance(port_codes, str) else list(port_codes)
        )
    )


def port_choices(ports: DataFrame) -> DataFrame:
    """Return the sorted, distinct port codes for the port selector."""
    return ports.select("port_code").distinct().orderBy("port_code")


def current_scores(scores: DataFrame, as_of: datetime) -> DataFrame:
    """Return each port's score, level and colour band for the current hour, highest score first."""
    return (
        filter_current_hour(scores, as_of)
        .select("port_code", "congestion_score", "congestion_level")
        .withColumn("band", levels.SCORE_COLOURS.of("congestion_score"))
        .orderBy(F.desc("congestion_score"))
    )


def get_berth_utilisation(
    scores: DataFrame, ports: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each port's berth utilisation and gauge colour for the current hour, highest utilisation first."""
    return (
        filter_current_hour(scores, as_of)
        .join(ports, "port_code")
        .select("port_code", "port_name", "berth_utilisation_pct")
        .withColumn("band", levels.UTILISATION_COLOURS.of("berth_utilisation_pct"))
        .orderBy(F.desc("berth_utilisation_pct"))
    )


def unresolved_alerts(alert_log: DataFrame) -> DataFrame:
    """Return one row with the pending alert count and its badge colour."""
    pending = alert_log.filter("NOT notified").selectExpr(
        "count(*) AS unresolved_alerts"
    )
    return pending.withColumn(
        "band", levels.PENDING_ALERT_COLOURS.of("unresolved_alerts")
    )


def get_longest_open_visits(open_visits: DataFrame, limit: int = 20) -> DataFrame:
    """Return the `get_open_visits` rows with the earliest arrival times."""
    return (
        open_visits.orderBy("arrived_at", "arrival_event_id")
        .selectExpr(
            "arrival_event_id",
            "port_code",
            "vessel_name",
            "berth_id",
            "cargo_type",
            "hours_in_port",
            "expected_duration_hrs",
            "running_delay_hrs AS delay_hrs",
        )
        .limit(limit)
    )


def compute_headline_kpis(
    scores: DataFrame, raw_events: DataFrame, visits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with today's mean score, raw movement count, mean delay, delay rate and colour bands."""
    facts = (
        filter_from_today(scores, "score_hour", as_of)
        .selectExpr("bigint(congestion_score * 100) AS score")
        .unionByName(
            filter_from_today(raw_events, "event_timestamp", as_of).selectExpr(
                "true AS movement"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            filter_from_today(visits, "arrived_at", as_of).selectExpr(
                "is_delayed", "bigint(delay_hrs * 100) AS delay"
            ),
            allowMissingColumns=True,
        )
    )
    return facts.agg(
        exact.rounded_ratio("sum(score)", "100 * count(score)", 1).alias(
            "avg_congestion_score"
        ),
        F.count("movement").alias("total_movements"),
        exact.rounded_ratio(
            "sum(if(is_delayed, delay, 0))", "100 * count_if(is_delayed)", 2
        ).alias("avg_delay_hrs"),
        exact.rounded_ratio("100 * count_if(is_delayed)", "count(is_delayed)", 1).alias(
            "delay_rate_pct"
        ),
    ).withColumns(
        {
            "score_band": levels.MEAN_SCORE_COLOURS.of("avg_congestion_score"),
            "delay_band": levels.DELAY_RATE_COLOURS.of("delay_rate_pct"),
        }
    )


def get_score_trend(
    scores: DataFrame, as_of: datetime, port_codes: Iterable[str] | None = None
) -> DataFrame:
    """Return the selected ports' scores for the last 24 hours, oldest first."""
    recent_scores = filter_ports(
        filter_since(scores, "score_hour", as_of - clock.DAY), port_codes
    )
    return recent_scores.select("score_hour", "port_code", "congestion_score").orderBy(
        "score_hour"
    )


def summarize_trend(trend: DataFrame) -> DataFrame:
    """Compute the number of data points and the mean, maximum and latest score per port."""
    return trend.groupBy("port_code").agg(
        F.expr("count(*) AS points"),
        F.expr("bigint(sum(congestion_score) * 100) / (100 * count(*)) AS mean_score"),
        F.expr("max(congestion_score) AS max_score"),
        F.expr("max_by(congestion_score, score_hour) AS last_score"),
    )


def count_movements_by_hour(raw_events: DataFrame, as_of: datetime) -> DataFrame:
    """Count today's raw arrivals and departures by UTC hour of day."""
    return (
        filter_from_today(raw_events, "event_timestamp", as_of)
        .groupBy(clock.utc_hour_of_day("event_timestamp").alias("hour"))
        .agg(
            F.expr("count_if(event_type = 'ARRIVAL') AS arrivals"),
            F.expr("count_if(event_type = 'DEPARTURE') AS departures"),
        )
        .selectExpr(
            "concat(lpad(hour, 2, '0'), ':00') AS hour_of_day", "arrivals", "departures"
        )
        .orderBy("hour_of_day")
    )


def rank_ports(scores: DataFrame, ports: DataFrame, as_of: datetime) -> DataFrame:
    """Return the mean and peak score per port name for the last 7 days, highest mean first."""
    port_stats = (
        filter_since(scores, "score_hour", as_of - clock.WEEK)
        .groupBy("port_code")
        .agg(
            F.expr("bigint(sum(congestion_score) * 100) AS total"),
            F.expr("count(*) AS hours"),
            F.expr("max(congestion_score) AS peak"),
        )
    )
    return (
        port_stats.join(ports, "port_code")
        .groupBy("port_name")
        .agg(
            exact.rounded_ratio("sum(total)", "100 * sum(hours)", 2).alias(
                "avg_score_7d"
            ),
            F.expr("max(peak) AS peak_score_7d"),
        )
        .orderBy(F.desc("avg_score_7d"))
    )


def get_worst_delays(visits: DataFrame, as_of: datetime, limit: int = 15) -> DataFrame:
    """Return the most delayed completed visits that began in the last 7 days."""
    return (
        filter_since(visits, "arrived_at", as_of - clock.WEEK)
        .filter("is_delayed")
        .orderBy(F.desc("delay_hrs"), "arrival_event_id")
        .limit(limit)
        .withColumn("arrival_date", clock.utc_date("arrived_at"))
        .selectExpr(
            "arrival_event_id",
            "vessel_name",
            "port_code",
            "cargo_type",
            "round(actual_duration_hrs, 1) AS actual_hrs",
            "expected_duration_hrs AS expected_hrs",
            "round(delay_hrs, 1) AS delay_hrs",
            "arrival_date",
        )
    )


def get_latest_events(raw_events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest raw events by event time, without cleaning them."""
    return (
        raw_events.filter("event_timestamp IS NOT NULL")
        .orderBy(F.desc("event_timestamp"), "event_id", F.desc("ingested_at"))
        .selectExpr(
            "event_id",
            "event_timestamp",
            "port_code",
            "vessel_name",
            "event_type",
            "cargo_type",
            "berth_id",
            "gross_tonnage",
            "expected_duration_hrs",
        )
        .limit(limit)
    )
