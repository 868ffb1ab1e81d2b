"""Summaries of scores, traffic and delays. Each input is aggregated before it is joined to another."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock, exact
from quaywatch.operators.alerts import DEFAULT_THRESHOLD
from quaywatch.operators.visits import filter_valid_stays


def compute_score_distribution(scores: DataFrame, width: int = 10) -> DataFrame:
    """Return the count and share of scores per bucket of `width` points. A score of 100 starts its own bucket."""
    buckets = scores.groupBy(
        F.expr(f"int(floor(congestion_score) div {width} * {width}) AS bucket_start")
    ).count()
    # Scores are capped at 100, so the collected array holds at most 101 buckets.
    histogram = buckets.selectExpr(
        "sort_array(collect_list(struct(*))) AS buckets", "sum(count) AS total"
    )
    return (
        histogram.selectExpr("inline(buckets)", "total")
        .withColumn("share_pct", exact.rounded_ratio("100 * count", "total", 1))
        .selectExpr(
            "bucket_start",
            f"bucket_start + {width} AS bucket_end",
            "count AS observations",
            "share_pct",
        )
    )


def build_daily_summary(
    scores: DataFrame,
    visits: DataFrame,
    alert_log: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    time_zone: str = clock.LOCAL_ZONE,
) -> DataFrame:
    """Summarize scores, traffic, vessels, delays and alerts per port and local date."""

    def aggregate_daily(
        df: DataFrame, timestamp_column: str, *agg_exprs: str
    ) -> DataFrame:
        day = clock.local_date(timestamp_column, time_zone).alias("local_date")
        return df.groupBy("port_code", day).agg(*map(F.expr, agg_exprs))

    daily_scores = aggregate_daily(
        scores,
        "score_hour",
        "count(*) AS score_hours",
        "sum(arrivals_count) AS arrivals",
        "sum(departures_count) AS departures",
        "bigint(sum(congestion_score) * 100) / (100 * count(*)) AS avg_score",
        "max(congestion_score) AS peak_score",
        f"count_if(congestion_score >= {float(threshold)}) AS breach_hours",
    )
    daily_visits = aggregate_daily(
        visits,
        "arrived_at",
        "count(DISTINCT imo_number) AS vessels",
        "count_if(is_delayed) AS delayed_visits",
    )
    daily_alerts = aggregate_daily(alert_log, "triggered_at", "count(*) AS alerts")
    join_keys = ["port_code", "local_date"]
    return (
        daily_scores.join(daily_visits, join_keys, "left")
        .join(daily_alerts, join_keys, "left")
        .fillna(0, ["vessels", "delayed_visits", "alerts"])
    )


def traffic_by_local_hour(events: DataFrame, ports: DataFrame) -> DataFrame:
    """Aggregate arrivals, departures and arriving tonnage by local hour of day, returning 24 rows per port."""
    traffic = events.groupBy("port_code", "event_hour").agg(
        F.expr("count_if(event_type = 'ARRIVAL') AS arrivals"),
        F.expr("count_if(event_type = 'DEPARTURE') AS departures"),
        F.expr("sum(if(event_type = 'ARRIVAL', gross_tonnage, 0)) AS arriving_tonnage"),
    )
    return (
        ports.selectExpr("port_code", "explode(sequence(0, 23)) AS event_hour")
        .withColumn("is_peak_hour", clock.is_peak_hour(F.col("event_hour")))
        .join(traffic, ["port_code", "event_hour"], "left")
        .fillna(0, ["arrivals", "departures", "arriving_tonnage"])
        .selectExpr(
            "*",
            "try_divide(100 * arrivals, sum(arrivals) OVER (PARTITION BY port_code)) AS arrival_share_pct",
        )
    )


def _partial_delay_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS visits"),
        F.expr("count_if(is_delayed) AS delayed_visits"),
        F.expr("sum(bigint(actual_duration_hrs * 100)) AS stay_total"),
        F.expr("sum(if(is_delayed, bigint(delay_hrs * 100), 0)) AS delay_total"),
    ]


def _final_delay_aggregates() -> list[Column]:
    return [
        F.expr("sum(visits) AS visits"),
        F.expr("sum(delayed_visits) AS delayed_visits"),
        F.expr("100 * sum(delayed_visits) / sum(visits) AS delay_rate_pct"),
        F.expr("sum(stay_total) / (100 * sum(visits)) AS avg_stay_hrs"),
        F.expr(
            "try_divide(sum(delay_total), 100 * sum(delayed_visits)) AS avg_delay_hrs"
        ),
    ]


def delays_by_line_and_cargo(visits: DataFrame) -> DataFrame:
    """Aggregate stays and delays by shipping line and cargo type, with subtotals for each and a grand total."""
    breakdown = F.expr(
        "array('line_cargo', 'line', 'cargo', 'all')[int(grouping_id())] AS breakdown"
    )
    partial_totals = (
        filter_valid_stays(visits)
        .groupBy("shipping_line", "cargo_type")
        .agg(*_partial_delay_aggregates())
    )
    cube = partial_totals.cube("shipping_line", "cargo_type").agg(
        breakdown, *_final_delay_aggregates()
    )
    return cube.select("breakdown", *cube.drop("breakdown").columns)


def delays_by_prior_level(
    visits: DataFrame, scores: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate delays by cargo type and the congestion level in effect one hour before arrival.

    Levels change only on the hour, so the lookup is an equi-join on the hour rather than a range
    join. Arrivals after the last scored hour use that hour's level.
    """
    prior_hour = F.least(
        clock.epoch_hour("arrived_at", shift_us=-clock.HOUR_US),
        F.lit(clock.floor_hour(as_of)),
    )
    stays = filter_valid_stays(visits).withColumn("hour", prior_hour)
    arrivals = stays.groupBy("port_code", "hour", "cargo_type").agg(
        *_partial_delay_aggregates()
    )
    levels = scores.select(
        "port_code", clock.epoch_hour("score_hour").alias("hour"), "congestion_level"
    )
    # Force a sort-merge join: Spark estimates the size of unmaterialized scores from the hours with events
    # only, and could broadcast far more data than estimated.
    return (
        arrivals.join(levels.hint("merge"), ["port_code", "hour"], "left")
        .groupBy(
            F.expr("coalesce(congestion_level, 'UNKNOWN') AS prior_level"), "cargo_type"
        )
        .agg(*_final_delay_aggregates())
        .drop("avg_stay_hrs")
    )


def compute_region_weekly_trend(scores: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the berth-weighted score, its previous-week value and the most congested port per region and week."""
    week_start = F.trunc(clock.utc_date("score_hour"), "week").alias("week_start")
    port_weeks = scores.groupBy("port_code", week_start).agg(
        F.expr("count(*) AS hours"),
        F.expr("count_if(congestion_level = 'CRITICAL') AS critical"),
        F.expr("sum(congestion_score) AS total"),
        F.expr(
            "sum(bigint(congestion_score * 100) * berth_capacity) AS weighted_total"
        ),
        F.expr("sum(berth_capacity) AS weight"),
    )
    return (
        port_weeks.join(
            ports.selectExpr("port_code", "coalesce(region, 'UNKNOWN') AS region"),
            "port_code",
        )
        .groupBy("region", "week_start")
        .agg(
            F.expr("sum(hours) AS port_hours"),
            F.expr("sum(critical) AS critical_hours"),
            F.expr(
                "try_divide(sum(weighted_total), 100 * sum(weight)) AS weighted_score"
            ),
            F.expr("min_by(port_code, struct(-total, port_code)) AS worst_port_code"),
        )
        .selectExpr(
            "region",
            "week_start",
            "port_hours",
            "critical_hours",
            "weighted_score",
            "lag(weighted_score) OVER (PARTITION BY region ORDER BY week_start) AS previous_weighted_score",
            "worst_port_code",
        )
    )
