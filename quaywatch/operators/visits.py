"""Pair arrival and departure events into port visits.

Functions that sort a vessel's events accept `like`, a cheaper proxy DataFrame used to detect skewed
keys. Some also accept `tasks`, the sort parallelism; see `quaywatch.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock, exact
from quaywatch.operators.joins import join_salted
from quaywatch.operators.ordered import (
    next_row,
    previous_row,
    preceding_sum,
    with_window_columns,
)
from quaywatch.schemas import VISITS

VESSEL_PORT_KEY = ["imo_number", "port_code"]

# Chronological sort order. On equal timestamps, ARRIVAL sorts before DEPARTURE.
MOVEMENT_ORDER = ["event_timestamp", "event_type", "event_id"]

_PLANNED_US = f"bigint(expected_duration_hrs * 10) * {clock.HOUR_US // 10}"

# Maps visit columns to their source columns in the arrival event.
_ARRIVAL_COLUMN_MAP = {
    "arrival_event_id": "event_id",
    "arrived_at": "event_timestamp",
    **{
        name: name
        for name in (
            "vessel_name",
            "berth_id",
            "cargo_type",
            "shipping_line",
            "expected_duration_hrs",
        )
    },
}


def rank_movements(
    events: DataFrame,
    like: DataFrame | None = None,
    post_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    tasks: int | None = None,
) -> DataFrame:
    """Add `visit_rank`, a 1-based sequence number per vessel, port and event type."""
    running_counts = {
        "earlier_arrivals": preceding_sum("int(event_type = 'ARRIVAL')"),
        "earlier_departures": preceding_sum("int(event_type = 'DEPARTURE')"),
    }

    def add_visit_rank(df: DataFrame) -> DataFrame:
        rank = F.expr(
            "1 + if(event_type = 'ARRIVAL', earlier_arrivals, earlier_departures)"
        )
        return post_transform(df.withColumn("visit_rank", rank).drop(*running_counts))

    return with_window_columns(
        events,
        VESSEL_PORT_KEY,
        ["event_timestamp", "event_id"],
        running_counts,
        like,
        add_visit_rank,
        tasks,
    )


def pair_by_rank(
    events: DataFrame, like: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Pair the n-th arrival with the n-th departure per vessel and port; either side may be missing.

    Aggregating each pair into one row avoids a join and reuses the shuffle from ranking.
    """
    arrival_aggs = [
        F.expr(f"max({source}) FILTER (WHERE event_type = 'ARRIVAL') AS {name}")
        for name, source in _ARRIVAL_COLUMN_MAP.items()
    ]
    departure_agg = F.expr(
        "max(event_timestamp) FILTER (WHERE event_type = 'DEPARTURE') AS departed_at"
    )
    visit_key = [*VESSEL_PORT_KEY, "visit_rank"]
    # Visits only need the departure timestamp, so null out departure details to reduce shuffle size.
    detail_columns = (
        name for name, source in _ARRIVAL_COLUMN_MAP.items() if name == source
    )
    events = events.withColumns(
        {
            name: F.expr(f"if(event_type = 'ARRIVAL', {name}, NULL)")
            for name in detail_columns
        }
    )
    # Departures with the same timestamp are interchangeable. An ID prefix is enough to split a skewed group.
    events = events.withColumn(
        "event_id", F.expr("if(event_type = 'DEPARTURE', left(event_id, 2), event_id)")
    )
    pairs = rank_movements(
        events,
        like,
        lambda df: df.groupBy(*visit_key).agg(*arrival_aggs, departure_agg),
        tasks,
    )
    return with_stay_metrics(pairs).selectExpr(*VISITS)


def due_at(arrival_column: str) -> str:
    """Return a SQL expression for the planned departure time, given the arrival timestamp column."""
    return f"timestamp_micros(unix_micros({arrival_column}) + {_PLANNED_US})"


def with_stay_metrics(visits: DataFrame) -> DataFrame:
    """Add the stay duration, delay against plan and `is_delayed` flag; all are null for open visits."""
    duration_sql = "unix_micros(departed_at) - unix_micros(arrived_at)"
    return visits.withColumns(
        {
            "actual_duration_hrs": exact.rounded_hours(duration_sql, 2),
            "delay_hrs": exact.rounded_hours(f"{duration_sql} - {_PLANNED_US}", 2),
            "is_delayed": F.expr(f"{duration_sql} > {_PLANNED_US}"),
        }
    )


def pairs_to_visits(pairs: DataFrame) -> DataFrame:
    """Drop unmatched departures from the output of `pair_by_rank`."""
    return pairs.filter("arrived_at IS NOT NULL")


def pair_visits(
    events: DataFrame, like: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Return one visit per arrival, paired with the same-rank departure even if it precedes the arrival."""
    return pairs_to_visits(pair_by_rank(events, like, tasks))


def filter_valid_stays(visits: DataFrame) -> DataFrame:
    """Keep closed visits with a positive duration, for use in statistics and models."""
    return visits.filter("actual_duration_hrs > 0")


def pair_with_next(events: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return one visit per arrival, closed only if the vessel's next event at that port is a departure.

    With rank-based pairing, one missing event misaligns all later visits for that vessel and port.
    Here it leaves one visit `unmatched` without affecting the others.
    """
    window_columns = {"following": next_row("event_type", "event_timestamp")}
    arrivals = with_window_columns(
        events, VESSEL_PORT_KEY, MOVEMENT_ORDER, window_columns, like
    ).filter("event_type = 'ARRIVAL'")
    visits = arrivals.selectExpr(
        "event_id AS arrival_event_id",
        *VESSEL_PORT_KEY,
        """CASE following.event_type WHEN 'DEPARTURE' THEN 'closed' WHEN 'ARRIVAL' THEN 'unmatched' ELSE 'open'
           END AS status""",
        "event_timestamp AS arrived_at",
        "if(following.event_type = 'DEPARTURE', following.event_timestamp, NULL) AS departed_at",
        "expected_duration_hrs",
    )
    return with_stay_metrics(visits)


def find_sequence_violations(
    events: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return events that break the alternating arrival/departure sequence for a vessel and port."""
    window_columns = {
        "preceding": previous_row("event_type", "event_id"),
        "following": next_row("event_type", "event_id"),
    }
    return (
        with_window_columns(
            events, VESSEL_PORT_KEY, MOVEMENT_ORDER, window_columns, like
        )
        .filter(
            "if(event_type = 'ARRIVAL', following.event_type = 'ARRIVAL', NOT preceding.event_type <=> 'ARRIVAL')"
        )
        .selectExpr(
            "event_id",
            *VESSEL_PORT_KEY,
            "event_timestamp",
            "if(event_type = 'ARRIVAL', 'missing_departure', 'missing_arrival') AS fault",
            "if(event_type = 'ARRIVAL', following.event_id, preceding.event_id) AS neighbour_event_id",
        )
    )


def find_near_duplicate_events(
    events: DataFrame, max_gap: timedelta, like: DataFrame | None = None
) -> DataFrame:
    """Return events within `max_gap` of the previous event with the same vessel, port and type.

    Deduplicating by ID misses these, and each one misaligns the pairing of all later visits.
    """
    movement_key = [*VESSEL_PORT_KEY, "event_type"]
    window_columns = {"preceding": previous_row("event_id", "event_timestamp")}
    return (
        with_window_columns(
            events, movement_key, ["event_timestamp", "event_id"], window_columns, like
        )
        .withColumn(
            "gap_s",
            clock.seconds_between("preceding.event_timestamp", "event_timestamp"),
        )
        .filter(F.col("gap_s") <= max_gap.total_seconds())
        .selectExpr(
            "event_id",
            *movement_key,
            "event_timestamp",
            "preceding.event_id AS earlier_event_id",
            "gap_s",
        )
    )


def get_open_visits(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Return open visits with their hours in port, running delay and overdue flag at `as_of`."""
    elapsed_sql = f"{clock.to_micros(as_of)} - unix_micros(arrived_at)"
    return visits.filter("departed_at IS NULL").withColumns(
        {
            "hours_in_port": exact.rounded_hours(elapsed_sql, 1),
            "running_delay_hrs": exact.rounded_hours(
                f"{elapsed_sql} - {_PLANNED_US}", 1
            ),
            "is_overdue": F.expr(f"{elapsed_sql} > {_PLANNED_US}"),
        }
    )


def with_seen_elsewhere(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Add `seen_elsewhere`, true if the vessel has an event at another port after its arrival.

    Only the vessel's two most recent ports are needed, so each visit joins to a single row.
    """
    recency_sql = "row_number() OVER (PARTITION BY imo_number ORDER BY seen_at DESC, port_code) AS recency"
    last_seen = (
        events.groupBy(*VESSEL_PORT_KEY)
        .agg(F.expr("max(event_timestamp) AS seen_at"))
        .selectExpr("*", recency_sql)
        .filter("recency <= 2")
        .groupBy("imo_number")
        .agg(
            F.expr("min_by(port_code, recency) AS last_port"),
            F.expr("max(seen_at) AS at_last_port"),
            F.expr("max(seen_at) FILTER (WHERE recency = 2) AS at_port_before"),
        )
    )
    seen_elsewhere = F.expr(
        "(if(port_code = last_port, at_port_before, at_last_port) > arrived_at) IS TRUE"
    )
    joined = join_salted(
        visits, last_seen, "imo_number", spread_by="arrival_event_id", how="left"
    )
    return joined.select(*visits.columns, seen_elsewhere.alias("seen_elsewhere"))
