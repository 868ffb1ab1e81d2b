"""Concurrent vessel occupancy of ports and berths.

Both are computed with a sweep-line algorithm over time-ordered arrivals and departures, which
avoids a self-join on visits.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.operators.ordered import (
    preceding_max,
    next_row,
    preceding_sum,
    with_window_columns,
)
from quaywatch.operators.visits import due_at


def compute_daily_peaks(
    visits: DataFrame, ports: DataFrame, start: datetime, as_of: datetime
) -> DataFrame:
    """Compute the peak concurrent vessel count and its time per port and UTC day, from `start` through `as_of`.

    `visits` is scanned more than once, so it should be materialized.
    """
    first_day, last_day = (
        clock.to_micros(timestamp) // clock.DAY_US for timestamp in (start, as_of)
    )
    movements = visits.filter(
        "departed_at IS NULL OR departed_at > arrived_at"
    ).selectExpr(
        "port_code",
        "stack(2, unix_micros(arrived_at), 1, unix_micros(departed_at), -1) AS (instant, change)",
    )
    # A zero-delta event at each midnight ensures every day has a row and supplies the port's capacity.
    midnight_events = (
        ports.filter(F.lit(start <= as_of))
        .selectExpr(
            "port_code",
            "berth_count",
            f"explode(sequence({first_day}, {last_day})) AS day",
        )
        .selectExpr(
            "port_code",
            f"day * {clock.DAY_US} AS instant",
            "0 AS change",
            "berth_count",
        )
    )
    sweep_events = movements.unionByName(
        midnight_events, allowMissingColumns=True
    ).filter(f"instant <= {clock.to_micros(as_of)}")
    deltas = sweep_events.groupBy("port_code", "instant").agg(
        F.expr("sum(change) AS change"), F.expr("max(berth_count) AS berth_count")
    )
    return (
        with_window_columns(
            deltas,
            ["port_code"],
            ["instant"],
            {"in_port_before": preceding_sum("change")},
            like=sweep_events,
        )
        .groupBy(
            "port_code", clock.utc_date("timestamp_micros(instant)").alias("utc_date")
        )
        .agg(
            F.expr("max(in_port_before + change) AS peak_vessels"),
            F.expr(
                "timestamp_micros(max_by(instant, struct(in_port_before + change, -instant))) AS peak_at"
            ),
            F.expr("max(in_port_before + change) > max(berth_count) AS over_capacity"),
        )
        .filter("over_capacity IS NOT NULL")
    )


def departure_outlook(
    open_visits: DataFrame, ports: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize `get_open_visits` rows per port: vessels in port, overdue vessels and upcoming departures."""
    departure_stats = (
        open_visits.filter(F.col("arrived_at") <= as_of)
        .withColumn("due_at", F.expr(f"if(is_overdue, NULL, {due_at('arrived_at')})"))
        .groupBy("port_code")
        .agg(
            F.expr("count(*) AS in_port"),
            F.expr("count_if(is_overdue) AS overdue"),
            *(
                F.count_if(F.col("due_at") <= as_of + hours * clock.HOUR).alias(
                    f"due_in_{hours}h"
                )
                for hours in (6, 24)
            ),
            F.expr("min(due_at) AS next_due_at"),
        )
    )
    return (
        ports.select("port_code", "berth_count")
        .join(departure_stats, "port_code", "left")
        .fillna(0)
    )


def find_berth_overlaps(visits: DataFrame) -> DataFrame:
    """Find closed visits that arrived at an occupied berth, with the occupant count and their latest departure.

    At each timestamp the sweep applies all arrival and departure deltas, then processes the visits that
    start there, longest first. The running total is therefore the berth's occupancy, and the latest other
    departure comes from an earlier row or, for the longest of several simultaneous arrivals, the next row.

    `visits` is scanned more than once, so it should be materialized.
    """
    sweep_events = visits.filter("departed_at > arrived_at").selectExpr(
        "port_code",
        "berth_id",
        "arrival_event_id",
        """stack(3, arrived_at, 1, NULL, NULL,
                    departed_at, -1, NULL, NULL,
                    arrived_at, 0, departed_at, imo_number) AS (instant, change, leaves_at, imo_number)""",
    )
    # Nulls sort first, so delta rows precede visit rows at the same timestamp.
    sweep_events = sweep_events.withColumn(
        "longest_first", F.expr("-unix_micros(leaves_at)")
    )
    window_functions = {
        "at_berth": preceding_sum("change"),
        "latest_earlier": preceding_max("leaves_at"),
        "following": next_row("instant", "leaves_at"),
    }
    return (
        with_window_columns(
            sweep_events,
            ["port_code", "berth_id"],
            ["instant", "longest_first", "arrival_event_id"],
            window_functions,
        )
        .filter("leaves_at IS NOT NULL AND at_berth > 1")
        .selectExpr(
            "arrival_event_id",
            "port_code",
            "berth_id",
            "imo_number",
            "instant AS arrived_at",
            "at_berth - 1 AS occupants",
            "greatest(latest_earlier, if(following.instant = instant, following.leaves_at, NULL)) AS berth_free_at",
        )
    )
