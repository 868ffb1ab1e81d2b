"""Hourly activity per port: the compact aggregate from which all scores are computed.

Computing occupancy with a range join between hours and overlapping visits scales with hours times
visits. Instead, each visit emits a +1 delta at its first active hour and a -1 at the hour after its last,
and a running sum recovers the count. All measures support map-side aggregation, so even a heavily
skewed port reduces to at most one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock, exact
from quaywatch.operators.merge import REPLACED

# `hour` is an epoch hour, and waits are integer hundredths of an hour.
ACTIVITY_SCHEMA = {
    "port_code": "string",
    "hour": "bigint",
    "arrivals": "bigint",
    "departures": "bigint",
    "occupancy_change": "bigint",
    "wait_count": "bigint",
    "wait_total": "bigint",
    "wait_max": "bigint",
}

# The visit columns that activity depends on.
STAY_COLUMNS = (
    "port_code",
    "arrived_at",
    "departed_at",
    "actual_duration_hrs",
    "expected_duration_hrs",
)

_PORT_HOUR_KEY = ["port_code", "hour"]
_ADDITIVE_COLUMNS = (
    "arrivals",
    "departures",
    "occupancy_change",
    "wait_count",
    "wait_total",
)


def compute_hourly_activity(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Aggregate traffic from events, and occupancy and waits from visits. Hours without activity have no row.

    If the inputs have a `weight` column, rows with -1 are retractions, and the result is an activity delta.
    """
    traffic_delta = _delta_struct_sql(
        "hour",
        arrivals="int(event_type = 'ARRIVAL')",
        departures="int(event_type = 'DEPARTURE')",
    )
    event_deltas = _explode_deltas(
        events.withColumn("hour", clock.epoch_hour("event_timestamp")), traffic_delta
    )
    visit_deltas = _explode_deltas(
        _with_active_hours(visits),
        _delta_struct_sql("arrival_hour", wait="wait"),
        *_OCCUPANCY_DELTAS,
    )
    return _aggregate_deltas(event_deltas.union(visit_deltas))


def compute_activity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Compute `compute_hourly_activity`'s result in one pass over `pair_by_rank` output, which has each event once."""
    with_hours = _with_active_hours(pairs).withColumn(
        "departure_hour", clock.epoch_hour("departed_at")
    )
    arrival = _delta_struct_sql("arrival_hour", arrivals="1", wait="wait")
    departure = _delta_struct_sql("departure_hour", departures="1")
    return _aggregate_deltas(
        _explode_deltas(with_hours, arrival, departure, *_OCCUPANCY_DELTAS)
    )


def apply_activity_delta(
    existing: DataFrame, change: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return updated rows for the port-hours affected by an activity delta. `REPLACED` is null for new port-hours.

    Sums are updated incrementally. A maximum does not support retraction, so the longest wait is recomputed
    from the current visits for those hours. One aggregation does both, so nothing is broadcast.
    """
    waits = _with_active_hours(visits).selectExpr(
        "port_code", "arrival_hour AS hour", "wait AS wait_max"
    )
    return (
        existing.selectExpr(*_PORT_HOUR_KEY, *_ADDITIVE_COLUMNS, f"true AS {REPLACED}")
        .unionByName(
            change.selectExpr(
                *_PORT_HOUR_KEY, *_ADDITIVE_COLUMNS, "true AS is_touched"
            ),
            allowMissingColumns=True,
        )
        .unionByName(waits, allowMissingColumns=True)
        .groupBy(*_PORT_HOUR_KEY)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_COLUMNS),
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("wait_max", REPLACED, "is_touched")
            ),
        )
        .filter("is_touched")
        .drop("is_touched")
    )


def summarize_traffic_and_waits(activity: DataFrame) -> DataFrame:
    """Report arrivals and departures for each port-hour with events, plus wait times in hours if a vessel arrived."""
    return activity.filter("arrivals + departures > 0").select(
        "port_code",
        clock.epoch_hour_to_timestamp("hour").alias("event_hour_start"),
        "arrivals",
        "departures",
        exact.rounded_ratio("wait_total", "100 * wait_count", 2).alias(
            "avg_wait_hours"
        ),
        exact.from_hundredths("wait_max").alias("max_wait_hours"),
    )


def get_first_event_hour(activity: DataFrame) -> int | None:
    """Return the earliest epoch hour with an event at any port, which is where scoring starts."""
    return (
        activity.filter("arrivals + departures > 0").selectExpr("min(hour)").first()[0]
    )


def _with_active_hours(visits: DataFrame) -> DataFrame:
    """Add the epoch hours `active_from` (inclusive) and `active_until` (exclusive), and the wait time.

    A visit is active in an hour if it arrived at or before the end of that hour and had not departed
    by its start. Its wait is its actual duration, or its expected duration while the visit is open.
    """
    return visits.withColumns(
        {
            "arrival_hour": clock.epoch_hour("arrived_at"),
            "active_from": clock.epoch_hour("arrived_at", shift_us=-1),
            "active_until": clock.epoch_hour("departed_at", shift_us=clock.HOUR_US - 1),
            "wait": F.expr(
                "bigint(coalesce(actual_duration_hrs, expected_duration_hrs) * 100)"
            ),
        }
    ).withColumn(
        "is_ever_active", F.expr("departed_at IS NULL OR active_from < active_until")
    )


def _delta_struct_sql(
    hour: str,
    arrivals: str = "0",
    departures: str = "0",
    change: int = 0,
    wait: str = "bigint(NULL)",
) -> str:
    return (
        f"struct({hour} AS hour, {arrivals} AS arrivals, {departures} AS departures, "
        f"{change} AS occupancy_change, {wait} AS wait)"
    )


def _explode_deltas(df: DataFrame, *delta_exprs: str) -> DataFrame:
    weight = "weight" if "weight" in df.columns else "1 AS weight"
    return df.selectExpr(
        "port_code", weight, f"inline(array({', '.join(delta_exprs)}))"
    )


_OCCUPANCY_DELTAS = (
    _delta_struct_sql("if(is_ever_active, active_from, NULL)", change=1),
    _delta_struct_sql("if(is_ever_active, active_until, NULL)", change=-1),
)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.filter("hour IS NOT NULL")
        .groupBy(*_PORT_HOUR_KEY)
        .agg(
            F.expr("sum(weight * arrivals) AS arrivals"),
            F.expr("sum(weight * departures) AS departures"),
            F.expr("sum(weight * occupancy_change) AS occupancy_change"),
            F.expr("sum(if(wait IS NULL, 0, weight)) AS wait_count"),
            F.expr("sum(weight * wait) AS wait_total"),
            F.expr("max(wait) AS wait_max"),
        )
    )
