"""Hourly congestion scores per port, from 0 to 100.

A score has three components, each capped at its weight:

* berth fill, 40 points when as many vessels are in port as there are berths;
* wait, 35 points when the hour's arrivals stay 24 hours on average;
* surge, 25 points when the hour's arrivals reach the port's baseline arrival rate.

Windows in this module and on its results are partitioned by port, but they process one row per hour,
so partition size depends on the time range and is not skewed by the port's traffic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock, exact
from quaywatch.functions.levels import score_to_level
from quaywatch.operators.activity import get_first_event_hour
from quaywatch.schemas import SCORES
from quaywatch.session import get_shuffle_partitions

FILL_POINTS = 40
WAIT_POINTS = 35
SURGE_POINTS = 25
FULL_WAIT_HOURS = 24
RATE_WINDOW_HOURS = 168

_FULL_WAIT_HUNDREDTHS = FULL_WAIT_HOURS * 100

# The components are fixed-point SQL expressions, with _SCALE units per hundredth of a point. Fill and wait
# are exact integers. Surge is _SURGE_PER_BERTH * _BERTHS / rate_arrivals, which may be fractional.
_BERTHS = "bigint(greatest(abs(berth_capacity), 1))"
_SCALE = f"({FULL_WAIT_HOURS} * {_BERTHS})"
_OCCUPIED_BERTHS = "if(berth_capacity = 0, 1, if(berth_capacity > 0, least(active_vessels, berth_capacity), -active_vessels))"
_FILL_TERM = f"({FILL_POINTS * _FULL_WAIT_HUNDREDTHS} * {_OCCUPIED_BERTHS})"
_WAIT_TERM = f"({WAIT_POINTS} * least(wait_mean, {_FULL_WAIT_HUNDREDTHS}) * {_BERTHS})"
_SURGE_PER_BERTH = f"({SURGE_POINTS * _FULL_WAIT_HUNDREDTHS} * least(arrivals_count * rate_hours, rate_arrivals))"

# Port columns are constant across a port's hours. Hourly columns are 0 for hours without events.
_PORT_COLUMNS = ("berth_capacity", "rate_arrivals", "rate_hours")
_HOURLY_COLUMNS = ("arrivals_count", "departures_count", "wait_mean", "wait_max")

SCORE_BASIS_SCHEMA = {
    "port_code": "string",
    "berth_capacity": "int",
    "rate_arrivals": "bigint",
    "rate_hours": "bigint",
    "first_hour": "bigint",
    "final_occupancy": "bigint",
}


def build_port_hours(
    activity: DataFrame,
    ports: DataFrame,
    as_of: datetime,
    since: datetime | None = None,
) -> DataFrame:
    """Build one row of scoring inputs per port and hour, from the first event through `as_of`.

    `since` excludes hours that start before it without changing the remaining rows. The baseline
    arrival rate is `rate_arrivals / rate_hours`: the mean over the port's hours with events, starting
    one week before `as_of`, with a minimum of 1. Waits are in hundredths of an hour.
    """
    start_hour = get_first_event_hour(activity)
    if start_hour is None:
        start_hour = clock.floor_hour(as_of) + 1
    if since is not None:
        start_hour = max(start_hour, clock.ceil_hour(since))
    return port_hours_from(activity, ports, as_of, start_hour)


def port_hours_from(
    activity: DataFrame,
    ports: DataFrame,
    as_of: datetime,
    start_hour: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build port-hour rows from epoch hour `start_hour`. `num_partitions` defaults to the shuffle partition count."""
    initial_occupancy_sql = (
        f"sum(if(hour < {start_hour}, occupancy_change, 0)) AS occupancy_change"
    )
    initial_state = _aggregate_per_port(
        activity, ports, as_of, initial_occupancy_sql, f"{start_hour} AS hour"
    )
    return _densify_hours(
        activity.filter(f"hour >= {start_hour}"),
        initial_state,
        clock.floor_hour(as_of),
        num_partitions,
    )


def _densify_hours(
    activity: DataFrame,
    initial_state: DataFrame,
    end_hour: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build a gap-filled hourly series per port, starting from its initial capacity, arrival rate and occupancy."""
    # Each port's initial state row sorts first. Unknown ports have none, so their capacity is null.
    port_window = "PARTITION BY port_code ORDER BY hour, berth_capacity NULLS LAST"
    cumulative_window = f"OVER ({port_window} ROWS UNBOUNDED PRECEDING)"
    sparse_hours = (
        activity.withColumn(
            "wait_mean", exact.rounded_quotient("wait_total", "wait_count")
        )
        .withColumnsRenamed(
            {"arrivals": "arrivals_count", "departures": "departures_count"}
        )
        .unionByName(
            initial_state.filter("berth_capacity IS NOT NULL"), allowMissingColumns=True
        )
        .filter(f"hour <= {end_hour}")
        # Rows are exploded after this shuffle, so AQE must not coalesce partitions based on their pre-explode size.
        .repartition(
            num_partitions or get_shuffle_partitions(activity.sparkSession), "port_code"
        )
        .selectExpr(
            "port_code",
            "hour AS eventful_hour",
            *_HOURLY_COLUMNS,
            *(f"first({name}) {cumulative_window} AS {name}" for name in _PORT_COLUMNS),
            f"sum(occupancy_change) {cumulative_window} AS active_vessels",
            f"lead(hour, 1, {end_hour + 1}) OVER ({port_window}) AS next_hour",
        )
    )
    # Explode each row to fill the gap after it, so hours without events are never shuffled.
    return (
        sparse_hours.filter("berth_capacity IS NOT NULL AND eventful_hour < next_hour")
        .withColumn("hour", F.expr("explode(sequence(eventful_hour, next_hour - 1))"))
        .selectExpr(
            "port_code",
            "hour",
            "active_vessels",
            *_PORT_COLUMNS,
            *(
                f"if(hour = eventful_hour, coalesce({name}, 0), 0) AS {name}"
                for name in _HOURLY_COLUMNS
            ),
        )
    )


def _aggregate_per_port(
    activity: DataFrame, ports: DataFrame, as_of: datetime, *agg_exprs: str
) -> DataFrame:
    """Compute capacity, arrival rate and any extra `agg_exprs` per port, including unknown ports."""
    in_rate_window = f"hour >= {clock.ceil_hour(as_of) - RATE_WINDOW_HOURS} AND arrivals + departures > 0"
    return _with_rate_floor(
        activity.unionByName(
            ports.selectExpr("port_code", "int(berth_count) AS berths"),
            allowMissingColumns=True,
        )
        .groupBy("port_code")
        .agg(
            F.expr("max(berths) AS berth_capacity"),
            F.expr(f"sum(if({in_rate_window}, arrivals, 0)) AS rate_arrivals"),
            F.expr(f"count_if({in_rate_window}) AS rate_hours"),
            *map(F.expr, agg_exprs),
        )
    )


def score_basis(activity: DataFrame, ports: DataFrame, as_of: datetime) -> DataFrame:
    """Return port-level scoring inputs. Comparing them between runs shows which scores may have changed."""
    first_hour_sql = "min(hour) FILTER (WHERE arrivals + departures > 0) AS first_hour"
    return _aggregate_per_port(
        activity,
        ports,
        as_of,
        first_hour_sql,
        "coalesce(sum(occupancy_change), 0) AS final_occupancy",
    )


def find_stale_ports(
    basis: DataFrame,
    previous_basis: DataFrame,
    changed_activity: DataFrame,
    scored_hours: range,
) -> DataFrame:
    """Add a `rate_moved` flag and the `start` hour for rescoring to each port's basis.

    `scored_hours` is the range already scored, and `changed_activity` holds the changes since then. Ports that
    were added, removed or changed capacity are fully rescored. Unchanged ports resume after `scored_hours`.
    """
    previous_inputs = previous_basis.selectExpr(
        "port_code", f"struct({', '.join(_PORT_COLUMNS)}) AS earlier"
    )
    first_changes = changed_activity.groupBy("port_code").agg(
        F.expr(f"greatest(min(hour), {scored_hours.start}) AS touched")
    )
    return (
        basis.join(previous_inputs, "port_code", "full")
        .join(first_changes, "port_code", "left")
        .selectExpr(
            *basis.columns,
            "rate_arrivals * earlier.rate_hours != earlier.rate_arrivals * rate_hours AS rate_moved",
            f"if(berth_capacity <=> earlier.berth_capacity, least(touched, {scored_hours.stop}), {scored_hours.start}) AS start",
        )
    )


def filter_stale_activity(activity: DataFrame, stale_ports: DataFrame) -> DataFrame:
    """Return each stale port's activity from its `start` hour onward."""
    return (
        activity.join(stale_ports.select("port_code", "start"), "port_code")
        .filter("hour >= start")
        .drop("start")
    )


def rebuild_stale_port_hours(
    stale_activity: DataFrame, stale_ports: DataFrame, as_of: datetime
) -> DataFrame:
    """Rebuild port-hour rows from the output of `filter_stale_activity`.

    Initial occupancy is derived backward from final occupancy, so no earlier history is needed.
    """
    net_changes = stale_activity.groupBy("port_code").agg(
        F.expr("sum(occupancy_change) AS to_come")
    )
    initial_state = stale_ports.join(net_changes, "port_code", "left").selectExpr(
        "port_code",
        "start AS hour",
        *_PORT_COLUMNS,
        "final_occupancy - coalesce(to_come, 0) AS occupancy_change",
    )
    return _densify_hours(stale_activity, initial_state, clock.floor_hour(as_of))


def rescore_with_new_rate(scores: DataFrame) -> DataFrame:
    """Recompute existing scores. The input must also include `hour` and the port's current arrival rate."""
    wait_exprs = {
        "wait_mean": "bigint(avg_wait_hours * 100)",
        "wait_max": "bigint(max_wait_hours * 100)",
    }
    return with_score(
        scores.withColumns({name: F.expr(expr) for name, expr in wait_exprs.items()})
    )


def _with_rate_floor(df: DataFrame) -> DataFrame:
    rate_columns = ("rate_arrivals", "rate_hours")
    return df.withColumns(
        {
            name: F.expr(f"if(rate_arrivals > rate_hours, {name}, 1)")
            for name in rate_columns
        }
    )


def with_score(port_hours: DataFrame) -> DataFrame:
    """Add the score table's columns and `unclamped_score`, which may be negative, to port-hour rows.

    A port without berths counts as full. The result is exact even though surge is first rounded to
    integer units: half a hundredth is an integer number of units, so truncating the total toward zero
    (surge down for a positive total, up for a negative one) never crosses a rounding boundary.
    """

    def build_total_sql(round_surge_up: bool) -> str:
        # Divide before multiplying by the berth count to avoid 64-bit overflow for up to 10^13 arrivals a week.
        quotient_term = f"{_SURGE_PER_BERTH} div rate_arrivals * {_BERTHS}"
        remainder_term = f"{_SURGE_PER_BERTH} % rate_arrivals * {_BERTHS}" + (
            " + rate_arrivals - 1" if round_surge_up else ""
        )
        return f"({_FILL_TERM} + {_WAIT_TERM} + {quotient_term} + ({remainder_term}) div rate_arrivals)"

    positive_part = (
        f"greatest(({build_total_sql(False)} + {_SCALE} div 2) div {_SCALE}, 0)"
    )
    negative_part = f"least(({build_total_sql(True)} - {_SCALE} div 2) div {_SCALE}, 0)"
    scored = port_hours.withColumns(
        {
            "score_hour": clock.epoch_hour_to_timestamp("hour"),
            "avg_wait_hours": exact.from_hundredths("wait_mean"),
            "max_wait_hours": exact.from_hundredths("wait_max"),
            "berth_utilisation_pct": exact.rounded_ratio(
                "100 * active_vessels", "berth_capacity", 2
            ),
            "unclamped_score": exact.from_hundredths(
                f"{positive_part} + {negative_part}"
            ),
            "congestion_score": exact.from_hundredths(positive_part).cast(
                SCORES["congestion_score"]
            ),
        }
    )
    return scored.withColumn("congestion_level", score_to_level("congestion_score"))


def score(port_hours: DataFrame) -> DataFrame:
    """Build the score table from the output of `build_port_hours`."""
    return with_score(port_hours).selectExpr(*SCORES)


def explain_scores(port_hours: DataFrame) -> DataFrame:
    """Return each score's three components as fractions of their weights, and the largest contributor."""
    max_other_term = f"greatest({_FILL_TERM}, {_WAIT_TERM}, 0)"
    cast_to_decimal = "CAST({} AS decimal(38))".format
    is_surge_largest = f"{cast_to_decimal(_SURGE_PER_BERTH)} * {_BERTHS} > {cast_to_decimal(max_other_term)} * rate_arrivals"
    return with_score(port_hours).selectExpr(
        "port_code",
        "score_hour",
        "rate_arrivals / rate_hours AS avg_rate",
        f"{_FILL_TERM} / ({FILL_POINTS * 100} * {_SCALE}) AS c_berth_fill",
        f"least(wait_mean / {_FULL_WAIT_HUNDREDTHS}, 1) AS c_wait",
        "least(arrivals_count * rate_hours / rate_arrivals, 1) AS c_surge",
        f"""CASE WHEN {is_surge_largest} THEN 'surge' WHEN {max_other_term} = 0 THEN 'none'
                 WHEN {_FILL_TERM} >= {_WAIT_TERM} THEN 'berth_fill' ELSE 'wait' END AS main_driver""",
        "congestion_score",
    )


def with_rolling_rate(port_hours: DataFrame) -> DataFrame:
    """Replace the current arrival rate in each port-hour row with the rate for the week ending at that hour."""
    port_window = "PARTITION BY port_code ORDER BY hour"

    def rolling_weekly_sum(expr: str) -> Column:
        # Use a running sum of incoming minus outgoing values; a sliding frame would re-sum 168 rows for every row.
        outgoing_expr = f"lag({expr}, {RATE_WINDOW_HOURS}, 0) OVER ({port_window})"
        return F.expr(
            f"sum({expr} - {outgoing_expr}) OVER ({port_window} ROWS UNBOUNDED PRECEDING)"
        )

    has_events = "int(arrivals_count + departures_count > 0)"
    rates = {
        "rate_arrivals": rolling_weekly_sum("arrivals_count"),
        "rate_hours": rolling_weekly_sum(has_events),
    }
    return _with_rate_floor(port_hours.withColumns(rates))


def score_with_rolling_rate(port_hours: DataFrame) -> DataFrame:
    """Return rolling-rate scores, which later traffic does not affect, alongside the fixed-rate scores."""
    fixed_rate_scores = with_score(port_hours).selectExpr(
        *port_hours.columns, "congestion_score AS fixed_rate_score"
    )
    return with_score(with_rolling_rate(fixed_rate_scores)).selectExpr(
        "port_code",
        "score_hour",
        "rate_arrivals / rate_hours AS rolling_rate",
        "congestion_score",
        "congestion_level",
        "fixed_rate_score",
    )


def with_capacity_history(
    port_hours: DataFrame, capacity_changes: DataFrame
) -> DataFrame:
    """Set each port-hour row's capacity to the `berth_count` of the port's latest change as of that `hour`."""
    effective_capacity_sql = """last(berth_count) IGNORE NULLS OVER (
        PARTITION BY port_code ORDER BY hour, berth_count NULLS LAST ROWS UNBOUNDED PRECEDING)"""
    return (
        port_hours.unionByName(capacity_changes, allowMissingColumns=True)
        .withColumn(
            "berth_capacity",
            F.expr(f"int(coalesce({effective_capacity_sql}, berth_capacity))"),
        )
        .filter("berth_count IS NULL")
        .drop("berth_count")
    )
