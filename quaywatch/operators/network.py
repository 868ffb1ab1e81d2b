"""Graph analytics on the port network: lanes, PageRank, trade groups and delay propagation.

The iterative algorithms use joins and aggregations and keep their state in DataFrames. State is
checkpointed to shared storage to keep query plans short and survive executor loss. It is joined
with `<=>`, which gives each side its own shuffle so that Spark can split a hub's skewed partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.operators.joins import join_salted, with_group_aggregate
from quaywatch.operators.ordered import next_row, with_window_columns
from quaywatch.operators.visits import MOVEMENT_ORDER
from quaywatch.schemas import PLACEHOLDER_IMO_NUMBER
from quaywatch.sources.scratch import materialize

# Each iteration reads its state only once, so several can share a query plan between checkpoints.
CHECKPOINT_INTERVAL = 5


def build_voyage_legs(events: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return one row per leg: a vessel's departure directly followed by its arrival at another port."""
    has_imo_sql = f"imo_number != {PLACEHOLDER_IMO_NUMBER!r}"
    window_functions = {
        "following": next_row("event_type", "port_code", "event_timestamp")
    }
    sample_source = None if like is None else like.filter(has_imo_sql)
    return (
        with_window_columns(
            events.filter(has_imo_sql),
            ["imo_number"],
            MOVEMENT_ORDER,
            window_functions,
            sample_source,
        )
        .filter(
            "event_type = 'DEPARTURE' AND following.event_type = 'ARRIVAL' AND following.port_code != port_code"
        )
        .selectExpr(
            "imo_number",
            "port_code AS origin",
            "following.port_code AS destination",
            "event_timestamp AS left_at",
            "following.event_timestamp AS arrived_at",
        )
    )


def filter_to_known_ports(routes: DataFrame, ports: DataFrame) -> DataFrame:
    """Keep the legs or lanes whose origin and destination are both in the port dimension."""
    for endpoint in ("origin", "destination"):
        routes = routes.join(ports, F.col(endpoint) == F.col("port_code"), "left_semi")
    return routes


def aggregate_lanes(legs: DataFrame) -> DataFrame:
    """Compute the leg count, distinct vessel count and mean transit time per origin and destination."""
    transit_us_sql = "double(unix_micros(arrived_at) - unix_micros(left_at))"
    return legs.groupBy("origin", "destination").agg(
        F.expr("count(*) AS legs"),
        F.expr("count(DISTINCT imo_number) AS vessels"),
        F.expr(f"avg({transit_us_sql}) / {clock.HOUR_US} AS avg_transit_hrs"),
    )


def compute_port_pagerank(
    lanes: DataFrame, ports: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each port's PageRank, with lanes weighted by leg count, and its number of inbound legs.

    A port's rank is the sum of its inbound contributions and a uniform term that covers teleportation
    and dangling ports (those with no outbound lanes). The uniform term is modelled as a virtual node,
    so each iteration is a single join and sum, with no global total to collect in between.
    """
    lanes = materialize(lanes.select("origin", "destination", "legs"))
    port_count = max(ports.count(), 1)
    transitions = materialize(
        _build_transition_weights(lanes, ports, port_count, damping)
    )
    # Ranks start out uniform, so the first iteration needs no join.
    ranks = transitions.filter("origin IS NULL").selectExpr(
        "destination AS node", f"weight / {port_count} AS value"
    )
    for iteration in range(1, iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        contributions = transitions.join(ranks, F.expr("origin <=> node")).groupBy(
            F.expr("destination AS node")
        )
        ranks = contributions.agg(F.expr("sum(value * weight) AS value"))
    ranks = materialize(ranks)

    uniform_rank = ranks.filter("node IS NULL").selectExpr("sum(value)").scalar()
    inbound = lanes.groupBy(F.expr("destination AS port_code")).agg(
        F.expr("sum(legs) AS inbound_legs")
    )
    return (
        ports.select("port_code")
        .join(ranks.withColumnRenamed("node", "port_code"), "port_code", "left")
        .join(inbound, "port_code", "left")
        .fillna(0)
        .select(
            "port_code",
            (F.col("value") + uniform_rank).alias("importance"),
            "inbound_legs",
        )
    )


def _build_transition_weights(
    lanes: DataFrame, ports: DataFrame, port_count: int, damping: float
) -> DataFrame:
    """Return the transition `weight` from each `origin` to each `destination`. Null is the virtual node."""
    outbound = lanes.groupBy("origin").agg(F.expr("sum(legs) AS outbound"))
    lane_weights = join_salted(
        lanes, outbound, "origin", spread_by="destination"
    ).selectExpr("origin", "destination", f"{damping}D * legs / outbound AS weight")
    teleport_weights = (
        ports.selectExpr("port_code AS origin")
        .join(outbound, "origin", "left")
        .selectExpr(
            "origin", "NULL", f"if(outbound IS NULL, 1, 1 - {damping}D) / {port_count}"
        )
    )
    # Every port's rank includes the uniform term, so the virtual node gets a copy of every outbound edge.
    return (
        lane_weights.union(teleport_weights)
        .withColumn("origin", F.expr("explode(array(origin, NULL))"))
        .groupBy("origin", "destination")
        .agg(F.expr("sum(weight) AS weight"))
    )


def build_trade_edges(lanes: DataFrame, min_share_pct: int = 10) -> DataFrame:
    """Return port pairs (`node` > `other`) whose mutual legs are at least `min_share_pct` of each one's traffic."""
    bidirectional_lanes = lanes.selectExpr(
        "stack(2, origin, destination, destination, origin) AS (port_code, partner)",
        "legs",
    )
    pair_traffic = materialize(
        bidirectional_lanes.groupBy("port_code", "partner").agg(
            F.expr("sum(legs) AS legs")
        )
    )
    port_traffic = pair_traffic.groupBy("port_code").agg(F.expr("sum(legs) AS traffic"))
    # At most 100 // min_share_pct partners can meet the threshold, so prune a hub's others before the join.
    row_number_sql = "row_number() OVER (PARTITION BY port_code ORDER BY legs DESC, partner) AS place"
    return (
        pair_traffic.selectExpr("*", row_number_sql)
        .filter(f"place <= {100 // min_share_pct}")
        .join(port_traffic, "port_code")
        .filter(f"100 * legs >= {min_share_pct} * traffic")
        .groupBy(
            F.expr("greatest(port_code, partner) AS node"),
            F.expr("least(port_code, partner) AS other"),
        )
        .count()
        .filter("count = 2")
        .drop("count")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node (`other`), given distinct edges with `node` > `other`.

    The smallest nodes themselves get no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n ports
    converges in about log n iterations rather than n.
    """

    def with_smallest_neighbour(df: DataFrame) -> DataFrame:
        return with_group_aggregate(
            df, "node", "min(least(node, other)) AS smallest", spread_by="other"
        )

    while True:
        bidirectional_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        large_star = materialize(
            with_smallest_neighbour(bidirectional_edges)
            .filter("other > node")
            .selectExpr(
                "other AS node", "smallest AS other", "smallest < node AS moved"
            )
        )
        small_star = (
            with_smallest_neighbour(large_star)
            .groupBy(
                F.expr("if(other = smallest, node, other) AS node"),
                F.expr("smallest AS other"),
            )
            .agg(F.expr("bool_or(moved OR other != smallest) AS moved"))
        )
        edges = materialize(small_star)
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def find_trade_groups(lanes: DataFrame, ports: DataFrame) -> DataFrame:
    """Assign each port to its connected component in the trade graph, identified by its smallest port code."""
    roots = connected_components(materialize(build_trade_edges(lanes))).selectExpr(
        "node AS port_code", "other"
    )
    members = ports.join(roots, "port_code", "left").withColumn(
        "group_id", F.expr("coalesce(other, port_code)")
    )
    group_stats = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"), F.expr("sum(berth_count) AS group_berths")
    )
    joined = join_salted(members, group_stats, "group_id", spread_by="port_code")
    return joined.select("port_code", "group_id", "group_size", "group_berths")


def compute_earliest_arrivals(
    legs: DataFrame, sources: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find the earliest arrival at each port via legs that leave a source at or after `start` and arrive by `end`.

    Each iteration follows legs only from ports whose arrival time improved in the previous one,
    until no time improves.
    """
    seeds = sources.select("port_code", F.lit(start).alias("reached_at"))
    reached = materialize(
        seeds.selectExpr("*", "true AS is_source", "true AS improved")
    )
    # Add a self-loop with null timestamps to each port to preserve its state through the join.
    edges = materialize(
        legs.filter((F.col("left_at") >= start) & (F.col("arrived_at") <= end))
        .selectExpr(
            "stack(2, origin, left_at, arrived_at, destination, NULL, NULL) AS (origin, left_at, arrived_at)",
            "destination",
        )
        .union(reached.selectExpr("port_code", "NULL", "NULL", "port_code"))
        .distinct()
    )
    previous_arrival_sql = "min(reached_at) FILTER (WHERE left_at IS NULL)"
    while not reached.filter("improved").isEmpty():
        for _ in range(CHECKPOINT_INTERVAL):
            reached = (
                edges.join(reached, F.expr("origin <=> port_code"))
                .filter("left_at IS NULL OR (improved AND left_at >= reached_at)")
                .groupBy(F.expr("destination AS port_code"))
                .agg(
                    F.expr(
                        f"least({previous_arrival_sql}, min(arrived_at)) AS reached_at"
                    ),
                    F.expr("bool_or(is_source AND left_at IS NULL) AS is_source"),
                    F.expr(
                        f"{previous_arrival_sql} IS NULL OR min(arrived_at) < {previous_arrival_sql} AS improved"
                    ),
                )
            )
        reached = materialize(reached)
    hours_after_sql = f"(unix_micros(reached_at) - {clock.to_micros(start)}) / {clock.HOUR_US} AS hours_after"
    return reached.selectExpr("port_code", "reached_at", hours_after_sql, "is_source")


def compute_delay_propagation(
    legs: DataFrame,
    scores: DataFrame,
    hour: datetime,
    as_of: datetime,
    num_sources: int = 3,
) -> DataFrame:
    """Compute how soon delays could have propagated from the most congested ports at `hour` to other ports."""
    most_congested = (
        scores.filter(F.col("score_hour") == hour)
        .orderBy(F.desc("congestion_score"), "port_code")
        .limit(num_sources)
    )
    return compute_earliest_arrivals(legs, most_congested, hour, as_of)
