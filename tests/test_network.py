"""Test the graph algorithms against direct computations, using topologies that are rare in real voyage data."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from quaywatch.operators import network
from tests.rows import make_timestamp, make_df, port, make_ports_df, values

LANES_SCHEMA = {"origin": "string", "destination": "string", "legs": "bigint"}
LEGS_SCHEMA = {
    "origin": "string",
    "destination": "string",
    "left_at": "timestamp",
    "arrived_at": "timestamp",
}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample([f"P{i:03}" for i in range(600)], 600)
    pairs = [*pairwise(nodes[:200]), *((nodes[200], node) for node in nodes[201:300])]
    pairs += [rng.sample(nodes[300:], 2) for _ in range(200)]

    component_by_node = {node: {node} for node in nodes}
    for src, dst in pairs:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )

    rows = ({"node": max(pair), "other": min(pair)} for pair in pairs)
    edges = make_df(spark, {"node": "string", "other": "string"}, *rows)
    assert (
        values(network.connected_components(edges.distinct()), "node", "other")
        == expected
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_pagerank_matches_transition_matrix_powers(spark, iterations):
    leg_counts = np.array([[0, 3, 1, 0], [2, 0, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]])
    lanes = [
        {"origin": str(i), "destination": str(j), "legs": int(leg_counts[i, j])}
        for i, j in zip(*leg_counts.nonzero())
    ]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(4, 0.25) for row in leg_counts]
    )
    expected = np.full(4, 0.25) @ np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / 4, iterations
    )

    result_df = network.compute_port_pagerank(
        make_df(spark, LANES_SCHEMA, *lanes),
        make_ports_df(spark, *map(port, "0123")),
        iterations,
    )
    assert [
        value for _, value in values(result_df, "port_code", "importance")
    ] == pytest.approx(expected)


def test_earliest_arrivals_prefer_faster_multi_hop_route_and_skip_departed_legs(spark):
    chain_legs = [(f"P{hop:02}", f"P{hop + 1:02}", hop, hop + 1) for hop in range(12)]
    extra_legs = [("P00", "P12", 0, 40), ("P12", "END", 20, 21), ("P03", "P00", 4, 5)]
    unusable_legs = [("P05", "GONE", 4.9, 6), ("P01", "FAR", 2, 99)]
    rows = (
        dict(
            zip(
                LEGS_SCHEMA,
                (
                    *endpoints,
                    make_timestamp(departure_hour),
                    make_timestamp(arrival_hour),
                ),
            )
        )
        for *endpoints, departure_hour, arrival_hour in chain_legs
        + extra_legs
        + unusable_legs
    )
    legs = make_df(spark, LEGS_SCHEMA, *rows)
    result_df = network.compute_earliest_arrivals(
        legs,
        make_ports_df(spark, port("P00"), port("ALONE")),
        make_timestamp(0),
        make_timestamp(50),
    )
    expected = [
        ("ALONE", 0, True),
        ("END", 21, False),
        *((f"P{hop:02}", hop, hop == 0) for hop in range(13)),
    ]
    assert values(result_df, "port_code", "hours_after", "is_source") == expected
