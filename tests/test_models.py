"""Test the staging, visit and score models against hand-calculated results."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from quaywatch.derived import DerivedModels
from quaywatch.operators import occupancy, scores, visits
from quaywatch.operators.staging import stage_events
from tests.rows import (
    make_arrival,
    make_timestamp,
    make_departure,
    event_id,
    make_df,
    port,
    make_ports_df,
    make_raw_events_df,
    values,
)


def build_derived_models(spark, *events, berths=2, as_of=None) -> DerivedModels:
    return DerivedModels(
        make_raw_events_df(spark, *events),
        make_ports_df(spark, port("AAA", berths)),
        as_of,
    )


def compute_scores(spark, *hourly_overrides):
    """Apply `with_score` to one row per override dict, defaulting to an idle hour at a two-berth port."""
    defaults = dict.fromkeys(
        [
            "active_vessels",
            "arrivals_count",
            "departures_count",
            "wait_mean",
            "wait_max",
        ],
        0,
    )
    defaults |= {"berth_capacity": 2, "rate_arrivals": 1, "rate_hours": 1}
    rows = [
        defaults | {"hour": hour} | overrides
        for hour, overrides in enumerate(hourly_overrides)
    ]
    return scores.with_score(make_df(spark, dict.fromkeys(rows[0], "bigint"), *rows))


def test_staging_deduplicates_to_latest_valid_record(spark):
    raw_events = [
        make_arrival(1, vessel_name="old"),
        make_arrival(1, vessel_name="  \tnew ", ingested_at=make_timestamp(1)),
        make_arrival(1, gross_tonnage=0, ingested_at=make_timestamp(2)),
        make_arrival(2, cargo_type="bulk"),
    ]
    assert values(
        stage_events(make_raw_events_df(spark, *raw_events * 2)), "vessel_name"
    ) == ["\tnew"]


def test_peak_hours_are_local_hours_6_through_20(spark):
    events = stage_events(
        make_raw_events_df(
            spark,
            *(
                make_arrival(n, hours - 8)
                for n, hours in enumerate([5.99, 6, 20.99, 21])
            ),
        )
    )
    assert values(events, "event_hour", "is_peak_hour") == [
        (5, False),
        (6, True),
        (20, True),
        (21, False),
    ]


def test_missing_arrival_shifts_rank_pairing_but_not_next_event_pairing(spark):
    models = build_derived_models(
        spark,
        make_departure(1, 1),
        make_arrival(2, 5),
        make_departure(3, 18),
        make_arrival(4, 20),
        make_arrival(5, 30),
    )
    paired_by_rank = values(
        models.visits, "visit_rank", "actual_duration_hrs", "delay_hrs", "is_delayed"
    )
    assert paired_by_rank == [
        (1, -4, -16, False),
        (2, -2, -14, False),
        (3, None, None, None),
    ]
    paired_with_next = values(
        visits.pair_with_next(models.events), "arrived_at", "status", "delay_hrs"
    )
    assert paired_with_next == [
        (make_timestamp(5), "closed", 1),
        (make_timestamp(20), "unmatched", None),
        (make_timestamp(30), "open", None),
    ]
    violations = values(
        visits.find_sequence_violations(models.events),
        "event_id",
        "fault",
        "neighbour_event_id",
    )
    assert violations == [
        (event_id(1), "missing_arrival", None),
        (event_id(4), "missing_departure", event_id(5)),
    ]


def test_is_delayed_uses_unrounded_duration(spark):
    models = build_derived_models(
        spark,
        make_arrival(1, 0),
        make_departure(2, event_timestamp=make_timestamp(12, microseconds=1)),
    )
    assert values(models.visits, "delay_hrs", "is_delayed") == [(0, True)]


def test_visit_on_hour_boundaries_is_active_in_hour_before_arrival_but_not_after_departure(
    spark,
):
    models = build_derived_models(
        spark,
        make_departure(1, 0.5, port_code="NONE"),
        make_arrival(2, 2),
        make_departure(3, 4),
        as_of=make_timestamp(5),
    )
    actual = values(models.scores(), "score_hour", "active_vessels", "congestion_score")
    assert actual == [
        (make_timestamp(0), 0, 0),
        (make_timestamp(1), 1, 20),
        (make_timestamp(2), 1, 47.92),
        (make_timestamp(3), 1, 20),
        (make_timestamp(4), 0, 0),
        (make_timestamp(5), 0, 0),
    ]
    assert (
        values(
            models.scores(since=make_timestamp(2.5)),
            "score_hour",
            "active_vessels",
            "congestion_score",
        )
        == actual[3:]
    )


def test_arrival_rate_excludes_empty_and_old_hours_but_includes_departure_only_and_future_hours(
    spark,
):
    arrivals = [
        make_arrival(n, hours)
        for n, hours in enumerate([0.9] * 9 + [1] * 4 + [200] * 3)
    ]
    models = build_derived_models(
        spark, *arrivals, make_departure(99, 50), as_of=make_timestamp(168.5)
    )
    assert set(values(models.hours(), "rate_arrivals", "rate_hours")) == {(7, 3)}


def test_scores_round_half_away_from_zero(spark):
    tiny_surge = {"arrivals_count": 1, "rate_arrivals": 10**9}
    result_df = compute_scores(
        spark, {"wait_mean": 12}, {"wait_mean": -12}, {"wait_mean": -12, **tiny_surge}
    )
    expected = [(0, 0.18, 0.18), (1, -0.18, 0), (2, -0.17, 0)]
    assert values(result_df, "hour", "unclamped_score", "congestion_score") == expected


def test_scores_match_formula_in_exact_arithmetic(spark):
    rng = random.Random(0)
    ranges = {
        "berth_capacity": (1, 64),
        "active_vessels": (0, 30),
        "wait_mean": (-2500, 2500),
        "arrivals_count": (0, 6),
        "rate_hours": (1, 9),
        "rate_arrivals": (9, 48),
    }
    rows = [
        {name: rng.randint(*bounds) for name, bounds in ranges.items()}
        for _ in range(20_000)
    ]

    for row, (_, actual) in zip(
        rows,
        values(compute_scores(spark, *rows), "hour", "unclamped_score"),
        strict=True,
    ):
        utilisation = min(Fraction(row["active_vessels"], row["berth_capacity"]), 1)
        surge = min(
            Fraction(row["arrivals_count"] * row["rate_hours"], row["rate_arrivals"]), 1
        )
        exact_score = (
            40 * utilisation
            + 35 * min(Fraction(row["wait_mean"], 2400), 1)
            + 25 * surge
        )
        assert (
            actual
            == math.copysign(
                math.floor(abs(exact_score) * 100 + Fraction(1, 2)), exact_score
            )
            / 100
        )


def test_port_without_berths_is_scored_as_fully_utilised(spark):
    assert values(
        compute_scores(spark, {"berth_capacity": 0}),
        "berth_utilisation_pct",
        "congestion_score",
    ) == [(None, 40)]


def test_scores_stay_exact_for_a_port_with_a_trillion_arrivals(spark):
    large_port = {"berth_capacity": 32767, "active_vessels": 10**11, "wait_mean": 10**6}
    result_df = compute_scores(
        spark,
        large_port
        | {"arrivals_count": 10**9, "rate_arrivals": 10**12, "rate_hours": 169},
    )
    assert values(result_df, "congestion_score") == [79.23]


def test_berth_overlaps_include_simultaneous_arrivals_but_not_back_to_back_visits(
    spark,
):
    stays = [(0, 9), (0, 4), (4, 6), (9, 10)]
    events = [
        make_arrival(n, start, imo_number=str(n)) for n, (start, _) in enumerate(stays)
    ]
    events += [
        make_departure(10 + n, end, imo_number=str(n))
        for n, (_, end) in enumerate(stays)
    ]
    actual = values(
        occupancy.find_berth_overlaps(build_derived_models(spark, *events).visits),
        "imo_number",
        "occupants",
        "berth_free_at",
    )
    assert actual == [
        ("0", 1, make_timestamp(4)),
        ("1", 1, make_timestamp(9)),
        ("2", 1, make_timestamp(9)),
    ]
