"""Boundary-case tests for reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from quaywatch.functions.levels import score_to_level
from quaywatch.operators import alerts, history, panels
from quaywatch.plans import alerts as alert_queries
from quaywatch.plans import models, quality, reports
from quaywatch.schemas import ALERT_LOG_SCHEMA, SCORES
from tests.rows import (
    make_alert,
    make_arrival,
    make_timestamp,
    make_departure,
    event_id,
    make_df,
    port,
    make_ports_df,
    make_receipt,
    values,
    write_inputs,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_hourly_scores_df(spark, **scores_by_port: list[float]):
    rows = (
        {
            "port_code": code,
            "score_hour": make_timestamp(hour),
            "congestion_score": score,
        }
        for code, scores in scores_by_port.items()
        for hour, score in enumerate(scores)
    )
    return make_df(spark, SCORES, *rows).withColumn(
        "congestion_level", score_to_level("congestion_score")
    )


def make_visit_events(
    vessel_number: int,
    arrival_hour: float,
    departure_hour: float | None = None,
    **overrides,
) -> list[dict]:
    """Build the arrival and optional departure event for a vessel with a single visit."""
    overrides["imo_number"] = f"IMO{vessel_number}"
    departures = (
        []
        if departure_hour is None
        else [make_departure(2 * vessel_number + 1, departure_hour, **overrides)]
    )
    return [make_arrival(2 * vessel_number, arrival_hour, **overrides), *departures]


def test_peak_occupancy_applies_departures_before_arrivals_and_can_peak_at_midnight(
    spark, tmp_path
):
    events = [
        *make_visit_events(1, 1, 3),
        *make_visit_events(2, 3, 30),
        *make_visit_events(3, 2, 2),
        *make_visit_events(4, 5, 24),
        *make_visit_events(5, 40, ingested_at=make_timestamp(30)),
    ]
    actual_df = reports.peak_occupancy_daily(
        spark, write_inputs(tmp_path, vessel_events=events, ports=[port("AAA", 1)])
    )
    assert values(
        actual_df, "utc_date", "peak_vessels", "peak_at", "over_capacity"
    ) == [
        (MONDAY, 2, make_timestamp(5), True),
        (TUESDAY, 1, make_timestamp(24), False),
    ]


def test_congestion_episode_starts_at_score_60_and_counts_alerts_before_its_end(spark):
    alert_log_df = make_df(
        spark,
        ALERT_LOG_SCHEMA,
        make_alert(1, 1),
        make_alert(2, 3.99),
        make_alert(3, 4),
        make_alert(4, 2, port_code="BBB"),
    )
    actual_df = history.find_congestion_episodes(
        make_hourly_scores_df(spark, AAA=[59.99, 60, 85, 85, 59.99, 70]),
        alert_log_df,
        make_timestamp(5.5),
    )
    assert values(
        actual_df,
        "started_at",
        "ended_at",
        "hours",
        "peak_score",
        "peak_hour",
        "ongoing",
        "alerts_logged",
    ) == [
        (make_timestamp(1), make_timestamp(4), 3, 85, make_timestamp(2), False, 2),
        (make_timestamp(5), make_timestamp(6), 1, 70, make_timestamp(5), True, 0),
    ]


def test_level_durations_are_clipped_to_window_and_merge_consecutive_hours_at_same_level(
    spark,
):
    actual_df = history.compute_level_durations(
        make_hourly_scores_df(spark, AAA=[90, 10, 20, 40, 10, 60]),
        make_timestamp(1.25),
        make_timestamp(5),
    )
    expected = [("LOW", 2.75, 1.75), ("MODERATE", 1, 1)]
    assert (
        values(actual_df, "congestion_level", "hours", "longest_spell_hours")
        == expected
    )


def test_threshold_is_inclusive_and_first_hour_breach_counts_as_onset(spark):
    actual_df = alerts.sweep_thresholds(
        make_hourly_scores_df(spark, AAA=[50, 55, 49.99, 55], BBB=[54.99, 0, 0, 0]),
        [50, 55, 60],
    )
    expected = [(50, 4, 2, 3, 50), (55, 2, 1, 2, 25), (60, 0, 0, 0, 0)]
    assert (
        values(
            actual_df,
            "threshold",
            "breach_hours",
            "ports_affected",
            "onsets",
            "breach_pct",
        )
        == expected
    )


def test_delivery_latency_uses_first_timestamped_success_and_interpolates_median(
    spark, tmp_path
):
    alert_log = [
        make_alert(1, 1),
        make_alert(2, 1),
        make_alert(3, 1),
        make_alert(4, 23.99, notified=True),
        make_alert(5, 24),
    ]
    receipts = [
        *(
            make_receipt(1, 1, 1.1, delivered=False),
            make_receipt(2, 1, 3),
            make_receipt(2, 1, 3),
            make_receipt(3, 1, 4),
        ),
        *(
            make_receipt(4, 2, 0.5),
            make_receipt(5, 3, attempted_at=None),
            make_receipt(6, 99, 1),
        ),
    ]
    actual_df = alert_queries.alert_delivery_report(
        spark, write_inputs(tmp_path, alert_log=alert_log, alert_deliveries=receipts)
    )
    assert values(actual_df, *actual_df.columns) == [
        (MONDAY, "CONGESTION_CRITICAL", 4, 5, 1, 2, 2700, 7200),
        (TUESDAY, "CONGESTION_CRITICAL", 1, 0, 1, 0, None, None),
    ]


def test_capacity_applies_from_first_hour_starting_at_or_after_update(spark, tmp_path):
    updates = [
        port("AAA", 9, update_id=1, updated_at=make_timestamp(1)),
        port("AAA", 2, update_id=2, updated_at=make_timestamp(1)),
        port("AAA", 4, update_id=3, updated_at=make_timestamp(2, microseconds=1)),
        port("AAA", 0, update_id=4, updated_at=make_timestamp(3)),
        port("NEW", 5, update_id=5),
    ]
    events = make_visit_events(1, 0.5, ingested_at=make_timestamp(3))
    input_dir = write_inputs(
        tmp_path, vessel_events=events, ports=[port("AAA", 1)], port_updates=updates
    )
    scores_df = models.scores_with_capacity_history(spark, input_dir)
    actual = values(scores_df, "score_hour", "berth_capacity", "congestion_score")
    assert actual == [
        (make_timestamp(0), 1, 82.5),
        (make_timestamp(1), 2, 20),
        (make_timestamp(2), 2, 20),
        (make_timestamp(3), 4, 10),
    ]


def test_vessel_due_now_is_not_overdue_and_horizon_ends_are_inclusive(spark, tmp_path):
    planned_durations = [9.9, 10, 16, 16.1, 34, 34.1]
    events = [
        event
        for vessel_number, duration in enumerate(planned_durations)
        for event in make_visit_events(vessel_number, 0, expected_duration_hrs=duration)
    ]
    events += [
        *make_visit_events(7, 0, 10),
        *make_visit_events(8, 11, ingested_at=make_timestamp(10)),
    ]
    actual_df = reports.departure_outlook(
        spark, write_inputs(tmp_path, vessel_events=events, ports=[port(), port("BBB")])
    )
    assert values(
        actual_df,
        "port_code",
        "in_port",
        "overdue",
        "due_in_6h",
        "due_in_24h",
        "next_due_at",
    ) == [
        ("AAA", 6, 1, 2, 4, make_timestamp(10)),
        ("BBB", 0, 0, 0, 0, None),
    ]


def test_duplicate_movement_requires_different_event_id_within_15_minutes(
    spark, tmp_path
):
    events = [
        make_arrival(1),
        make_arrival(1, ingested_at=make_timestamp(1)),
        make_arrival(2),
        make_arrival(3, 0.25),
        make_departure(4, 0.25),
    ]
    events += [
        make_arrival(5, event_timestamp=make_timestamp(0.5, microseconds=1)),
        make_arrival(6, port_code="BBB"),
    ]
    actual_df = quality.double_reported_movements(
        spark, write_inputs(tmp_path, vessel_events=events)
    )
    expected = [(event_id(2), event_id(1), 0), (event_id(3), event_id(2), 900)]
    assert values(actual_df, "event_id", "earlier_event_id", "gap_s") == expected


def test_correction_is_compared_to_previous_version_and_attributed_to_its_source(
    spark, tmp_path
):
    events = [
        *(
            make_arrival(1),
            make_arrival(1),
            make_arrival(1, ingested_at=make_timestamp(1)),
            make_arrival(1, berth_id=2, ingested_at=make_timestamp(3)),
        ),
        make_arrival(
            1,
            berth_id=2,
            shipping_line=None,
            source="terminal",
            ingested_at=make_timestamp(4),
        ),
        *(
            make_arrival(2),
            make_arrival(2, berth_id=3, ingested_at=make_timestamp(6)),
            make_arrival(3),
        ),
    ]
    actual_df = quality.correction_audit(
        spark, write_inputs(tmp_path, vessel_events=events)
    )
    assert values(actual_df, *actual_df.columns) == [
        ("agent", "berth_id", 2, 4, 6),
        ("terminal", "shipping_line", 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "selection, codes",
    [
        ("All", ["A", "VRAX"]),
        (None, ["A", "VRAX"]),
        ("VRAX", ["VRAX"]),
        (["A", "A"], ["A"]),
        ([], []),
    ],
)
def test_filter_ports_accepts_all_or_single_code_or_list(spark, selection, codes):
    assert (
        values(
            panels.filter_ports(
                make_ports_df(spark, port("A"), port("VRAX")), selection
            ),
            "port_code",
        )
        == codes
    )
