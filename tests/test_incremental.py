"""Test that incrementally maintained tables match a full rebuild."""

from __future__ import annotations

import random
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from quaywatch.derived import DerivedModels
from quaywatch.jobs import marts, staging
from quaywatch.jobs.checks import refresh_data_tests
from quaywatch.jobs.ingest import filter_ingested_as_of
from quaywatch.operators.activity import compute_hourly_activity
from quaywatch.operators.quality import run_tests
from quaywatch.operators.scores import build_port_hours, score
from quaywatch.schemas import SCORES, STAGED_EVENTS, VISITS
from tests.awkward import BERTH_CAPACITY_BY_PORT, generate_edge_case_events
from tests.comparison import assert_tables_equal
from tests.crashes import run_with_injected_crashes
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


def test_each_incremental_refresh_matches_full_build(spark, warehouse):
    events = generate_edge_case_events(random.Random(2), 200)
    ports = make_ports_df(
        spark, *(port(code, berths) for code, berths in BERTH_CAPACITY_BY_PORT.items())
    )
    for batch_index, as_of in enumerate(
        [
            make_timestamp(100),
            make_timestamp(150),
            make_timestamp(151),
            make_timestamp(216),
        ]
    ):
        warehouse.raw_events.append(make_raw_events_df(spark, *events[batch_index::4]))
        staging.refresh_staging(warehouse, as_of)
        if batch_index == 1:
            continue
        if batch_index == 2:
            warehouse.compact()
        marts.refresh_scores(warehouse, ports, as_of)

        full_build = DerivedModels(
            filter_ingested_as_of(warehouse.raw_events.read(), as_of), ports, as_of
        )
        assert_tables_equal(
            warehouse.staged_events.read().select(*STAGED_EVENTS), full_build.events
        )
        assert_tables_equal(warehouse.visits.read().select(*VISITS), full_build.visits)
        assert_tables_equal(
            warehouse.scores.read().select(*SCORES), full_build.scores()
        )


def test_scores_and_data_tests_update_incrementally_for_all_change_types(
    spark, warehouse, monkeypatch
):
    first_event = make_arrival(10_000, -300, imo_number="IMO9")
    warehouse.raw_events.append(
        make_raw_events_df(
            spark, first_event, *generate_edge_case_events(random.Random(4), 300)
        )
    )
    runs = [
        (120, {"AAA": 2, "BIG": 9}),
        (120.75, {"AAA": 3, "BIG": 9}),
        (216, {"AAA": 3, "BIG": 9}),
        (330, {"NEW": 1}),
    ]
    for hours, berths_by_port in runs:
        ports = make_ports_df(
            spark,
            port("VRAX", 40),
            *(port(code, count) for code, count in berths_by_port.items()),
        )
        staging.refresh_staging(warehouse, make_timestamp(hours))
        marts.refresh_scores(warehouse, ports, make_timestamp(hours))
        results = refresh_data_tests(warehouse, ports).results
        # Make a full recompute of the scores fail after the first run, so later runs must be incremental.
        monkeypatch.setattr(marts, "port_hours_from", None)

        events = warehouse.staged_events.read()
        visits = warehouse.visits.read()
        scores = warehouse.scores.read()
        assert_tables_equal(
            scores.select(*SCORES),
            score(
                build_port_hours(
                    compute_hourly_activity(events, visits),
                    ports,
                    make_timestamp(hours),
                )
            ),
        )
        models = {
            "stg_vessel_events": events,
            "vessel_turnaround": visits,
            "congestion_scores": scores,
        }
        assert_tables_equal(results, run_tests(models, ports))


def test_screened_refresh_handles_corrections_and_added_or_removed_ports(
    spark, warehouse
):
    warehouse.raw_events.append(
        make_raw_events_df(spark, *generate_edge_case_events(random.Random(3), 300))
    )
    for as_of, port_codes in [
        (make_timestamp(100), ["VRAX", "BIG"]),
        (make_timestamp(160), ["VRAX", "BIG", "AAA"]),
        (make_timestamp(216), ["VRAX", "AAA"]),
    ]:
        ports = make_ports_df(spark, *map(port, port_codes))
        run_with_injected_crashes(
            partial(staging.refresh_screened_staging, warehouse, ports, as_of)
        )
        marts.refresh_scores(warehouse, ports, as_of)

    full_build = DerivedModels(warehouse.raw_events.read(), ports)
    is_known_port = F.col("port_code").isin(port_codes)
    events = full_build.events.filter(is_known_port)
    visits = full_build.visits.filter(is_known_port)
    valid_visits = visits.filter("departed_at IS NULL OR actual_duration_hrs > 0")
    expected = {
        warehouse.staged_events: events,
        warehouse.quarantined_events: full_build.events.filter(~is_known_port),
        warehouse.visits: valid_visits,
        warehouse.quarantined_visits: visits.filter("actual_duration_hrs <= 0"),
        warehouse.scores: score(
            build_port_hours(
                compute_hourly_activity(events, valid_visits), ports, as_of
            )
        ),
    }
    for table, expected_df in expected.items():
        assert_tables_equal(table.read().select(*expected_df.columns), expected_df)

    staging.refresh_staging(warehouse, as_of)
    marts.refresh_visits(warehouse, as_of)
    assert_tables_equal(warehouse.visits.read().select(*VISITS), full_build.visits)
    assert (
        warehouse.quarantined_events.read().isEmpty()
        and warehouse.quarantined_visits.read().isEmpty()
    )


def test_corrections_retract_visits_waits_and_earliest_score_hours(spark, warehouse):
    second_vessel = {"imo_number": "IMO2000002", "expected_duration_hrs": 40}
    original_events = [
        make_arrival(1, 0.5),
        make_arrival(2, 3.5, **second_vessel),
        make_arrival(3, 3.6, imo_number="IMO3000003"),
    ]
    corrections = [
        make_arrival(1, 2.5, port_code="BBB", ingested_at=make_timestamp(5)),
        make_departure(2, 3.5, ingested_at=make_timestamp(5), **second_vessel),
    ]
    warehouse.raw_events.append(
        make_raw_events_df(spark, *original_events, *corrections)
    )
    for as_of in (make_timestamp(4), make_timestamp(5)):
        staging.refresh_staging(warehouse, as_of)
        marts.refresh_scores(warehouse, make_ports_df(spark, port()), as_of)

    visits = values(
        warehouse.visits.read(), "arrival_event_id", "port_code", "computed_at"
    )
    assert visits == [
        (event_id(1), "BBB", make_timestamp(5)),
        (event_id(3), "AAA", make_timestamp(4)),
    ]
    hourly_metrics = values(
        warehouse.scores.read(), "score_hour", "active_vessels", "max_wait_hours"
    )
    assert hourly_metrics == [
        (make_timestamp(2), 0, 0),
        (make_timestamp(3), 1, 12),
        (make_timestamp(4), 1, 0),
        (make_timestamp(5), 1, 0),
    ]


def test_high_water_mark_load_skips_late_rows_until_merged(spark, warehouse):
    late_events = [
        make_arrival(2, 5, ingested_at=make_timestamp(8)),
        make_arrival(1, 4, ingested_at=make_timestamp(8)),
    ]
    raw_events = make_raw_events_df(
        spark, make_arrival(1, 5), *late_events, make_arrival(3, 9)
    )
    table = warehouse.staged_events
    for run_time in (make_timestamp(6), make_timestamp(10), make_timestamp(10)):
        staging.load_above_high_water_mark(warehouse, raw_events, run_time)
    assert values(table.read(), "event_timestamp", "updated_at") == [
        (make_timestamp(5), make_timestamp(6)),
        (make_timestamp(9), make_timestamp(10)),
    ]

    for run_time in (make_timestamp(11), make_timestamp(12)):
        staging.merge_into_staging(warehouse, raw_events, run_time)
    assert values(table.read(), "event_timestamp", "updated_at") == [
        (make_timestamp(4), make_timestamp(11)),
        (make_timestamp(5), make_timestamp(11)),
        (make_timestamp(9), make_timestamp(10)),
    ]


def test_extended_scores_stay_stale_until_days_are_rebuilt(spark, warehouse):
    ports = make_ports_df(spark, port())
    day = date(2025, 3, 4)
    warehouse.raw_events.append(
        make_raw_events_df(
            spark,
            make_arrival(1, 21.5),
            make_departure(2, 22.5, ingested_at=make_timestamp(27)),
        )
    )
    for as_of in (make_timestamp(26.5), make_timestamp(27.5), make_timestamp(27.5)):
        staging.refresh_staging(warehouse, as_of)
        marts.extend_scores(warehouse, ports, as_of)

    def get_hourly_occupancy() -> list[int]:
        return [
            active
            for _, active in values(
                warehouse.scores.read(), "score_hour", "active_vessels"
            )
        ]

    assert get_hourly_occupancy() == [1, 1, 1, 1, 1, 0, 0]
    assert values(
        marts.rebuild_days(warehouse, ports, day, day, make_timestamp(27.5)),
        "score_hour",
    ) == [make_timestamp(24), make_timestamp(25)]
    assert get_hourly_occupancy() == [1, 1, 1, 0, 0, 0, 0]
    assert marts.rebuild_days(
        warehouse, ports, day, day, make_timestamp(27.5)
    ).isEmpty()


def test_snapshots_version_only_tracked_changes_and_are_idempotent(spark, warehouse):
    readings = [
        ("AAA", 0, 10, 1),
        ("BBB", 0, 10, 1),
        ("AAA", 1, 10, 2),
        ("AAA", 2, 11, 3),
    ]
    rows = (
        {
            "port_code": code,
            "score_hour": make_timestamp(hour),
            "congestion_score": score,
            "active_vessels": active,
        }
        for code, hour, score, active in readings
    )
    scores = make_df(spark, SCORES, *rows)
    for hour in (0, 1, 2, 2, 0):
        marts.take_snapshot(warehouse, scores, make_timestamp(hour))
    history = warehouse.level_history.read()
    assert values(
        history, "port_code", "valid_from", "valid_to", "is_current", "active_vessels"
    ) == [
        ("AAA", make_timestamp(0), make_timestamp(2), False, 1),
        ("AAA", make_timestamp(2), None, True, 3),
        ("BBB", make_timestamp(0), None, True, 1),
    ]


def test_refresh_resumes_after_rebuild_as_of_earlier_time(spark, warehouse):
    warehouse.raw_events.append(
        make_raw_events_df(spark, make_arrival(1, 0.5), make_departure(2, 2.5))
    )
    steps = [
        (staging.refresh_staging, 3, make_timestamp(2.5)),
        (staging.rebuild_staging, 1, None),
    ]
    for staging_job, hour, departed_at in [*steps, steps[0]]:
        staging_job(warehouse, make_timestamp(hour))
        marts.refresh_scores(
            warehouse, make_ports_df(spark, port()), make_timestamp(hour)
        )
        assert values(warehouse.visits.read(), "departed_at") == [departed_at]
        assert warehouse.scores.read().count() == hour + 1
