"""Tests for streaming jobs with out-of-order input, restarts and crashes."""

from __future__ import annotations

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from quaywatch.cli import main
from quaywatch.jobs.alerting import import_alert_log
from quaywatch.plans import streams
from quaywatch.plans.common import result
from quaywatch.schemas import SCORES, STAGED_EVENTS, VISITS
from quaywatch.streaming import live, models
from quaywatch.streaming.runner import is_new_batch, read_landing_stream
from tests.comparison import assert_tables_equal, run_reference_query
from tests.crashes import run_with_injected_crashes
from tests.rows import (
    INPUT_SCHEMAS,
    make_arrival,
    make_arrow_table,
    make_timestamp,
    make_departure,
    make_feed_line,
    make_payload,
    port,
    make_ports_df,
    values,
)


class LandingFolder:
    """A landing directory for one input table, exposed as a streaming source."""

    def __init__(self, spark, base_dir, table: str, **options):
        self._folder = base_dir / "landing" / table
        self._columns = INPUT_SCHEMAS[table]
        self._folder.mkdir(parents=True)
        self.stream = read_landing_stream(spark, self._folder, self._columns, **options)

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(self._columns, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )


@pytest.fixture
def play_roughly(spark, tmp_path, awkward_data):
    """Replay tables in three shuffled batches, injecting a crash at each commit of the second batch."""

    def replay(start_query, *tables: str) -> None:
        landings = [LandingFolder(spark, tmp_path, table) for table in tables]
        table_rows = [
            pq.read_table(f"{awkward_data}/{table}.parquet").to_pylist()
            for table in tables
        ]
        for rows in table_rows:
            random.Random(0).shuffle(rows)

        def run_query() -> None:
            start_query(*(landing.stream for landing in landings)).awaitTermination()

        for batch in range(3):
            for landing, rows in zip(landings, table_rows):
                landing.deliver(*rows[batch::3])
            if batch == 1:
                assert run_with_injected_crashes(run_query)
            else:
                run_query()

    return replay


def test_live_warehouse_processes_feed_into_alerts_and_panels_across_crashes(
    spark, tmp_path, warehouse
):
    landing = LandingFolder(spark, tmp_path, "event_feed")
    ports_df = make_ports_df(spark, port("AAA", 1))
    landing.deliver(
        make_feed_line(
            1, make_payload(make_arrival(1, 0.1, expected_duration_hrs=24)), 0.2
        ),
        make_feed_line(2, "link down"),
    )
    start_query = partial(
        models.start_live_warehouse, landing.stream, warehouse, ports_df
    )
    run_with_injected_crashes(lambda: start_query().awaitTermination())
    assert values(warehouse.refused_lines.read(), "payload") == ["link down"]
    assert values(warehouse.alert_log.read(), "triggered_at", "congestion_score") == [
        (make_timestamp(0.2), 100)
    ]
    assert values(
        warehouse.panel("kpi_tiles_today", {"total_movements": "bigint"}).read(),
        "total_movements",
    ) == [1]


@pytest.mark.parametrize(
    "start, tables, stored, query",
    [
        (
            live.start_hourly_counts,
            ["vessel_events"],
            "hourly_counts",
            "stream_hourly_counts",
        ),
        (
            live.start_vessel_status,
            ["vessel_events"],
            "vessel_status",
            "stream_vessel_status",
        ),
        (
            live.start_receipt_matching,
            ["alert_log", "alert_deliveries"],
            "confirmed_deliveries",
            "stream_alert_receipts",
        ),
    ],
)
def test_live_tables_do_not_depend_on_order_or_crashes(
    play_roughly, warehouse, awkward_data, start, tables, stored, query
):
    play_roughly(partial(start, warehouse=warehouse), *tables)
    assert_tables_equal(
        result(warehouse.tables()[stored].read().drop("utc_date")),
        run_reference_query(awkward_data, query),
    )


def test_batch_written_but_not_checkpointed_is_counted_once(
    spark, tmp_path, warehouse, monkeypatch
):
    landing = LandingFolder(spark, tmp_path, "vessel_events")
    table = warehouse.hourly_counts
    original_upsert = table.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("staged crash")

    landing.deliver(make_arrival(1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="staged crash"):
        patch.setattr(table, "upsert", upsert_then_crash)
        live.start_hourly_counts(landing.stream, warehouse).awaitTermination()
    landing.deliver(make_arrival(1), make_arrival(2))
    live.start_hourly_counts(landing.stream, warehouse).awaitTermination()
    assert values(table.read(), "arrivals") == [2]


def test_checkpoint_reset_raises_instead_of_skipping_batches(warehouse):
    table = warehouse.closed_hours
    table.append(table.read(), batch_id=5)
    assert (is_new_batch(table, 5), is_new_batch(table, 6)) == (False, True)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_new_batch(table, 0)


def test_hourly_windows_close_once_with_bounded_state_and_divert_late_and_early_events(
    spark, tmp_path, warehouse
):
    landing = LandingFolder(spark, tmp_path, "vessel_events")
    batches = [
        (
            [
                make_arrival(1, 0.1),
                make_arrival(2, 9000, ingested_at=make_timestamp(1)),
            ],
            [],
        ),
        (
            [
                make_arrival(1, 0.1),
                make_departure(3, 0.9, ingested_at=make_timestamp(6.9)),
                make_arrival(4, 10.5),
            ],
            [],
        ),
        ([make_arrival(5, 11)], [(make_timestamp(0), 1, 1)]),
        (
            [make_arrival(6, 0.5, ingested_at=make_timestamp(12)), make_arrival(7, 50)],
            [
                (make_timestamp(0), 1, 1),
                (make_timestamp(10), 1, 0),
                (make_timestamp(11), 1, 0),
            ],
        ),
    ]
    for rows, expected in batches:
        landing.deliver(*rows)
        query = live.start_closed_hours(landing.stream, warehouse)
        query.awaitTermination()
        assert (
            values(
                warehouse.closed_hours.read(),
                "event_hour_start",
                "arrivals",
                "departures",
            )
            == expected
        )
    late_events = values(warehouse.untimely_reports.read(), "event_timestamp", "reason")
    assert late_events == [(make_timestamp(0.5), "late")]
    assert values(warehouse.early_reports.read(), "event_timestamp") == [
        make_timestamp(9000)
    ]
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 1
    )


def test_early_event_does_not_advance_watermark_and_counts_once_when_its_window_closes(
    spark, tmp_path, warehouse
):
    landing = LandingFolder(spark, tmp_path, "vessel_events")
    early_events = [
        event | {"ingested_at": make_timestamp(1)}
        for event in (
            make_arrival(1, 30.5),
            make_departure(2, 30.6),
            make_arrival(3, 40),
        )
    ]
    batches = [
        ([make_arrival(4, 0.5), *early_events, *early_events], []),
        (
            [make_arrival(1, 30.5), make_arrival(5, 51)],
            [
                (make_timestamp(0), 1, 0),
                (make_timestamp(30), 1, 1),
                (make_timestamp(40), 1, 0),
            ],
        ),
    ]
    for rows, expected in batches:
        landing.deliver(*rows)
        live.start_closed_hours(landing.stream, warehouse).awaitTermination()
        assert (
            values(
                warehouse.closed_hours.read(),
                "event_hour_start",
                "arrivals",
                "departures",
            )
            == expected
        )


def test_every_event_is_counted_or_recorded_as_late_when_read_out_of_order(
    spark, tmp_path, warehouse
):
    landing = LandingFolder(spark, tmp_path, "vessel_events", bytes_per_batch=1)
    rng = random.Random(0)
    for batch in range(4):
        landing.deliver(
            *(
                make_arrival(100 * batch + n, rng.randrange(60 + 20 * batch) / 2)
                for n in range(100)
            )
        )
    live.start_closed_hours(landing.stream, warehouse).awaitTermination()
    landing.deliver(make_arrival(998, 1), make_arrival(999, 500))
    run_with_injected_crashes(
        lambda: live.start_closed_hours(landing.stream, warehouse).awaitTermination()
    )

    closed_hours = values(warehouse.closed_hours.read(), "event_hour_start", "arrivals")
    late_count = warehouse.untimely_reports.read().count()
    assert len(dict(closed_hours)) == len(closed_hours)
    assert 1 < late_count == 401 - sum(dict(closed_hours).values())


def test_stream_alerts_once_per_port_level_and_hour_across_crashes(
    spark, tmp_path, warehouse
):
    landing = LandingFolder(spark, tmp_path, "vessel_events")
    ports_df = make_ports_df(spark, port("AAA", 1))
    for event_number, arrival_hour in enumerate([0.1, 0.2, 1.1]):
        landing.deliver(
            make_arrival(event_number, arrival_hour, expected_duration_hrs=24)
        )
        start_query = partial(models.start_alerts, landing.stream, warehouse, ports_df)
        run_with_injected_crashes(lambda: start_query().awaitTermination())
    assert values(warehouse.alert_log.read(), "triggered_at") == [
        make_timestamp(0.1),
        make_timestamp(1.1),
    ]


def test_final_stream_alerts_match_batch_alert_check(spark, small_data):
    actual_df = streams.stream_alerts(spark, small_data)
    expected = run_reference_query(small_data, "alert_check").select(
        ["port_code", "alert_type", "congestion_score"]
    )
    assert expected.num_rows
    assert_tables_equal(
        actual_df.selectExpr(
            "port_code", "alert_type", "final_score AS congestion_score"
        ),
        expected,
    )
    assert min(values(actual_df, "logged_score")) >= 75


def test_stream_command_processes_available_landing_files(
    spark, tmp_path, warehouse, small_data
):
    LandingFolder(spark, tmp_path, "vessel_events").deliver(make_arrival(1, 1))
    assert (
        main(
            [
                "stream",
                "vessel-status",
                small_data,
                warehouse.folder,
                str(tmp_path / "landing"),
            ]
        )
        == 0
    )
    assert values(warehouse.vessel_status.read(), "in_port", "due_at") == [
        (True, make_timestamp(13))
    ]
