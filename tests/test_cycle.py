"""End-to-end tests for the scheduled job and its related CLI commands."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from quaywatch.cli import main
from quaywatch.jobs.cycle import run_cycle
from quaywatch.jobs.dashboard import DashboardState, publish_panels
from quaywatch.plans.catalog import QUERIES
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse
from tests.comparison import assert_tables_equal
from tests.crashes import run_with_injected_crashes
from tests.rows import (
    make_alert,
    make_arrival,
    make_timestamp,
    make_departure,
    make_feed_line,
    make_payload,
    port,
    make_receipt,
    values,
    write_inputs,
)

FEED_LINES = [
    make_feed_line(1, make_payload(make_arrival(2, 2.2, imo_number="IMO2000002")), 2.3),
    make_feed_line(2, "link down", 2.3),
]
INVALID_EVENTS = [
    make_arrival(7, 1, port_code="NONE"),
    make_departure(8, 0, imo_number="IMO8"),
    make_arrival(9, 1, imo_number="IMO8"),
]


@pytest.fixture
def inputs(spark, tmp_path):
    """Return a factory for input tables. The default feed fills the second of two berths, giving a score of 82.5."""

    def make_inputs(
        name="input", invalid_events=(), feed=FEED_LINES, **overrides
    ) -> Inputs:
        tables = {
            "vessel_events": [make_arrival(1, 0.5), *invalid_events],
            "event_feed": feed,
            "ports": [port()],
        }
        return Inputs(
            spark,
            write_inputs(
                tmp_path / name,
                **tables | {"alert_log": [make_alert(1, 1)]} | overrides,
            ),
        )

    return make_inputs


def summarize_outcomes(outcomes) -> list[tuple[str, int]]:
    return [(status, df.count()) for _, status, df in outcomes]


def make_fake_channel(name: str, sent_log=None) -> SimpleNamespace:
    """Build a fake channel that appends each alert's port code to ``sent_log``, or times out if no path is given."""

    def send(outbox_row) -> None:
        if sent_log is None:
            raise TimeoutError("timed out")
        with sent_log.open("a") as file:
            print(outbox_row["port_code"], file=file)

    return SimpleNamespace(name=name, send=send, close=lambda: None)


def test_cycle_sends_and_marks_own_alerts_once_despite_crash_after_logging(
    inputs, warehouse, tmp_path
):
    source = inputs(alert_log=[make_alert(1, 2.3, alert_type="BERTH_FULL")])
    sent_log = tmp_path / "sent"
    channels_with_fallback = [
        make_fake_channel("webhook"),
        make_fake_channel("email", sent_log),
    ]
    run_cycle(
        source,
        warehouse.folder,
        make_timestamp(1),
        threshold=20,
        channels=[make_fake_channel("webhook")],
    )
    assert warehouse.raw_events.read().count() == 1
    run_cycle(
        source,
        warehouse.folder,
        make_timestamp(1),
        threshold=20,
        channels=channels_with_fallback,
    )
    assert not sent_log.exists()

    with pytest.raises(Exception, match="has no attribute"):
        run_cycle(source, warehouse.folder, channels=[SimpleNamespace(name="broken")])
    for _ in range(2):
        run_cycle(source, warehouse.folder, channels=channels_with_fallback)
    assert sent_log.read_text() == "AAA\n"
    assert values(
        warehouse.alert_log.read(), "alert_type", "notified", "notified_at"
    ) == [
        ("BERTH_FULL", False, None),
        ("CONGESTION_CRITICAL", True, make_timestamp(2.3)),
        ("CONGESTION_LOW", False, None),
    ]


def test_successful_cycle_alerts_once_and_next_cycle_is_incremental(inputs, warehouse):
    first_batch = inputs()
    assert summarize_outcomes(run_cycle(first_batch, warehouse.folder)) == [
        ("done", count) for count in (1, 2, 2, 3, 0, 1)
    ]
    assert summarize_outcomes(run_cycle(first_batch, warehouse.folder)) == [
        ("done", count) for count in (0, 2, 2, 3, 0, 0)
    ]

    second_batch = inputs(
        "later", feed=[make_feed_line(1, make_payload(make_departure(3, 2.9)), 4)]
    )
    outcomes = summarize_outcomes(
        run_cycle(second_batch, warehouse.folder, threshold=20)
    )
    assert outcomes == [("done", count) for count in (1, 3, 2, 5, 0, 1)]
    alerts = values(
        warehouse.alert_log.read(),
        "triggered_at",
        "congestion_score",
        "threshold_value",
    )
    assert alerts == [
        (make_timestamp(1), None, None),
        (make_timestamp(2.3), 82.5, 75),
        (make_timestamp(4), 20, 20),
    ]


def test_data_quality_failure_skips_alerts_but_builds_models(
    inputs, warehouse, tmp_path
):
    channels = [make_fake_channel("webhook", tmp_path / "sent")]
    outcomes = summarize_outcomes(
        run_cycle(
            inputs(invalid_events=INVALID_EVENTS), warehouse.folder, channels=channels
        )
    )
    assert not (tmp_path / "sent").exists()
    assert outcomes == [
        ("done", 1),
        ("done", 5),
        ("done", 4),
        ("done", 3),
        ("failed", 3),
        ("skipped", 0),
    ]
    assert warehouse.alert_log.read().count() == 1


def test_quarantine_unblocks_alerts_and_releases_rows_once_port_is_known(
    inputs, warehouse
):
    outcomes = summarize_outcomes(
        run_cycle(
            inputs(invalid_events=INVALID_EVENTS), warehouse.folder, quarantine=True
        )
    )
    assert outcomes[-2:] == [("done", 0), ("done", 1)]
    events = warehouse.quarantined_events.read()
    visits = warehouse.quarantined_visits.read()
    assert values(events, "port_code", "failed_test") == [
        ("NONE", "relationships:port_code")
    ]
    assert values(visits, "imo_number", "failed_test") == [
        ("IMO8", "positive:actual_duration_hrs")
    ]

    run_cycle(
        inputs("later", ports=[port(), port("NONE")]), warehouse.folder, quarantine=True
    )
    assert warehouse.quarantined_events.read().isEmpty()
    assert "NONE" in values(warehouse.visits.read(), "port_code")


@pytest.mark.parametrize("quarantine", [False, True])
def test_recovery_from_crash_at_every_commit_matches_uninterrupted_run(
    spark, inputs, warehouse, tmp_path, quarantine
):
    baseline = Warehouse(spark, tmp_path / "unbroken")
    later_feed = [
        make_feed_line(3, make_payload(make_departure(3, 2.9)), 4),
        make_feed_line(4, make_payload(make_arrival(4, 4.1)), 4.2),
    ]
    for source in (
        inputs(invalid_events=INVALID_EVENTS if quarantine else ()),
        inputs("later", feed=later_feed),
    ):
        run_cycle(source, baseline.folder, quarantine=quarantine)
        assert (
            run_with_injected_crashes(
                lambda: run_cycle(source, warehouse.folder, quarantine=quarantine)
            )
            >= 9
        )
    for name, table in warehouse.tables().items():
        assert_tables_equal(table.read(), baseline.tables()[name].read())


def test_unknown_stage_is_rejected_before_any_stage_runs(inputs, warehouse):
    with pytest.raises(ValueError, match="unknown stage"):
        run_cycle(inputs(), warehouse.folder, stop_after="scoring")
    assert not warehouse.raw_events.version


def test_panels_use_given_snapshot_and_are_replaced_on_refresh(inputs, warehouse):
    source = inputs()
    run_cycle(source, warehouse.folder)
    state = DashboardState.of(warehouse, source.ports)
    run_cycle(
        inputs(
            "later", feed=[make_feed_line(3, make_payload(make_departure(3, 0.9)), 4)]
        ),
        warehouse.folder,
    )
    panels = publish_panels(warehouse, state)
    assert values(panels["current_scores"].read(), "congestion_score", "band") == [
        (82.5, "red")
    ]
    panels = publish_panels(warehouse, DashboardState.of(warehouse, source.ports))
    assert values(panels["current_scores"].read(), "congestion_score", "band") == [
        (20, "green")
    ]
    assert sum(
        "/dashboard/" in folder for folder in warehouse.superseded_folders()
    ) == len(panels)


def test_cli_commands_run_end_to_end(inputs, warehouse, capsys):
    source = inputs(
        port_updates=[port("AAA", 8, update_id=1)],
        alert_deliveries=[make_receipt(1, 1, 1)],
    )
    for command_line in (
        "ports",
        "cycle",
        "test",
        "snapshot",
        "archive",
        "receipts",
        "backfill 2025-03-03 2025-03-03",
    ):
        command, *extra_args = command_line.split()
        assert main([command, source.folder, warehouse.folder, *extra_args]) == 0
    assert main(["compact", warehouse.folder]) == 0
    capsys.readouterr()
    statement = "SELECT concat(congestion_score, score_to_level(congestion_score)) FROM level_history"
    main(["sql", warehouse.folder, statement])
    assert "52.50MODERATE" in capsys.readouterr().out


def test_cycle_command_exits_with_code_1_on_data_quality_failure(inputs, warehouse):
    assert (
        main(["cycle", inputs(invalid_events=INVALID_EVENTS).folder, warehouse.folder])
        == 1
    )


def test_dashboard_command_rejects_missing_warehouse(inputs, warehouse):
    with pytest.raises(SystemExit, match="holds no events"):
        main(["dashboard", inputs().folder, warehouse.folder])


def test_dispatch_command_rejects_unknown_channel(inputs, warehouse, tmp_path):
    (tmp_path / "channels.json").write_text('{"webhok": {}}')
    with pytest.raises(SystemExit, match="webhok"):
        main(
            [
                "dispatch",
                inputs().folder,
                warehouse.folder,
                str(tmp_path / "channels.json"),
            ]
        )


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
