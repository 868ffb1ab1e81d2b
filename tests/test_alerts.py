"""Tests for alert creation, dispatch and delivery tracking. Addresses and credentials are fake; nothing is really sent."""

from __future__ import annotations

import json
from email.headerregistry import AddressHeader
from email.message import EmailMessage
from http.client import HTTPConnection
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, patch

import pytest

from quaywatch.jobs import alerting
from quaywatch.schemas import (
    ALERT_DELIVERIES_SCHEMA,
    ALERT_LOG_SCHEMA,
    ALERT_OUTBOX,
    SCORES,
)
from quaywatch.sources.channels import Email, Webhook, send_alerts
from tests.rows import (
    make_alert,
    make_timestamp,
    event_id,
    make_df,
    port,
    make_ports_df,
    make_receipt,
    values,
)

OUTBOX_ROW = {
    "alert_id": "1",
    "email_subject": "Port\r\nBcc: x",
    "email_body": "🔴 full",
    "webhook_body": '{"text":"🔴"}',
}


@pytest.fixture
def ports(spark):
    return make_ports_df(spark, port(port_name="Écume 100%"))


def make_score_row(hour: int, score: float, level: str, **extra_fields) -> dict:
    return {
        "port_code": "AAA",
        "score_hour": make_timestamp(hour),
        "congestion_score": score,
        "congestion_level": level,
        **extra_fields,
    }


def test_message_rounds_half_to_even_and_formats_nulls(spark, warehouse, ports):
    critical_score = make_score_row(
        0,
        82.25,
        "CRITICAL",
        active_vessels=1200,
        berth_capacity=0,
        avg_wait_hours=1000.35,
    )
    scores = make_df(spark, SCORES, critical_score)
    assert values(
        alerting.raise_alerts(warehouse, scores, ports, make_timestamp(0.5)), "message"
    ) == [
        "🔴 PORT CONGESTION ALERT — Écume 100% (AAA)\n"
        "Level: CRITICAL | Score: 82.2/100\n"
        "Berth utilisation: n/a% (1200/0 berths)\n"
        "Avg wait time: 1000.4 hrs\n"
        "Threshold: 75.0"
    ]


def test_alerts_once_per_port_hour_and_level_at_or_above_threshold(
    spark, warehouse, ports
):
    checks = [
        (0.1, 74.99, "HIGH"),
        (0.2, 75, "HIGH"),
        (0.3, 79, "HIGH"),
        (0.4, 80, "CRITICAL"),
        (1, 80, "CRITICAL"),
    ]
    for hours, score, level in checks:
        alerting.raise_alerts(
            warehouse,
            make_df(spark, SCORES, make_score_row(int(hours), score, level)),
            ports,
            make_timestamp(hours),
        )
    assert values(warehouse.alert_log.read(), "triggered_at") == [
        make_timestamp(0.2),
        make_timestamp(0.4),
        make_timestamp(1),
    ]
    assert len(set(values(warehouse.alert_log.read(), "alert_id"))) == 3


def test_backfill_adds_only_missing_alerts_and_is_idempotent(spark, warehouse, ports):
    alerting.import_alert_log(
        warehouse,
        make_df(
            spark,
            ALERT_LOG_SCHEMA,
            make_alert(1, 1),
            make_alert(2, 2.5, alert_type="BERTH_FULL"),
        ),
    )
    scores = make_df(
        spark, SCORES, *(make_score_row(hour, 90, "CRITICAL") for hour in range(3))
    )
    assert values(
        alerting.backfill_alerts(warehouse, scores, ports), "triggered_at"
    ) == [make_timestamp(0), make_timestamp(2)]
    assert alerting.backfill_alerts(warehouse, scores, ports).isEmpty()


def test_pending_alerts_are_marked_notified_at_first_successful_delivery(
    spark, warehouse
):
    alerting.import_alert_log(
        warehouse,
        make_df(
            spark,
            ALERT_LOG_SCHEMA,
            make_alert(1),
            make_alert(2),
            make_alert(3, notified=True),
        ),
    )
    attempts = (
        make_receipt(1, 1, 2),
        make_receipt(2, 1, 1),
        make_receipt(3, 2, delivered=False),
        make_receipt(4, 3),
        make_receipt(5, 9),
    )
    receipts = make_df(spark, ALERT_DELIVERIES_SCHEMA, *attempts)
    assert values(alerting.mark_delivered(warehouse, receipts), "alert_id") == [
        event_id(1)
    ]
    assert alerting.mark_delivered(warehouse, receipts).isEmpty()
    log_rows = values(warehouse.alert_log.read(), "message", "notified", "notified_at")
    assert log_rows == [
        ("alert 1", True, make_timestamp(1)),
        ("alert 2", False, None),
        ("alert 3", True, None),
    ]


def test_outbox_is_json_lines_and_webhook_body_round_trips(spark, warehouse, ports):
    def read_outbox_lines() -> list[bytes]:
        files = Path(warehouse.folder, "outbox").rglob("*.json")
        return [line for file in files for line in file.read_bytes().splitlines()]

    message = 'two "lines"\n\\ 🔴 \x01'
    empty_receipts = make_df(spark, ALERT_DELIVERIES_SCHEMA)
    alerting.write_outbox(
        warehouse,
        make_df(spark, ALERT_LOG_SCHEMA, make_alert(1)),
        empty_receipts,
        ports,
    )
    alerting.write_outbox(
        warehouse,
        make_df(spark, ALERT_LOG_SCHEMA, make_alert(2, message=message)),
        empty_receipts,
        ports,
    )
    (line,) = read_outbox_lines()
    assert json.loads(json.loads(line)["webhook_body"]) == {"text": message}
    assert alerting.write_outbox(
        warehouse, make_df(spark, ALERT_LOG_SCHEMA), empty_receipts, ports
    ).isEmpty()
    assert read_outbox_lines() == []


def test_dispatch_falls_back_marks_delivered_and_retries_only_failures(
    spark, warehouse, ports
):
    def make_fake_channel(name: str, *accepted_bodies: str) -> SimpleNamespace:
        def send(outbox_row) -> None:
            if outbox_row["email_body"] not in accepted_bodies:
                raise TimeoutError("timed out")

        return SimpleNamespace(name=name, send=send, close=lambda: None)

    alerting.import_alert_log(
        warehouse,
        make_df(
            spark,
            ALERT_LOG_SCHEMA,
            make_alert(1),
            make_alert(2),
            make_alert(3),
            make_alert(4, notified=True),
        ),
    )
    channels = [
        make_fake_channel("webhook", "alert 1"),
        make_fake_channel("email", "alert 1", "alert 2"),
    ]
    assert values(
        alerting.dispatch_alerts(warehouse, ports, channels, make_timestamp(1)),
        "alert_id",
        "channel",
        "detail",
    ) == [
        (event_id(1), "webhook", None),
        (event_id(2), "email", None),
        (event_id(2), "webhook", "timed out"),
        (event_id(3), "email", "timed out"),
        (event_id(3), "webhook", "timed out"),
    ]
    retry_receipts = alerting.dispatch_alerts(
        warehouse, ports, [make_fake_channel("email", "alert 3")], make_timestamp(2)
    )
    assert values(retry_receipts, "alert_id") == [event_id(3)]
    assert values(warehouse.alert_log.read().filter("notified"), "notified_at") == [
        make_timestamp(1),
        make_timestamp(1),
        make_timestamp(2),
        None,
    ]


def test_webhook_posts_json_with_alert_id_as_idempotency_key():
    open_url = MagicMock()
    Webhook("https://hooks.invalid/a", open_url).send(OUTBOX_ROW)
    (request,) = open_url.call_args.args
    assert (request.get_method(), json.loads(request.data)) == ("POST", {"text": "🔴"})
    assert request.headers == {
        "Content-type": "application/json",
        "Idempotency-key": "1",
    }


def test_email_starts_tls_before_login_and_prevents_header_injection():
    connect = MagicMock()
    channel = Email(
        "mail.invalid",
        "a@ports.invalid",
        "b@ports.invalid",
        login=("user", "made-up"),
        connect=connect,
    )
    channel.send(OUTBOX_ROW)
    smtp = connect.return_value
    assert [call[0] for call in smtp.method_calls] == [
        "starttls",
        "login",
        "send_message",
    ]
    (message,) = smtp.send_message.call_args.args
    assert (message["Subject"], message["Bcc"], message.get_content()) == (
        "Port Bcc: x",
        None,
        "🔴 full\n",
    )


def test_invalid_http_request_is_recorded_as_failed_delivery(spark, warehouse, ports):
    def validate_headers(request, timeout) -> HTTPConnection:
        connection = HTTPConnection(request.host)
        connection.putrequest("POST", "/")
        for name, value in request.header_items():
            connection.putheader(name, value)
        return connection

    alerting.import_alert_log(
        warehouse,
        make_df(
            spark, ALERT_LOG_SCHEMA, make_alert(1), make_alert(2, alert_id="two\nlines")
        ),
    )
    receipts = alerting.dispatch_alerts(
        warehouse,
        ports,
        [Webhook("https://hooks.invalid/a", validate_headers)],
        make_timestamp(1),
    )
    assert values(receipts, "alert_id", "delivered") == [
        (event_id(1), True),
        ("two\nlines", False),
    ]


def test_task_reuses_one_smtp_connection_and_closes_it(spark, tmp_path):
    def connect(host, port, timeout) -> SimpleNamespace:
        messages = []
        return SimpleNamespace(
            send_message=messages.append,
            quit=lambda: (tmp_path / f"{len(messages)} mails").touch(),
            close=lambda: None,
        )

    channel = Email(
        "mail.invalid", "a@ports.invalid", "b@ports.invalid", connect=connect
    )
    assert (
        values(
            send_alerts(
                make_df(spark, ALERT_OUTBOX, *[OUTBOX_ROW] * 3), [channel], senders=1
            ),
            "delivered",
        )
        == [True] * 3
    )
    assert [path.name for path in tmp_path.iterdir()] == ["3 mails"]


def test_email_reconnects_after_failure():
    connect = MagicMock()
    connect.return_value.send_message.side_effect = [ConnectionResetError(), None, None]
    channel = Email(
        "mail.invalid", "a@ports.invalid", "b@ports.invalid", connect=connect
    )
    with pytest.raises(OSError):
        channel.send(OUTBOX_ROW)
    channel.send(OUTBOX_ROW)
    channel.send(OUTBOX_ROW)
    assert connect.call_count == 2


def test_email_caches_parsed_addresses_without_changing_messages():
    connect = MagicMock()
    subjects = [f"Écume {number}" for number in range(100)]
    channel = Email(
        "mail.invalid",
        "Quai É <a@ports.invalid>",
        "b@ports.invalid, c@ports.invalid",
        connect=connect,
    )
    with patch.object(
        AddressHeader, "value_parser", wraps=AddressHeader.value_parser
    ) as parser_spy:
        for subject in subjects:
            channel.send({"email_subject": subject, "email_body": f"🔴 {subject}"})
    assert parser_spy.call_count == 2
    for subject, send_call in zip(
        subjects, connect.return_value.send_message.call_args_list, strict=True
    ):
        expected = EmailMessage()
        expected["From"], expected["To"], expected["Subject"] = (
            channel.sender,
            channel.recipient,
            subject,
        )
        expected.set_content(f"🔴 {subject}", cte="quoted-printable")
        assert send_call.args[0].as_bytes() == expected.as_bytes()
