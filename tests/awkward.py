"""A small synthetic dataset with many edge cases that are rare in real data.

Timestamps use coarse intervals, so ties, exact hours and exact halves are common. A third of the events
come from one vessel at one berth. The data includes duplicates, corrections, late and future-dated events,
invalid rows, unknown ports, and ports with no berths.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from quaywatch.schemas import CARGO_TYPES, EVENT_TYPES, PLACEHOLDER_IMO_NUMBER
from tests.rows import (
    make_alert,
    make_arrival,
    make_timestamp,
    make_feed_line,
    make_payload,
    port,
    make_receipt,
    write_inputs,
)

TIME_SPAN_HOURS = 216
BERTH_CAPACITY_BY_PORT = {
    "VRAX": 7,
    "AAA": 2,
    "aaa": 3,
    "ÄÖ'%": 1,
    "ZERO": 0,
    "LESS": -4,
    "BIG": 32767,
    "": 6,
}
PORT_CODES = [*BERTH_CAPACITY_BY_PORT, "NONE", "AAA "]
IMO_NUMBERS = [
    *(f"IMO100000{index}" for index in range(9)),
    " IMO1000001 ",
    "\tIMO1000001",
    "",
    PLACEHOLDER_IMO_NUMBER,
]
INVALID_FIELD_OVERRIDES = [
    {"vessel_name": None},
    {"imo_number": None, "berth_id": None},
    {"port_code": None},
    {"event_type": "arrival"},
    {"event_type": None, "cargo_type": ""},
    {"gross_tonnage": 0},
    {"draft_meters": -1.0},
    {"expected_duration_hrs": None},
    {"event_timestamp": None},
    {"vessel_name": "🚢" * 121},
    {"gross_tonnage": 2**31 - 1, "expected_duration_hrs": 9999.9, "berth_id": -32768},
]


def _generate_random_event(rng: random.Random, index: int, hours: float) -> dict:
    vessel_location = {
        "imo_number": rng.choice(IMO_NUMBERS),
        "port_code": rng.choice(PORT_CODES),
        "berth_id": rng.randint(1, 2),
    }
    if rng.random() < 1 / 3:
        vessel_location = {
            "imo_number": "IMO7777777",
            "port_code": "VRAX",
            "berth_id": 1,
        }
    return make_arrival(
        index,
        event_timestamp=make_timestamp(
            hours, microseconds=rng.choice([0, 0, 0, 1, -1, 18_000_000, 180_000_000])
        ),
        ingested_at=make_timestamp(
            min(
                TIME_SPAN_HOURS,
                hours + rng.choice([0, 0, 0.25, 0.3, 2, 7, 30, 100, -5]),
            )
        ),
        event_type=rng.choice(EVENT_TYPES),
        cargo_type=rng.choice(CARGO_TYPES),
        vessel_name=rng.choice(["MV Example", "  MV Padded ", " Écume", ""]),
        shipping_line=rng.choice(["Example Line", "example line", "", None]),
        expected_duration_hrs=rng.choice([0.1, 0.5, 6, 12.6, 24, 30]),
        **vessel_location,
    ) | (rng.choice(INVALID_FIELD_OVERRIDES) if rng.random() < 0.1 else {})


def generate_edge_case_events(rng: random.Random, count: int = 500) -> list[dict]:
    """Generate raw events in random order. Rows with the same event ID and ingestion time are exact duplicates."""
    events_by_key = {}
    for index in range(count):
        original = _generate_random_event(
            rng, index, rng.randrange(2 * TIME_SPAN_HOURS + 6) / 2
        )
        reingested_at = min(
            make_timestamp(TIME_SPAN_HOURS),
            original["ingested_at"] + timedelta(hours=rng.choice([1, 30, 200])),
        )
        resent = original | {"ingested_at": reingested_at}
        corrected = _generate_random_event(
            rng, index, rng.randrange(2 * TIME_SPAN_HOURS) / 2
        ) | {"ingested_at": reingested_at}
        for row in [original, *rng.choice([[], [], [], [resent], [corrected]])]:
            events_by_key[row["event_id"], row["ingested_at"]] = row
    rows = list(events_by_key.values())
    rows += rng.choices(rows, k=count // 10) + [rng.choice(rows)] * (count // 5)
    rng.shuffle(rows)
    return rows


def write_edge_case_inputs(folder: Path, seed: int = 1) -> str:
    """Write all six input tables to a folder."""
    rng = random.Random(seed)
    ports = [
        port(code, berths, region=rng.choice(["North", "UNKNOWN", None]))
        for code, berths in BERTH_CAPACITY_BY_PORT.items()
    ]
    ports.append(
        port(
            "IDLE",
            port_name="Port AAA",
            is_active=False,
            updated_at=make_timestamp(100),
        )
    )
    updates = [
        port(
            rng.choice([*PORT_CODES, "IDLE", "TOOLONG", None]),
            rng.choice([1, 5, 9, 0, None]),
            update_id=index,
            updated_at=rng.choice(
                [
                    make_timestamp(-2000),
                    make_timestamp(-1000),
                    make_timestamp(24),
                    make_timestamp(24.25),
                    make_timestamp(24.5),
                    make_timestamp(100),
                    None,
                ]
            ),
        )
        for index in range(-20, 40)
    ]
    feed_events = (
        _generate_random_event(
            rng, rng.randrange(480, 560), TIME_SPAN_HOURS + rng.randrange(-40, 9)
        )
        for _ in range(90)
    )
    payloads = [make_payload(event) for event in feed_events]
    payloads += [None, "", "null", "[]", "{}", payloads[0][:-1], payloads[1] + "}"]
    alerts = [
        make_alert(
            index,
            rng.choice([TIME_SPAN_HOURS, 5, rng.randrange(2 * TIME_SPAN_HOURS) / 2]),
            port_code=rng.choice(PORT_CODES),
            alert_type=rng.choice(
                ["CONGESTION_HIGH"] * 3 + ["CONGESTION_CRITICAL", "BERTH_FULL"]
            ),
            message='a "quoted"\\ line\nand 🔴 another',
            notified=rng.random() < 0.4,
        )
        for index in range(80)
    ]
    receipts = []
    for index in range(200):
        alert_index = rng.choice([0, rng.randrange(82), rng.randrange(82)])
        delay = timedelta(
            minutes=rng.choice([-1, 0, 3, 15, 40]), microseconds=rng.choice([0, 0, 1])
        )
        row = make_receipt(
            index,
            alert_index,
            attempted_at=alerts[min(alert_index, 79)]["triggered_at"] + delay,
        )
        receipts.append(
            row
            | rng.choice(
                [{}, {}, {"delivered": False}, {rng.choice(list(row)[1:]): None}]
            )
        )
    return write_inputs(
        folder,
        vessel_events=generate_edge_case_events(rng),
        event_feed=[
            make_feed_line(index, payload, TIME_SPAN_HOURS + rng.randrange(-2, 6))
            for index, payload in enumerate(payloads)
        ],
        ports=ports,
        port_updates=updates + updates[:9],
        alert_log=alerts,
        alert_deliveries=receipts + receipts[:30],
    )
