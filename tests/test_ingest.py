"""Tests for feed ingestion, port updates and archiving. The malformed and invalid messages are synthetic."""

from __future__ import annotations

import pytest

from quaywatch.jobs.ingest import (
    append_raw,
    archive_events,
    ingest_feed,
    load_ports,
    get_latest_ingestion_time,
)
from quaywatch.operators.feed import parse_lines
from quaywatch.plans import loading, streams
from quaywatch.schemas import (
    EVENT_FEED_SCHEMA,
    PORT_UPDATES_SCHEMA,
    VESSEL_EVENTS_SCHEMA,
)
from tests.comparison import assert_tables_equal
from tests.rows import (
    make_arrival,
    make_timestamp,
    event_id,
    make_df,
    make_feed_line,
    make_payload,
    port,
    make_ports_df,
    make_raw_events_df,
    values,
    write_inputs,
)

VALID_PAYLOAD = make_payload(make_arrival(1))

MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "7", '"text"', "[]", "link down"),
    *(
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + ',{"seal":0}]',
    ),
    *(
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("5.5", "NaN"),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD.replace("MV ", "MV\n"),
    ),
    *(
        f'{VALID_PAYLOAD[:-1]},"source":{value}}}'
        for value in ("[NaN]", "[1}", "[[1]", '{"a"}', "[01]", "[" * 2000)
    ),
]

INVALID_FIELD_VALUES = {
    "event_id": [None, "pending", event_id(1).replace("-", ""), event_id(1) + "\n", 7],
    "vessel_name": [None, "🚢" * 121, 7, {"name": "MV"}],
    "imo_number": ["1" * 21],
    "port_code": ["ABCDEF", ["A"]],
    "berth_id": [32768, 1.5, "1", True],
    "event_type": ["arrival", "ARRIVAL "],
    "cargo_type": [""],
    "shipping_line": ["x" * 81, 7],
    "gross_tonnage": [0, 2**31, "n/a", 1e300],
    "draft_meters": [0, 1000, 0.04, 999.95, "5.5"],
    "expected_duration_hrs": [-1, 10000, []],
    "event_timestamp": [
        *("2025-03-03T00:00:00", "2025-03-03", 1741000000),
        *("2025-02-30T00:00:00Z", "2025-03-03T25:00:00Z"),
    ],
    "source": ["x" * 21],
}

VALID_FIELD_VALUES = {
    "vessel_name": ["", "🚢" * 120],
    "berth_id": [-32768, 0, 3.0],
    "shipping_line": [None],
    "draft_meters": [999.9, 7],
    "event_timestamp": [
        "2025-03-03T08:00+08:00",
        "2025-03-02T18:30:00.000-0530",
        "20250303T010000,0+01",
    ],
    "source": [None],
    "seal": ["of the harbour master"],
    "pilotage": [{"berth_id": "none", "crew": [1, 2]}],
}


def parse_payloads(spark, payloads):
    return parse_lines(
        make_df(
            spark,
            EVENT_FEED_SCHEMA,
            *(
                make_feed_line(line_id, payload)
                for line_id, payload in enumerate(payloads)
            ),
        )
    )


def test_payload_is_malformed_unless_single_complete_json_object(spark):
    actual = values(
        parse_payloads(spark, MALFORMED_PAYLOADS), "line_id", "reason", "field"
    )
    assert actual == [
        (line_id, "malformed", None) for line_id in range(len(MALFORMED_PAYLOADS))
    ]


def test_validation_reports_first_invalid_field(spark):
    cases = [
        (make_payload(make_arrival(1), **{field: value}), field)
        for field, invalid_values in INVALID_FIELD_VALUES.items()
        for value in invalid_values
    ]
    cases += [
        ("{}", "event_id"),
        (make_payload(make_arrival(1), source=7, port_code=None), "port_code"),
    ]
    assert values(
        parse_payloads(spark, dict(cases)).filter("reason = 'invalid'"),
        "payload",
        "field",
    ) == sorted(cases)


def test_accepts_valid_edge_case_messages(strict_spark):
    payloads = [
        make_payload(make_arrival(1), **{field: value})
        for field, valid_values in VALID_FIELD_VALUES.items()
        for value in valid_values
    ]
    payloads += [f" {VALID_PAYLOAD}\r\n", VALID_PAYLOAD.replace("900", "9e2")]
    assert values(
        parse_payloads(strict_spark, payloads), "reason", "event_timestamp"
    ) == [(None, make_timestamp(0))] * len(payloads)


def test_draft_and_expected_duration_round_half_away_from_zero(spark):
    expected_by_literal = {
        "0.05": 0.1,
        "6.45": 6.5,
        "645e-2": 6.5,
        "6.44" + "9" * 40: 6.4,
        "999.94": 999.9,
    }
    payloads = [
        VALID_PAYLOAD.replace(": 5.5", f": {literal}").replace(": 12", f": {literal}")
        for literal in expected_by_literal
    ]
    actual = values(
        parse_payloads(spark, payloads),
        "line_id",
        "reason",
        "draft_meters",
        "expected_duration_hrs",
    )
    assert actual == [
        (line_id, None, rounded, rounded)
        for line_id, rounded in enumerate(expected_by_literal.values())
    ]


def test_json_parser_limits_do_not_affect_validation(spark, tmp_path):
    invalid_field_by_fragment = {
        '"shipping_line": {"a":1,"a":2}': "shipping_line",
        '"\\u0073ource": {"a":1,"a":2}': "source",
        '"vessel_name": {"x":{"a":1,"a":2},"y":1}': "vessel_name",
        '"berth_id": 1.00000000000000000001': "berth_id",
        '"berth_id": 1.000000000000000001': "berth_id",
        '"berth_id": 1e-400': "berth_id",
        f'"gross_tonnage": 1e{"9" * 30}': "gross_tonnage",
        f'"extra": {"9" * 5000}': None,
        f'"extra": {"[" * 50_000}{"]" * 50_000}': None,
        f'"{"x" * 60_000}": "]}}"': None,
        '"extra": {"a":1,"a":2}': None,
        '"seal": {"a":1,"a":2}': None,
        f'"berth_id": 1.{"0" * 50}': None,
    }
    lines = [
        make_feed_line(
            line_id, f"{make_payload(make_arrival(line_id))[:-1]}, {fragment}}}"
        )
        for line_id, fragment in enumerate(invalid_field_by_fragment)
    ]
    data_dir = write_inputs(tmp_path, event_feed=lines)
    expected_fields = list(enumerate(invalid_field_by_fragment.values()))
    rejected = values(
        loading.feed_rejects(spark, data_dir), "line_id", "reason", "field"
    )
    assert rejected == [
        (line_id, "invalid", field) for line_id, field in expected_fields if field
    ]
    for query in (loading.ingest_event_feed, streams.stream_ingest_feed):
        assert values(query(spark, data_dir), "event_id") == [
            event_id(line_id) for line_id, field in expected_fields if not field
        ]


def test_each_line_is_appended_or_quarantined_once(spark, warehouse):
    warehouse.raw_events.append(make_raw_events_df(spark, make_arrival(10)))
    lines = make_df(
        spark,
        EVENT_FEED_SCHEMA,
        make_feed_line(1, make_payload(make_arrival(11), berth_id=None), hours=1),
        make_feed_line(
            2, make_payload(make_arrival(11), vessel_name="received later"), hours=3
        ),
        make_feed_line(
            3,
            make_payload(
                make_arrival(11),
                vessel_name=" first ",
                event_id=event_id(11).upper(),
                source=None,
            ),
            hours=2,
        ),
        make_feed_line(4, make_payload(make_arrival(11), vessel_name="tied"), hours=2),
        make_feed_line(
            5, make_payload(make_arrival(10), event_id=event_id(10).upper())
        ),
    )
    appended = values(
        ingest_feed(warehouse, lines),
        "event_id",
        "vessel_name",
        "source",
        "ingested_at",
    )
    assert appended == [(event_id(11), " first ", "synthetic", make_timestamp(2))]

    assert ingest_feed(warehouse, lines).isEmpty()
    assert warehouse.raw_events.read().count() == 2
    rejected_df = warehouse.refused_lines.read()
    reasons = dict(values(rejected_df, "line_id", "reason"))
    assert (rejected_df.count(), reasons) == (
        4,
        {1: "invalid", 2: "repeated", 4: "repeated", 5: "already_stored"},
    )
    assert rejected_df.select(*EVENT_FEED_SCHEMA).exceptAll(lines).isEmpty()


def test_latest_ingestion_time_does_not_need_files_superseded_by_compaction(
    spark, warehouse
):
    raw_table = warehouse.raw_events
    for hours in (5, 3):
        append_raw(raw_table, make_raw_events_df(spark, make_arrival(hours, hours)))
    raw_table.compact()
    assert (
        raw_table.appended_since(raw_table.progress["newest_version"]).inputFiles()
        == []
    )
    assert get_latest_ingestion_time(raw_table) == make_timestamp(5)
    raw_table.append(make_raw_events_df(spark, make_arrival(7, 7)))
    assert get_latest_ingestion_time(raw_table) == make_timestamp(7)


@pytest.mark.parametrize("order", [1, -1])
def test_port_upserts_are_order_independent_and_idempotent(spark, warehouse, order):
    seed_ports = make_ports_df(spark, port("AAA", 1), port("BBB", 1))
    batches = [
        [
            port("AAA", 2, update_id=1),
            port("BBB", 2, update_id=2, updated_at=make_timestamp(-2000)),
            port("NEW", 2, update_id=3),
        ],
        [
            port("AAA", 3, update_id=4),
            port("BBB", 0, update_id=5),
            port("NEW", 3, update_id=6),
        ],
    ]
    for updates in batches[::order] * 2:
        load_ports(warehouse, seed_ports, make_df(spark, PORT_UPDATES_SCHEMA, *updates))
    actual = values(warehouse.ports.read(), "port_code", "berth_count", "origin")
    assert actual == [("AAA", 3, "updated"), ("BBB", 1, "seed"), ("NEW", 3, "added")]
    assert values(warehouse.refused_updates.read(), "update_id", "failed_rule") == [
        (5, "berth_count_not_positive")
    ]


def test_archive_rewrites_only_partitions_with_new_rows(spark, warehouse):
    def list_partition_files(day: str) -> list[str]:
        return [
            path
            for path in warehouse.archive.read().inputFiles()
            if f"event_day={day}" in path
        ]

    late_event = make_arrival(3, 2, ingested_at=make_timestamp(60))
    warehouse.raw_events.append(
        make_raw_events_df(
            spark,
            make_arrival(1, 1),
            make_arrival(1, 1),
            make_arrival(2, 25),
            late_event,
        )
    )
    archive_events(warehouse, make_timestamp(30))
    original_files = list_partition_files("2025-03-04")

    warehouse.raw_events.append(
        make_raw_events_df(spark, make_arrival(4, 5, event_timestamp=None))
    )
    for as_of in (make_timestamp(60), make_timestamp(60), make_timestamp(30)):
        archive_events(warehouse, as_of)
    assert_tables_equal(
        spark.read.parquet(warehouse.archive.path).select(*VESSEL_EVENTS_SCHEMA),
        warehouse.raw_events.read(),
    )
    assert list_partition_files("2025-03-04") == original_files
    assert (
        len(list_partition_files("2025-03-03"))
        == len(list_partition_files("undated"))
        == 1
    )
