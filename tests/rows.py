"""Builders for small test tables. All vessels, ports and messages are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quaywatch import schemas

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

INPUT_SCHEMAS = {
    "vessel_events": schemas.VESSEL_EVENTS_SCHEMA,
    "event_feed": schemas.EVENT_FEED_SCHEMA,
    "ports": schemas.PORTS_SCHEMA,
    "port_updates": schemas.PORT_UPDATES_SCHEMA,
    "alert_log": schemas.ALERT_LOG_SCHEMA,
    "alert_deliveries": schemas.ALERT_DELIVERIES_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` (the Monday midnight at which all test data starts) plus the given offset."""
    return BASE_TIMESTAMP + timedelta(hours=hours, **timedelta_kwargs)


def event_id(number: int) -> str:
    return str(uuid.UUID(int=number))


def make_arrival(number: int, hours: float = 0, **changes) -> dict:
    """Build a valid raw arrival event whose ingestion time defaults to its event time."""
    return {
        "event_id": event_id(number),
        "vessel_name": "MV Example",
        "imo_number": "IMO1000001",
        "port_code": "AAA",
        "berth_id": 1,
        "event_type": "ARRIVAL",
        "cargo_type": "BULK",
        "shipping_line": "Example Line",
        "gross_tonnage": 900,
        "draft_meters": 5.5,
        "expected_duration_hrs": 12,
        "event_timestamp": make_timestamp(hours),
        "source": "agent",
        "ingested_at": make_timestamp(hours),
        **changes,
    }


def make_departure(number: int, hours: float = 0, **changes) -> dict:
    return make_arrival(number, hours, event_type="DEPARTURE", **changes)


def make_payload(event: Mapping, **changes) -> str:
    """Serialize a raw event as a JSON feed payload, omitting ``ingested_at``."""
    fields = {
        name: value
        for name, value in {**event, **changes}.items()
        if name != "ingested_at"
    }
    return json.dumps(fields, default=datetime.isoformat)


def make_feed_line(number: int, payload: str | None, hours: float = 0) -> dict:
    return {"line_id": number, "received_at": make_timestamp(hours), "payload": payload}


def port(code: str | None = "AAA", berths: int | None = 2, **changes) -> dict:
    return {
        "port_code": code,
        "port_name": f"Port {code}",
        "berth_count": berths,
        "is_active": True,
        "updated_at": make_timestamp(-1000),
        **changes,
    }


def make_alert(number: int, hours: float = 0, **changes) -> dict:
    return {
        "alert_id": event_id(number),
        "port_code": "AAA",
        "alert_type": "CONGESTION_CRITICAL",
        "message": f"alert {number}",
        "notified": False,
        "triggered_at": make_timestamp(hours),
        **changes,
    }


def make_receipt(number: int, alert_number: int, hours: float = 0, **changes) -> dict:
    return {
        "delivery_id": number,
        "alert_id": event_id(alert_number),
        "channel": "webhook",
        "attempted_at": make_timestamp(hours),
        "delivered": True,
        **changes,
    }


def make_arrow_table(schema: schemas.Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing values with null."""
    rows, arrays = list(rows), {}
    for name, data_type in schema.items():
        column_values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            precision, scale = map(int, data_type.strip("decimal()").split(","))
            decimals = [
                None if value is None else Decimal(str(value))
                for value in column_values
            ]
            arrays[name] = pa.array(decimals, pa.decimal128(precision, scale))
        else:
            arrays[name] = pa.array(column_values, _ARROW_TYPES[data_type])
    return pa.table(arrays)


def make_df(spark: SparkSession, schema: schemas.Columns, *rows: Mapping) -> DataFrame:
    return (
        spark.createDataFrame(make_arrow_table(schema, rows))
        if rows
        else schemas.create_empty_df(spark, schema)
    )


def make_raw_events_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.VESSEL_EVENTS_SCHEMA, *rows)


def make_ports_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.PORTS_SCHEMA, *rows)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all six input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples (scalars for a single column), converting decimals to floats."""
    table = (
        df.select(*columns).toArrow().sort_by([(name, "ascending") for name in columns])
    )
    rows = [
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return rows if len(columns) > 1 else [row[0] for row in rows]
