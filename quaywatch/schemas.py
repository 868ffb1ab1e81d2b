"""Table schemas and their value and length constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

EVENT_TYPES = ("ARRIVAL", "DEPARTURE")
CARGO_TYPES = ("CONTAINER", "RORO", "BULK", "TANKER", "PASSENGER", "GENERAL")

# Shared by all vessels that have no assigned IMO number.
PLACEHOLDER_IMO_NUMBER = "IMO0000000"

VESSEL_EVENTS_SCHEMA = {
    "event_id": "string",
    "vessel_name": "string",
    "imo_number": "string",
    "port_code": "string",
    "berth_id": "smallint",
    "event_type": "string",
    "cargo_type": "string",
    "shipping_line": "string",
    "gross_tonnage": "int",
    "draft_meters": "decimal(4,1)",
    "expected_duration_hrs": "decimal(5,1)",
    "event_timestamp": "timestamp",
    "source": "string",
    "ingested_at": "timestamp",
}

# Constraints on raw events: accepted values, strictly positive columns and maximum string lengths.
EVENT_ACCEPTED_VALUES = {"event_type": EVENT_TYPES, "cargo_type": CARGO_TYPES}
EVENT_POSITIVE_COLUMNS = ("gross_tonnage", "draft_meters", "expected_duration_hrs")
EVENT_MAX_LENGTHS = {
    "vessel_name": 120,
    "imo_number": 20,
    "port_code": 5,
    "event_type": 15,
    "cargo_type": 20,
    "shipping_line": 80,
    "source": 20,
}

EVENT_FEED_SCHEMA = {
    "line_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

PORTS_SCHEMA = {
    "port_code": "string",
    "port_name": "string",
    "region": "string",
    "berth_count": "smallint",
    "operator": "string",
    "latitude": "decimal(8,5)",
    "longitude": "decimal(8,5)",
    "is_active": "boolean",
    "updated_at": "timestamp",
}

# Maximum string lengths in the ports table, in characters.
PORT_MAX_LENGTHS = {"port_code": 5, "port_name": 120, "region": 80, "operator": 120}

PORT_UPDATES_SCHEMA = {"update_id": "bigint", **PORTS_SCHEMA}

ALERT_LOG_SCHEMA = {
    "alert_id": "string",
    "port_code": "string",
    "alert_type": "string",
    "congestion_score": "decimal(5,2)",
    "threshold_value": "decimal(5,2)",
    "message": "string",
    "notified": "boolean",
    "notified_at": "timestamp",
    "triggered_at": "timestamp",
}

ALERT_DELIVERIES_SCHEMA = {
    "delivery_id": "bigint",
    "alert_id": "string",
    "channel": "string",
    "attempted_at": "timestamp",
    "delivered": "boolean",
    "detail": "string",
}

ALERT_OUTBOX = {
    "alert_id": "string",
    "port_code": "string",
    "triggered_at": "timestamp",
    "failed_attempts": "bigint",
    "email_subject": "string",
    "email_body": "string",
    "webhook_body": "string",
}

STAGED_EVENTS = {
    "event_id": "string",
    "vessel_name": "string",
    "imo_number": "string",
    "port_code": "string",
    "berth_id": "smallint",
    "event_type": "string",
    "cargo_type": "string",
    "shipping_line": "string",
    "gross_tonnage": "int",
    "draft_meters": "decimal(4,1)",
    "expected_duration_hrs": "decimal(5,1)",
    "event_date": "date",
    "event_hour": "int",
    "is_peak_hour": "boolean",
    "event_timestamp": "timestamp",
    "ingested_at": "timestamp",
}

VISITS = {
    "arrival_event_id": "string",
    "imo_number": "string",
    "port_code": "string",
    "visit_rank": "bigint",
    "vessel_name": "string",
    "berth_id": "smallint",
    "cargo_type": "string",
    "shipping_line": "string",
    "arrived_at": "timestamp",
    "departed_at": "timestamp",
    "expected_duration_hrs": "decimal(5,1)",
    "actual_duration_hrs": "decimal(18,2)",
    "delay_hrs": "decimal(18,2)",
    "is_delayed": "boolean",
}

SCORES = {
    "port_code": "string",
    "score_hour": "timestamp",
    "berth_capacity": "int",
    "active_vessels": "bigint",
    "arrivals_count": "bigint",
    "departures_count": "bigint",
    "avg_wait_hours": "decimal(18,2)",
    "max_wait_hours": "decimal(18,2)",
    "berth_utilisation_pct": "decimal(18,2)",
    "congestion_score": "decimal(5,2)",
    "congestion_level": "string",
}

LEVEL_HISTORY = {
    "port_code": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "is_current": "boolean",
    "congestion_score": "decimal(5,2)",
    "congestion_level": "string",
    "berth_utilisation_pct": "decimal(18,2)",
    "active_vessels": "bigint",
}

# Deduplication key: events that match on these columns represent the same movement.
MOVEMENT_EVENTS = {
    name: VESSEL_EVENTS_SCHEMA[name]
    for name in ("event_id", "port_code", "event_type", "event_timestamp")
}

HOURLY_COUNTS = {
    "port_code": "string",
    "event_hour_start": "timestamp",
    "arrivals": "bigint",
    "departures": "bigint",
}

VESSEL_STATUS = {
    "imo_number": "string",
    "vessel_name": "string",
    "port_code": "string",
    "berth_id": "smallint",
    "last_event_at": "timestamp",
    "in_port": "boolean",
    "due_at": "timestamp",
}

CONFIRMED_DELIVERIES = {
    "delivery_id": "bigint",
    "alert_id": "string",
    "port_code": "string",
    "channel": "string",
    "triggered_at": "timestamp",
    "attempted_at": "timestamp",
    "latency_s": "double",
}


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer prunes joins and unions involving it."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def build_in_predicate(column: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate that checks a column against one of the accepted-value lists."""
    return f"{column} IN ({', '.join(map(repr, values))})"
