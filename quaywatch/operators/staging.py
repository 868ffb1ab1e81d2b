"""Validate, clean and deduplicate raw reports into one row per event."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.operators import rules
from quaywatch.operators.joins import join_salted
from quaywatch.operators.merge import deduplicate_by_key
from quaywatch.schemas import (
    EVENT_POSITIVE_COLUMNS,
    EVENT_ACCEPTED_VALUES,
    STAGED_EVENTS,
    VESSEL_EVENTS_SCHEMA,
    build_in_predicate,
)
from quaywatch.sources.scratch import materialize

# Rules that a raw row must satisfy to be valid. Each rule is named after its column.
VALIDATION_RULES = {
    **{
        name: f"{name} IS NOT NULL"
        for name in ("vessel_name", "imo_number", "port_code", "berth_id")
    },
    **{
        name: build_in_predicate(name, values)
        for name, values in EVENT_ACCEPTED_VALUES.items()
    },
    **{name: f"{name} > 0" for name in EVENT_POSITIVE_COLUMNS},
    "event_timestamp": "event_timestamp IS NOT NULL",
}

# Columns retained from an event's previous version so that downstream models can retract it.
EVENT_STATE_COLUMNS = (
    "port_code",
    "imo_number",
    "event_type",
    "event_timestamp",
    "ingested_at",
)


def get_max_timestamp(df: DataFrame, timestamp_column: str) -> datetime:
    """Return the maximum value of a timestamp column, or the Unix epoch if there is none."""
    return clock.from_micros(
        df.selectExpr(f"coalesce(unix_micros(max({timestamp_column})), 0)").first()[0]
    )


def get_as_of_time(raw: DataFrame) -> datetime:
    """Return the warehouse's `as_of` time: the latest ingestion timestamp in the raw data."""
    return get_max_timestamp(raw, "ingested_at")


def trim_vessel_fields(raw: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from the vessel name and IMO number."""
    return raw.withColumns(
        {"vessel_name": F.trim("vessel_name"), "imo_number": F.trim("imo_number")}
    )


def filter_valid_events(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass validation, trimmed but not deduplicated. Supports streaming DataFrames."""
    return trim_vessel_fields(raw.filter(rules.passes_all(VALIDATION_RULES)))


def with_local_time(events: DataFrame, time_zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Add each event's local date, local hour and peak-hour flag."""
    hour = clock.local_hour_of_day("event_timestamp", time_zone)
    return events.withColumns(
        {
            "event_date": clock.local_date("event_timestamp", time_zone),
            "event_hour": hour,
            "is_peak_hour": clock.is_peak_hour(hour),
        }
    )


def stage_events(raw: DataFrame, time_zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Return the latest valid version of each event, with local time fields."""
    latest_events = deduplicate_by_key(
        filter_valid_events(raw), ["event_id"], "ingested_at DESC"
    )
    return with_local_time(latest_events, time_zone).selectExpr(*STAGED_EVENTS)


def stage_unique_events(raw: DataFrame, time_zone: str = clock.LOCAL_ZONE) -> DataFrame:
    """Stage events without the deduplication shuffle in `stage_events`. Assumes at most one valid row per event."""
    return with_local_time(filter_valid_events(raw), time_zone).selectExpr(
        *STAGED_EVENTS
    )


def rejected_reports(raw: DataFrame) -> DataFrame:
    """Return distinct invalid rows with their violations, occurrence count and whether a valid version exists."""
    rejected = (
        raw.filter(rules.first_violation(VALIDATION_RULES).isNotNull())
        .groupBy(*VESSEL_EVENTS_SCHEMA)
        .agg(F.expr("count(*) AS copies"))
        .withColumns(
            {
                "first_failed_rule": rules.first_violation(VALIDATION_RULES),
                "failed_rules": rules.count_violations(VALIDATION_RULES),
            }
        )
    )
    valid_ids = (
        filter_valid_events(raw).selectExpr("event_id", "true AS recovered").distinct()
    )
    joined = join_salted(
        rejected, valid_ids, "event_id", spread_by="ingested_at", how="left"
    )
    return joined.fillna({"recovered": False})


def count_missed_by_high_water_mark(raw: DataFrame) -> DataFrame:
    """Count the valid rows in each 15-minute run at or before the event-time high-water mark of earlier runs."""
    event_versions = filter_valid_events(raw).select(
        "event_id",
        "ingested_at",
        "event_timestamp",
        clock.ceil_timestamp("ingested_at", clock.CYCLE_US).alias("run_time"),
    )
    # The unpartitioned window processes one row per run (96 a day) regardless of traffic. Materializing
    # the high-water marks lets Spark see that they are small enough to broadcast.
    high_water_marks = materialize(
        event_versions.groupBy("run_time")
        .agg(F.expr("max(event_timestamp) AS newest"))
        .selectExpr(
            "run_time",
            "max(newest) OVER (ORDER BY run_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_mark",
        )
    )
    return (
        event_versions.distinct()
        .join(high_water_marks, "run_time")
        .groupBy("run_time", "high_water_mark")
        .agg(
            F.expr("count(*) AS passing_rows"),
            F.expr("count_if(event_timestamp <= high_water_mark) AS missed_rows"),
        )
    )
