"""Seeding, update validation and upserts for the port dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.operators import rules
from quaywatch.operators.merge import deduplicate_by_key
from quaywatch.schemas import PORT_MAX_LENGTHS, PORTS_SCHEMA

# `update_id` identifies the update that produced the current row. It is null for seed rows.
PORT_DIMENSION_SCHEMA = {**PORTS_SCHEMA, "origin": "string", "update_id": "bigint"}

UPDATE_RULES = {
    **{
        f"{name}_missing": f"{name} IS NOT NULL"
        for name in ("port_code", "port_name", "is_active", "updated_at")
    },
    "berth_count_not_positive": "berth_count > 0",
    **{
        f"{name}_too_long": f"coalesce(length({name}), 0) <= {limit}"
        for name, limit in PORT_MAX_LENGTHS.items()
    },
}

# Prefer a port's latest version. Break ties by highest `update_id`, with seed rows last.
_PRECEDENCE = "updated_at DESC, update_id DESC NULLS LAST"


def seed_dimension(ports: DataFrame) -> DataFrame:
    """Build the initial port dimension from the seed data."""
    return ports.selectExpr(
        *PORTS_SCHEMA, "'seed' AS origin", "bigint(NULL) AS update_id"
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep the updates that pass all validation rules."""
    return updates.filter(rules.passes_all(UPDATE_RULES))


def refused_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct invalid updates, each with its first violated rule in `failed_rule`."""
    checked_updates = updates.withColumn(
        "failed_rule", rules.first_violation(UPDATE_RULES)
    )
    return checked_updates.filter("failed_rule IS NOT NULL").distinct()


def get_dimension_upserts(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: each port's latest valid update, if the port is new or its stored row is older."""
    stored_versions = dimension.selectExpr(
        "port_code",
        "struct(updated_at, update_id) AS held_version",
        "origin AS held_origin",
    )
    return (
        deduplicate_by_key(filter_valid_updates(updates), ["port_code"], _PRECEDENCE)
        .join(stored_versions, "port_code", "left")
        .filter("held_version IS NULL OR struct(updated_at, update_id) > held_version")
        .withColumn(
            "origin",
            F.expr("if(held_origin IN ('seed', 'updated'), 'updated', 'added')"),
        )
        .selectExpr(*PORT_DIMENSION_SCHEMA)
    )


def get_capacity_changes(ports: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each port's `berth_count` history, with effective times rounded up to an epoch `hour`."""
    versions = ports.unionByName(
        filter_valid_updates(updates), allowMissingColumns=True
    ).withColumn("hour", clock.epoch_hour("updated_at", shift_us=clock.HOUR_US - 1))
    return deduplicate_by_key(versions, ["port_code", "hour"], _PRECEDENCE).selectExpr(
        "port_code", "hour", "berth_count"
    )
