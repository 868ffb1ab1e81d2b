"""Queries that run data quality checks and report failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quaywatch.jobs import marts, staging
from quaywatch.jobs.checks import run_data_tests
from quaywatch.operators import quality
from quaywatch.operators.scores import with_score
from quaywatch.operators.staging import count_missed_by_high_water_mark, get_as_of_time
from quaywatch.operators.visits import (
    find_near_duplicate_events,
    find_sequence_violations,
)
from quaywatch.plans.common import derive_models, result, create_seeded_warehouse
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse

NEAR_DUPLICATE_WINDOW = timedelta(minutes=15)


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every declared data test on the two sources and three stored models and report the failures."""
    inputs = Inputs(spark, folder)
    warehouse = create_seeded_warehouse(inputs)
    as_of = get_as_of_time(inputs.vessel_events)
    staging.refresh_staging(warehouse, as_of)
    marts.refresh_scores(warehouse, inputs.ports, as_of)
    return run_data_tests(warehouse, inputs.ports, include_sources=True).results


def quality_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows quarantined in staging, with failed rules, copy counts and whether the event was recovered."""
    warehouse = Warehouse.scratch(spark)
    staging.quarantine_rejected_reports(warehouse, Inputs(spark, folder).vessel_events)
    columns = [
        "event_id",
        "ingested_at",
        "source",
        "first_failed_rule",
        "failed_rules",
        "copies",
        "recovered",
    ]
    return result(warehouse.rejected_reports.read(), columns)


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate raw event IDs and whether their rows conflict or are identical."""
    return quality.find_duplicate_event_ids(Inputs(spark, folder).vessel_events)


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw event types and cargo types that are not among the accepted values."""
    return quality.count_invalid_values(Inputs(spark, folder).vessel_events)


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Report port codes in raw events, staged events and visits that are missing from the port dimension."""
    models = derive_models(spark, folder)
    # Each staged arrival maps to one visit at the same port, so visits can be counted without pairing.
    model_names_sql = "if(event_type = 'ARRIVAL', array('stg_vessel_events', 'vessel_turnaround'), array('stg_vessel_events'))"
    staged = models.events.selectExpr(
        f"explode({model_names_sql}) AS model", "port_code"
    )
    return quality.count_unknown_ports(
        staged.union(models.raw.selectExpr("'vessel_events'", "port_code")),
        models.ports,
    )


def dq_score_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return port-hours whose score is outside the range 0 to 100 before being clamped at 0."""
    out_of_range = with_score(derive_models(spark, folder).hours()).filter(
        "abs(unclamped_score - 50) > 50"
    )
    columns = [
        "port_code",
        "score_hour",
        "active_vessels",
        "arrivals_count",
        "avg_wait_hours",
        "unclamped_score",
    ]
    return result(out_of_range, columns)


def dq_no_negative_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed visits with a zero or negative duration."""
    invalid_visits = derive_models(spark, folder).visits.filter(
        quality.POSITIVE_STAY.suspect
    )
    visit_columns = ["arrival_event_id", "imo_number", "port_code", "visit_rank"]
    return result(
        invalid_visits,
        [*visit_columns, "arrived_at", "departed_at", "actual_duration_hrs"],
    )


def dq_table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows that violate each NOT NULL, length, CHECK and primary key constraint."""
    return quality.count_constraint_violations(Inputs(spark, folder).vessel_events)


def highwater_missed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid rows that an event-time high-water mark would skip in each 15-minute run."""
    return count_missed_by_high_water_mark(Inputs(spark, folder).vessel_events)


def event_sequence_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return arrivals with a missing departure and departures with a missing arrival."""
    models = derive_models(spark, folder)
    return find_sequence_violations(models.events, models.like_events)


def double_reported_movements(
    spark: SparkSession, folder: str, within: timedelta = NEAR_DUPLICATE_WINDOW
) -> DataFrame:
    """Return events that duplicate a vessel movement under another ID at most `within` later (default: 15 minutes)."""
    models = derive_models(spark, folder)
    return find_near_duplicate_events(models.events, within, models.like_events)


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize re-sent corrections by source type: the columns changed, frequency and lag."""
    return quality.summarize_corrections(Inputs(spark, folder).vessel_events)
