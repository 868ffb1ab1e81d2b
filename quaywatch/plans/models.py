"""Full-refresh queries for staged events, visits, scores and their variants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaywatch.jobs.marts import add_score_metadata, add_visit_metadata
from quaywatch.jobs.staging import write_staging
from quaywatch.operators import scores, visits
from quaywatch.operators.activity import (
    compute_activity_from_pairs,
    summarize_traffic_and_waits,
)
from quaywatch.operators.ports import get_capacity_changes
from quaywatch.plans.common import derive_models, result
from quaywatch.schemas import SCORES, STAGED_EVENTS, VISITS
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse


def stg_vessel_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging table: the latest valid record per event, trimmed and with local time fields."""
    models = derive_models(spark, folder)
    warehouse = Warehouse.scratch(spark)
    write_staging(warehouse, models.events, models.as_of)
    return result(warehouse.staged_events.read(), STAGED_EVENTS)


def vessel_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Build the visit table: each arrival paired with its same-rank departure, with stay duration and delay."""
    models = derive_models(spark, folder)
    table = Warehouse.scratch(spark).visits
    table.replace(add_visit_metadata(models.visits, models.as_of))
    return result(table.read(), VISITS)


def congestion_scores(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the score table: occupancy, traffic, wait times, score and level per port-hour up to `as_of`."""
    models = derive_models(spark, folder, as_of)
    table = Warehouse.scratch(spark).scores
    table.replace(add_score_metadata(models.scores(), models.as_of))
    return result(table.read(), SCORES)


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate arrivals, departures and waits per port-hour with events, including unknown ports and future hours."""
    return result(
        summarize_traffic_and_waits(
            compute_activity_from_pairs(derive_models(spark, folder).pairs)
        )
    )


def pair_visits_next(spark: SparkSession, folder: str) -> DataFrame:
    """Build visits with the more robust next-event pairing, where only the next movement can close an arrival."""
    models = derive_models(spark, folder)
    return result(visits.pair_with_next(models.events, models.like_events))


def open_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return open visits with their running delay and whether the vessel has since been seen at another port."""
    models = derive_models(spark, folder).store_visits("arrival_event_id", "imo_number")
    port_events = models.pairs.selectExpr(
        *visits.VESSEL_PORT_KEY, "greatest(arrived_at, departed_at) AS event_timestamp"
    )
    flagged_visits = visits.with_seen_elsewhere(
        visits.get_open_visits(models.visits, models.as_of), port_events
    )
    visit_columns = [
        "arrival_event_id",
        "imo_number",
        "port_code",
        "arrived_at",
        "expected_duration_hrs",
    ]
    return result(
        flagged_visits,
        [
            *visit_columns,
            "hours_in_port",
            "running_delay_hrs",
            "is_overdue",
            "seen_elsewhere",
        ],
    )


def score_components(spark: SparkSession, folder: str) -> DataFrame:
    """Break each score into its berth utilisation, wait and surge components and identify the largest."""
    return result(scores.explain_scores(derive_models(spark, folder).hours()))


def scores_rolling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Score each hour against its rolling seven-day arrival rate, alongside the standard score."""
    return result(scores.score_with_rolling_rate(derive_models(spark, folder).hours()))


def scores_with_capacity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score each hour using the port's point-in-time berth capacity."""
    models = derive_models(spark, folder)
    changes = get_capacity_changes(models.ports, Inputs(spark, folder).port_updates)
    scored = scores.score(scores.with_capacity_history(models.hours(), changes))
    return result(
        scored.drop(
            "arrivals_count", "departures_count", "avg_wait_hours", "max_wait_hours"
        )
    )
