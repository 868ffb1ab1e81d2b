"""Queries that update a table incrementally over three daily runs, each reading the data ingested by its run time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions import clock
from quaywatch.jobs import marts, staging
from quaywatch.operators.merge import REPLACED
from quaywatch.operators.staging import get_as_of_time
from quaywatch.plans.common import derive_models, result, create_seeded_warehouse
from quaywatch.schemas import SCORES, STAGED_EVENTS, VISITS
from quaywatch.sources.inputs import Inputs
from quaywatch.sources.scratch import materialize
from quaywatch.warehouse import Warehouse

DAILY_RUNS = 3
SNAPSHOTS = 6
BACKFILL_DAYS = 7


def _get_run_times(inputs: Inputs) -> list[datetime]:
    as_of = get_as_of_time(inputs.vessel_events)
    return [as_of - days_ago * clock.DAY for days_ago in reversed(range(DAILY_RUNS))]


def _stage_by_high_water_mark(inputs: Inputs, run_times: list[datetime]) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)
    for run_time in run_times:
        staging.load_above_high_water_mark(warehouse, inputs.vessel_events, run_time)
    return warehouse


def _score_append_only(inputs: Inputs, run_times: list[datetime]) -> Warehouse:
    warehouse = create_seeded_warehouse(inputs)
    for run_time in run_times:
        staging.refresh_staging(warehouse, run_time)
        marts.extend_scores(warehouse, inputs.ports, run_time)
    return warehouse


def staging_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staging table by event-time high-water mark and return it with each row's load time."""
    inputs = Inputs(spark, folder)
    return result(
        _stage_by_high_water_mark(inputs, _get_run_times(inputs)).staged_events.read(),
        [*STAGED_EVENTS, "updated_at"],
    )


def staging_late_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and return the late-arriving events and corrections that high-water mark loads missed."""
    inputs = Inputs(spark, folder)
    run_times = _get_run_times(inputs)
    warehouse = _stage_by_high_water_mark(inputs, run_times)
    version = warehouse.staged_events.version
    staging.merge_into_staging(warehouse, inputs.vessel_events, run_times[-1])
    upserted = warehouse.staged_events.upserted_since(version).selectExpr(
        "*",
        f"if({REPLACED}.ingested_at IS NULL, 'insert', 'replace') AS action",
        f"{REPLACED}.ingested_at AS replaced_ingested_at",
    )
    return result(upserted, [*STAGED_EVENTS, "action", "replaced_ingested_at"])


def turnaround_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the visit table incrementally and return it with the run time of each visit's last change."""
    inputs = Inputs(spark, folder)
    warehouse = create_seeded_warehouse(inputs)
    for run_time in _get_run_times(inputs):
        staging.refresh_staging(warehouse, run_time)
        marts.refresh_visits(warehouse, run_time)
    return result(
        warehouse.visits.read().withColumnRenamed("computed_at", "changed_at"),
        [*VISITS, "changed_at"],
    )


def scores_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Append only new hours to the score table on each run and return it with each row's run time."""
    inputs = Inputs(spark, folder)
    return result(
        _score_append_only(inputs, _get_run_times(inputs)).scores.read(),
        [*SCORES, "computed_at"],
    )


def score_backfill(
    spark: SparkSession, folder: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Backfill the append-only scores for a UTC date range (default: last seven days) and return changed hours."""
    inputs = Inputs(spark, folder)
    run_times = _get_run_times(inputs)
    as_of = run_times[-1]
    start_date, end_date = days or (
        as_of.date() - (BACKFILL_DAYS - 1) * clock.DAY,
        as_of.date(),
    )
    return result(
        marts.rebuild_days(
            _score_append_only(inputs, run_times),
            inputs.ports,
            start_date,
            end_date,
            as_of,
        )
    )


def congestion_level_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot each of the last six hours in order and return the congestion level version history."""
    models = derive_models(spark, folder)
    warehouse = Warehouse.scratch(spark)
    hours = [
        clock.truncate(models.as_of, clock.HOUR) - offset * clock.HOUR
        for offset in reversed(range(SNAPSHOTS))
    ]
    scores = materialize(models.scores(since=hours[0]))
    for hour in hours:
        marts.take_snapshot(warehouse, scores, hour)
    return result(warehouse.level_history.read())
