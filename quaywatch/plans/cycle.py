"""Queries that run the scheduled job end to end and report on the resulting warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quaywatch.jobs.cycle import run_cycle
from quaywatch.plans.common import (
    aggregate_by_port,
    join_port_metrics,
    count_stored_rows,
)
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse


def scheduled_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job and return the status and row count of each of its six stages."""
    stage_results = run_cycle(Inputs(spark, folder), Warehouse.scratch(spark).folder)
    counts = (
        df.selectExpr(
            f"{step} AS step",
            f"{stage!r} AS stage",
            f"{status!r} AS status",
            "count(*) AS row_count",
        )
        for step, (stage, status, df) in enumerate(stage_results, start=1)
    )
    return reduce(DataFrame.union, counts)


def scheduled_cycle_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the job after staging, resume it, and return per-port row counts for each stored table."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_cycle(inputs, warehouse.folder, stop_after="staging")
    run_cycle(inputs, warehouse.folder)
    alert_counts = aggregate_by_port(warehouse.alert_log.read(), "count(*) AS alerts")
    return join_port_metrics(count_stored_rows(warehouse, inputs.ports), alert_counts)


def scheduled_cycle_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run with quarantine enabled and return each port's kept and quarantined visit counts, scores and new alert."""
    warehouse = Warehouse.scratch(spark)
    *_, alert_result = run_cycle(
        Inputs(spark, folder), warehouse.folder, quarantine=True
    )
    score_aggs = (
        "sum(congestion_score) AS score_sum",
        "max_by(congestion_score, score_hour) AS congestion_score",
    )
    return join_port_metrics(
        aggregate_by_port(warehouse.scores.read(), *score_aggs),
        aggregate_by_port(warehouse.visits.read(), "count(*) AS kept_visits"),
        aggregate_by_port(
            warehouse.quarantined_visits.read(), "count(*) AS quarantined_visits"
        ),
        alert_result.rows.select("port_code", "alert_type"),
    ).select(
        "port_code",
        "kept_visits",
        "quarantined_visits",
        "score_sum",
        "congestion_score",
        "alert_type",
    )
