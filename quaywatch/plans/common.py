"""Shared helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.derived import DerivedModels
from quaywatch.jobs.alerting import import_alert_log
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse


def derive_models(
    spark: SparkSession, folder: str, as_of: datetime | None = None
) -> DerivedModels:
    """Derive the models from the raw events and ports in `folder`."""
    inputs = Inputs(spark, folder)
    return DerivedModels(inputs.vessel_events, inputs.ports, as_of)


def create_seeded_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse with its raw table seeded from the input events."""
    warehouse = Warehouse.scratch(inputs.spark)
    warehouse.raw_events.seed(inputs.path("vessel_events"))
    return warehouse


def create_warehouse_with_alert_log(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the input alert log."""
    warehouse = Warehouse.scratch(spark)
    import_alert_log(warehouse, Inputs(spark, folder).alert_log)
    return warehouse


def aggregate_by_port(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Group by `port_code` and apply the given SQL aggregate expressions."""
    return df.groupBy("port_code").agg(*map(F.expr, agg_exprs))


def join_port_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Left-join the DataFrames in order on `port_code`, filling numeric nulls with 0."""
    return result(
        reduce(lambda left, right: left.join(right, "port_code", "left"), metric_dfs)
    ).fillna(0)


def count_stored_rows(warehouse: Warehouse, ports: DataFrame) -> DataFrame:
    """Count rows per port in the raw, staging, visit and score tables."""
    return join_port_metrics(
        ports.select("port_code"),
        aggregate_by_port(warehouse.raw_events.read(), "count(*) AS raw_rows"),
        aggregate_by_port(warehouse.staged_events.read(), "count(*) AS staged_events"),
        aggregate_by_port(
            warehouse.visits.read(),
            "count(*) AS visits",
            "count_if(departed_at IS NULL) AS open_visits",
        ),
        aggregate_by_port(
            warehouse.scores.read(),
            "count(*) AS score_rows",
            "sum(congestion_score) AS score_sum",
        ),
    )


def result(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Select `columns` (default: all), casting decimal to double and smallint to int for client compatibility."""
    dtypes = dict(df.dtypes)

    def to_select_expr(name: str) -> str:
        if dtypes[name].startswith("decimal"):
            return f"double({name}) AS {name}"
        return f"int({name}) AS {name}" if dtypes[name] == "smallint" else name

    return df.selectExpr(*map(to_select_expr, dtypes if columns is None else columns))
