"""Queries that train a model on historical data and apply it to a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions import clock
from quaywatch.operators import learning
from quaywatch.plans.common import derive_models, result


def _train_test_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    models = derive_models(spark, folder).store_visits(
        "arrival_event_id", "cargo_type", "shipping_line", "is_delayed"
    )
    return learning.split_visits(models.visits, models.as_of - clock.WEEK)


def stay_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted, planned and actual stay duration for each visit in the last week."""
    predictions = learning.predict_stays(*_train_test_split(spark, folder))
    duration_columns = ["expected_duration_hrs", "actual_duration_hrs", "predicted_hrs"]
    return result(predictions, ["arrival_event_id", "port_code", *duration_columns])


def delay_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted delay probability and actual outcome for each visit in the last week."""
    predictions = learning.predict_delay_risk(*_train_test_split(spark, folder))
    return result(
        predictions,
        ["arrival_event_id", "port_code", "is_delayed", "delay_probability"],
    )


def congestion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each port's last 24 hourly scores from its earlier scores and return them with the actuals."""
    models = derive_models(spark, folder)
    return result(learning.backtest_last_day(models.scores(), models.as_of))


def port_rhythm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group ports into four clusters by daily arrival profile."""
    models = derive_models(spark, folder)
    return learning.cluster_ports_by_arrival_profile(models.events, models.ports)
