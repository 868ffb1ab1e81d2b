"""Analytical queries over historical scores, traffic and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions import clock
from quaywatch.operators import history, occupancy, reports, sketches
from quaywatch.operators.visits import get_open_visits
from quaywatch.plans.common import derive_models, result
from quaywatch.sources.inputs import Inputs


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of scores in each 10-point bucket."""
    return result(
        reports.compute_score_distribution(derive_models(spark, folder).scores())
    )


def level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each port's score and level, with its validity interval."""
    return result(history.level_history(derive_models(spark, folder).scores()))


def level_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total hours and longest consecutive run per port and level over the last week."""
    models = derive_models(spark, folder)
    start = models.as_of - clock.WEEK
    return history.compute_level_durations(
        models.scores(clock.truncate(start, clock.HOUR)), start, models.as_of
    )


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's episodes of consecutive HIGH or CRITICAL hours, with their peak and logged alerts."""
    models = derive_models(spark, folder)
    return result(
        history.find_congestion_episodes(
            models.scores(), Inputs(spark, folder).alert_log, models.as_of
        )
    )


def peak_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak concurrent vessel count per port and UTC day, and whether it exceeded berth capacity."""
    models = derive_models(spark, folder).store_visits()
    earliest_micros = models.pairs.selectExpr(
        "unix_micros(min(least(arrived_at, departed_at)))"
    ).first()[0]
    start = (
        models.as_of + clock.HOUR
        if earliest_micros is None
        else clock.truncate(clock.from_micros(earliest_micros), clock.HOUR)
    )
    return occupancy.compute_daily_peaks(
        models.visits, models.ports, start, models.as_of
    )


def berth_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits that arrived at an occupied berth, with the occupant count and when the berth was vacated."""
    models = derive_models(spark, folder).store_visits(
        "arrival_event_id", "imo_number", "berth_id"
    )
    return result(occupancy.find_berth_overlaps(models.visits))


def departure_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vessels currently in each port, those overdue, and those due to depart within 6 and 24 hours."""
    models = derive_models(spark, folder)
    return result(
        occupancy.departure_outlook(
            get_open_visits(models.visits, models.as_of), models.ports, models.as_of
        )
    )


def port_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize scores, traffic, vessels, delays and alerts per port and local date."""
    models = derive_models(spark, folder).store_visits("imo_number", "is_delayed")
    return result(
        reports.build_daily_summary(
            models.scores(), models.visits, Inputs(spark, folder).alert_log
        )
    )


def traffic_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's arrivals, departures and tonnage for each of the 24 local hours."""
    models = derive_models(spark, folder)
    return reports.traffic_by_local_hour(models.events, models.ports)


def delay_by_line_and_cargo(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stay durations and delays by shipping line and cargo type, with subtotals and a grand total."""
    return reports.delays_by_line_and_cargo(derive_models(spark, folder).visits)


def delay_by_prior_level(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays by cargo type and the port's congestion level one hour before arrival."""
    models = derive_models(spark, folder).store_visits(
        "cargo_type", "delay_hrs", "is_delayed"
    )
    return reports.delays_by_prior_level(models.visits, models.scores(), models.as_of)


def region_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the berth-weighted score and most congested port per region and week."""
    models = derive_models(spark, folder)
    return reports.compute_region_weekly_trend(models.scores(), models.ports)


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 stay durations per port and cargo type."""
    return sketches.estimate_stay_quantiles(derive_models(spark, folder).visits)


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion lag percentiles per source and day."""
    return sketches.estimate_ingest_lag(Inputs(spark, folder).vessel_events)


def approx_distinct_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct vessel counts per port."""
    return sketches.estimate_distinct_vessels(derive_models(spark, folder).events)
