"""Dashboard queries. Each computes scores only for the hours it displays."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.jobs.dashboard import DashboardState, publish_panels
from quaywatch.operators import panels
from quaywatch.operators.staging import get_as_of_time
from quaywatch.operators.visits import get_open_visits
from quaywatch.plans.common import derive_models, result
from quaywatch.schemas import VISITS
from quaywatch.sources.inputs import Inputs
from quaywatch.sources.scratch import materialize
from quaywatch.warehouse import Warehouse

# Example port selection: the hub and an unknown port code, used together with the selector's first option.
EXAMPLE_SELECTION = ("VRAX", "ZZZZZ")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all eleven panel tables from one consistent snapshot and return their row counts."""
    models = derive_models(spark, folder).store_visits(*VISITS)
    scores = materialize(models.scores(since=models.as_of - clock.WEEK))
    alert_log = Inputs(spark, folder).alert_log
    state = DashboardState(
        models.as_of, models.raw, models.visits, scores, models.ports, alert_log
    )
    counts = (
        table.read().selectExpr(f"{name!r} AS panel", "count(*) AS row_count")
        for name, table in publish_panels(Warehouse.scratch(spark), state).items()
    )
    return reduce(DataFrame.union, counts).withColumn(
        "refreshed_at", F.lit(state.as_of)
    )


def current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's score, level and colour for the current hour, highest score first."""
    models = derive_models(spark, folder)
    return result(
        panels.current_scores(
            models.scores(clock.truncate(models.as_of, clock.HOUR)), models.as_of
        )
    )


def unresolved_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of alerts pending delivery and the badge colour."""
    return panels.unresolved_alerts(Inputs(spark, folder).alert_log)


def berth_utilisation_now(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's berth utilisation for the current hour, highest first."""
    models = derive_models(spark, folder)
    scores = models.scores(clock.truncate(models.as_of, clock.HOUR))
    return result(panels.get_berth_utilisation(scores, models.ports, models.as_of))


def active_vessels_longest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 longest-running open visits with their running delay."""
    models = derive_models(spark, folder)
    return result(
        panels.get_longest_open_visits(get_open_visits(models.visits, models.as_of))
    )


def kpi_tiles_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's mean score, movement count, mean delay and delay rate, with their tile colours."""
    models = derive_models(spark, folder).store_visits("delay_hrs", "is_delayed")
    scores = models.scores(clock.truncate(models.as_of, clock.DAY))
    return result(
        panels.compute_headline_kpis(scores, models.raw, models.visits, models.as_of)
    )


def score_trend_24h(
    spark: SparkSession, folder: str, selection: Iterable[str] | None = None
) -> DataFrame:
    """Return hourly scores over the last 24 hours for the selected ports (default: all)."""
    models = derive_models(spark, folder)
    return result(
        panels.get_score_trend(
            models.scores(models.as_of - clock.DAY), models.as_of, selection
        )
    )


def filter_ports_param(
    spark: SparkSession, folder: str, picked: Iterable[str] | None = None
) -> DataFrame:
    """Union the 24-hour score series for the default selection ('all') and the selected ports ('picked')."""
    models = derive_models(spark, folder)
    if picked is None:
        picked = [
            *EXAMPLE_SELECTION,
            models.ports.selectExpr("min(port_code)").first()[0],
        ]
    scores = models.scores(models.as_of - clock.DAY)
    all_scores = panels.filter_ports(scores).withColumn("selection", F.lit("all"))
    filtered_scores = panels.filter_ports(scores, picked).withColumn(
        "selection", F.lit("picked")
    )
    return result(
        all_scores.union(filtered_scores),
        ["selection", "port_code", "score_hour", "congestion_score"],
    )


def trend_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each port's mean, maximum and latest score over the last 24 hours."""
    models = derive_models(spark, folder)
    return result(panels.summarize_trend(models.scores(models.as_of - clock.DAY)))


def hourly_arr_dep_today(spark: SparkSession, folder: str) -> DataFrame:
    """Count today's raw arrivals and departures by UTC hour of day."""
    raw_events = Inputs(spark, folder).vessel_events
    return panels.count_movements_by_hour(raw_events, get_as_of_time(raw_events))


def port_ranking_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return port names ranked by mean score over the last seven days, with their peak scores."""
    models = derive_models(spark, folder)
    return result(
        panels.rank_ports(
            models.scores(models.as_of - clock.WEEK), models.ports, models.as_of
        )
    )


def worst_delayed_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most delayed completed visits of the last seven days."""
    models = derive_models(spark, folder)
    return result(panels.get_worst_delays(models.visits, models.as_of))


def live_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest raw rows by event time."""
    return result(panels.get_latest_events(Inputs(spark, folder).vessel_events))


def port_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted port codes for the port selector."""
    return panels.port_choices(Inputs(spark, folder).ports)
