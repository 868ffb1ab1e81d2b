"""Graph queries on the shipping network between ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywatch.derived import DerivedModels
from quaywatch.functions import clock
from quaywatch.operators import network
from quaywatch.plans.common import derive_models


def _build_lanes(models: DerivedModels) -> DataFrame:
    return network.filter_to_known_ports(
        network.aggregate_lanes(
            network.build_voyage_legs(models.events, models.like_events)
        ),
        models.ports,
    )


def voyage_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leg count, vessel count and mean transit time for each directed lane between known ports."""
    return _build_lanes(derive_models(spark, folder))


def port_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port's PageRank in the shipping network."""
    models = derive_models(spark, folder)
    return network.compute_port_pagerank(_build_lanes(models), models.ports)


def port_trade_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of ports connected by heavy two-way traffic."""
    models = derive_models(spark, folder)
    return network.find_trade_groups(_build_lanes(models), models.ports)


def congestion_knock_on(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how soon voyages from the three most congested ports one week ago reached each of the other ports."""
    models = derive_models(spark, folder).store_events()
    week_ago = clock.truncate(models.as_of, clock.HOUR) - clock.WEEK
    legs = network.filter_to_known_ports(
        network.build_voyage_legs(models.events, models.like_events), models.ports
    )
    return network.compute_delay_propagation(
        legs, models.scores(week_ago), week_ago, models.as_of
    )
