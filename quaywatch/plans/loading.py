"""Queries that load the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.jobs.ingest import archive_events, ingest_feed, load_ports
from quaywatch.operators import feed
from quaywatch.operators.staging import get_as_of_time
from quaywatch.plans.common import result, create_seeded_warehouse
from quaywatch.schemas import PORTS_SCHEMA
from quaywatch.sources.inputs import Inputs
from quaywatch.sources.scratch import materialize
from quaywatch.warehouse import Warehouse


def ingest_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid feed messages into the raw table and return the new events."""
    inputs = Inputs(spark, folder)
    return result(ingest_feed(create_seeded_warehouse(inputs), inputs.event_feed))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected feed lines with the reason: malformed, invalid field, already stored or duplicate."""
    inputs = Inputs(spark, folder)
    parsed = materialize(feed.parse_lines(inputs.event_feed))
    return feed.refused_lines(feed.classify_lines(parsed, inputs.vessel_events))


def port_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply valid updates to the port dimension and return it with each row's origin: seed, updated or added."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load_ports(warehouse, inputs.ports, inputs.port_updates)
    return result(warehouse.ports.read(), [*PORTS_SCHEMA, "origin"])


def raw_events_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the last day's rows into the previously loaded archive and return statistics per date partition."""
    inputs = Inputs(spark, folder)
    warehouse = create_seeded_warehouse(inputs)
    as_of = get_as_of_time(inputs.vessel_events)
    day_before = as_of - clock.DAY
    archive_events(warehouse, day_before)
    archive_events(warehouse, as_of)
    return (
        warehouse.archive.read()
        .groupBy("event_day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT event_id) AS event_ids"),
            F.count_if(F.col("ingested_at") > day_before).alias("added_rows"),
            F.expr("min(event_timestamp) AS first_event"),
            F.expr("max(event_timestamp) AS last_event"),
        )
    )
