"""Approximate aggregates using bounded-size sketches. Sketches merge map-side, so large groups do not cause skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.operators.visits import filter_valid_stays

# A quantile's rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000

# 2^12 buckets give distinct counts a standard error of 1.6%.
DISTINCT_BUCKET_BITS = 12


def _quantile_columns(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one column per quantile. All use the same aggregate expression, so Spark builds a single sketch."""
    percentiles_sql = f"percentile_approx({column}, array({', '.join(map(str, quantiles.values()))}), {QUANTILE_ACCURACY})"
    return [
        F.expr(f"{percentiles_sql}[{index}] AS {name}")
        for index, name in enumerate(quantiles)
    ]


def estimate_stay_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 stay durations per port and cargo type, with an 'ALL' rollup per port."""
    return (
        filter_valid_stays(visits)
        .withColumn("stay", F.expr("double(actual_duration_hrs)"))
        .withColumn("cargo_type", F.expr("explode(array(cargo_type, 'ALL'))"))
        .groupBy("port_code", "cargo_type")
        .agg(
            F.expr("count(*) AS visits"),
            *_quantile_columns(
                "stay", {"p50_hrs": 0.5, "p90_hrs": 0.9, "p99_hrs": 0.99}
            ),
        )
    )


def estimate_ingest_lag(raw: DataFrame) -> DataFrame:
    """Estimate percentiles of event-to-ingestion lag in seconds, per source and UTC ingestion date."""
    return (
        raw.filter("event_timestamp IS NOT NULL")
        .withColumn("lag_s", clock.seconds_between("event_timestamp", "ingested_at"))
        .groupBy("source", clock.utc_date("ingested_at").alias("utc_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("max(lag_s) AS max_lag_s"),
            *_quantile_columns(
                "lag_s", {"p50_lag_s": 0.5, "p95_lag_s": 0.95, "p99_lag_s": 0.99}
            ),
        )
    )


def estimate_distinct_vessels(events: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct vessel counts per port.

    Events are scanned once to build a HyperLogLog sketch per port and day; longer periods merge those sketches.
    """
    # Hash the IMO numbers first because the sketch ignores empty strings.
    daily_sketches = events.groupBy("port_code", "event_date").agg(
        F.expr("count(*) AS events"),
        F.expr(
            f"hll_sketch_agg(xxhash64(imo_number), {DISTINCT_BUCKET_BITS}) AS vessels"
        ),
    )
    port_window = "PARTITION BY port_code ORDER BY event_date"
    return daily_sketches.selectExpr(
        "port_code",
        "event_date",
        "events",
        "hll_sketch_estimate(vessels) AS vessels_day",
        f"hll_sketch_estimate(hll_union_agg(vessels) OVER ({port_window} RANGE 6 PRECEDING)) AS vessels_7d",
        f"hll_sketch_estimate(hll_union_agg(vessels) OVER ({port_window} ROWS UNBOUNDED PRECEDING)) AS vessels_to_date",
    )
