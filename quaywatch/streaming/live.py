"""Live metrics backed by Spark's state store, so the cost of a micro-batch depends only on its own size.

Deduplication uses aggregation instead of `dropDuplicates`, which has no map-side step and would
shuffle every copy of a heavily duplicated row to the same task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaywatch.functions import clock
from quaywatch.operators.joins import fingerprints
from quaywatch.operators.staging import filter_valid_events
from quaywatch.operators.visits import due_at
from quaywatch.schemas import MOVEMENT_EVENTS, PLACEHOLDER_IMO_NUMBER
from quaywatch.sources.scratch import cached
from quaywatch.sources.table import Table
from quaywatch.streaming.runner import evaluate_and_discard, is_new_batch, start
from quaywatch.warehouse import Warehouse

# Most manual logs arrive within six hours, and senders' clocks run up to a few hours fast.
ALLOWED_LATENESS = timedelta(hours=6)
ALLOWED_CLOCK_SKEW = timedelta(hours=4)

RECEIPT_SALT_BUCKETS = 8


def _aggregate_hourly_counts(movements_df: DataFrame) -> DataFrame:
    hour_start = clock.floor_timestamp("event_timestamp", clock.HOUR_US).alias(
        "event_hour_start"
    )
    return movements_df.groupBy(
        "port_code", hour_start, clock.utc_date("event_timestamp").alias("utc_date")
    ).agg(
        F.expr("count_if(event_type = 'ARRIVAL') AS arrivals"),
        F.expr("count_if(event_type = 'DEPARTURE') AS departures"),
    )


def read_matching_partitions(
    table: Table, batch_df: DataFrame, key: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return table rows that may share a key with the batch, reading only the batch's `utc_date` partitions."""
    partition_filter = F.col("utc_date").isin(
        clock.collect_distinct_dates(batch_df, timestamp_col)
    )
    return table.lookup(fingerprints(batch_df, key), key).filter(partition_filter)


def start_hourly_counts(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly arrival and departure counts per port, counting each movement once regardless of lateness."""
    table = warehouse.hourly_counts
    # In a stream, current_timestamp() is the batch timestamp, which stays the same when the batch is retried.
    is_first_batch = F.expr("min(batch_time) = max(batch_time) AS is_new")
    deduplicated_df = (
        filter_valid_events(raw)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*MOVEMENT_EVENTS)
        .agg(is_first_batch)
    )

    def upsert_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            evaluate_and_discard(batch_df)
            return
        with cached(
            _aggregate_hourly_counts(batch_df.filter("is_new"))
        ) as new_counts_df:
            existing_df = read_matching_partitions(
                table, new_counts_df, table.key, "event_hour_start"
            )
            totals_df = (
                new_counts_df.unionByName(
                    existing_df.join(new_counts_df, list(table.key), "left_semi")
                )
                .groupBy(*table.key)
                .agg(
                    F.expr("sum(arrivals) AS arrivals"),
                    F.expr("sum(departures) AS departures"),
                )
            )
            table.upsert(totals_df, batch_id=batch_id)

    return start(
        deduplicated_df,
        warehouse,
        "hourly_counts",
        upsert_hourly_counts,
        every,
        mode="update",
    )


def start_closed_hours(
    raw: DataFrame,
    warehouse: Warehouse,
    lateness: timedelta = ALLOWED_LATENESS,
    earliness: timedelta = ALLOWED_CLOCK_SKEW,
    every: str | None = None,
) -> StreamingQuery:
    """Append final counts once per port and hourly window, then evict the window to keep state bounded.

    An event is quarantined as 'late' if it was ingested `lateness` or more after its window ended, or is read
    out of order after its window has closed. An event dated more than `earliness` after its ingestion must not
    advance the watermark, or one incorrect year would close all upcoming windows. It is buffered in a table and
    counted when its window closes. The watermark delay is the sum of both tolerances, so the counts are
    independent of batch boundaries as long as events are read in ingestion order.
    """
    late_us, early_us = (
        tolerance // timedelta(seconds=1) * 1_000_000
        for tolerance in (lateness, earliness)
    )
    reason_sql = f"""CASE WHEN unix_micros(ingested_at) >= hour_end_us + {late_us} THEN 'late'
                      WHEN unix_micros(event_timestamp) > unix_micros(ingested_at) + {early_us} THEN 'early' END"""
    events_df = (
        filter_valid_events(raw)
        .withColumn(
            "hour_end_us", (clock.epoch_hour("event_timestamp") + 1) * clock.HOUR_US
        )
        .withColumn("reason", F.expr(reason_sql))
    )
    finalized_df = (
        events_df.filter("reason IS NULL")
        .selectExpr(
            "event_timestamp", f"struct({', '.join(MOVEMENT_EVENTS)}) AS closed"
        )
        .withWatermark("event_timestamp", f"{late_us + early_us} microseconds")
        .groupBy(F.window("event_timestamp", "1 hour"), "closed")
        .count()
        .select("closed")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if is_new_batch(warehouse.untimely_reports, batch_id):
                _finalize_hourly_windows(
                    warehouse, batch_df, batch_id, delay_us=late_us + early_us
                )

    return start(
        finalized_df.unionByName(events_df, allowMissingColumns=True),
        warehouse,
        "closed_hours",
        process_batch,
        every,
    )


def _finalize_hourly_windows(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, delay_us: int
) -> None:
    """Write a batch's early events, the counts for the windows it closes, and finally its late events.

    Spark silently drops rows behind its watermark, so the late-event table's progress mirrors that
    watermark: a batch closes windows based on the event times of earlier batches, and rows for
    those windows are dropped from the next batch on.
    """
    early_table = warehouse.early_reports
    counts_table = warehouse.closed_hours
    late_table = warehouse.untimely_reports
    previous_watermark_us = late_table.progress.get("closed_through", 0)
    max_event_us = late_table.progress.get("newest_event", 0)
    watermark_us = max(0, max_event_us - delay_us)
    events_df = batch_df.withColumn(
        "reason", F.expr(f"if(hour_end_us <= {previous_watermark_us}, 'late', reason)")
    )
    if is_new_batch(early_table, batch_id):
        early_table.append(events_df.filter("reason = 'early'"), batch_id=batch_id)
    if is_new_batch(counts_table, batch_id):
        buffered_df = (
            early_table.read()
            .filter(
                f"hour_end_us > {previous_watermark_us} AND hour_end_us <= {watermark_us}"
            )
            .select(*MOVEMENT_EVENTS)
        )
        movements_df = (
            batch_df.filter("closed IS NOT NULL")
            .select("closed.*")
            .union(buffered_df)
            .distinct()
        )
        counts_table.append(_aggregate_hourly_counts(movements_df), batch_id=batch_id)
    batch_max_event_us = (
        batch_df.filter("reason IS NULL")
        .selectExpr("max(unix_micros(event_timestamp))")
        .first()[0]
    )
    late_table.append(
        events_df.filter("reason = 'late'"),
        batch_id=batch_id,
        closed_through=watermark_us,
        newest_event=max(max_event_us, batch_max_event_us or 0),
    )


def start_vessel_status(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per vessel with its last reported location, in-port status and planned departure time."""
    # The leading struct fields determine the latest event; DEPARTURE sorts after ARRIVAL.
    event_struct_sql = """struct(event_timestamp, event_type, ingested_at, event_id,
                       vessel_name, port_code, berth_id, expected_duration_hrs)"""
    status_df = (
        filter_valid_events(raw)
        .filter(f"imo_number != {PLACEHOLDER_IMO_NUMBER!r}")
        .groupBy("imo_number")
        .agg(F.expr(f"max({event_struct_sql}) AS last_report"))
        .selectExpr("imo_number", "last_report.*")
        .selectExpr(
            "*",
            "event_timestamp AS last_event_at",
            "event_type = 'ARRIVAL' AS in_port",
            f"if(event_type = 'ARRIVAL', {due_at('event_timestamp')}, NULL) AS due_at",
        )
    )
    table = warehouse.vessel_status
    return start(
        status_df,
        warehouse,
        "vessel_status",
        lambda batch_df, _: table.upsert(batch_df),
        every,
        mode="update",
    )


def start_receipt_matching(
    alerts: DataFrame,
    receipts: DataFrame,
    warehouse: Warehouse,
    salts: int = RECEIPT_SALT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each successful delivery made within one cycle of its alert, regardless of which side arrives first.

    Stream-stream joins have no adaptive skew handling, so receipts are salted into `salts` buckets per alert
    and each alert is replicated to every bucket. `salts` must not change for the lifetime of a checkpoint.
    """
    table = warehouse.confirmed_deliveries
    salted_alerts_df = alerts.selectExpr(
        "alert_id",
        "port_code",
        "triggered_at",
        f"explode(sequence(0, {salts - 1})) AS salt",
    )
    salted_receipts_df = receipts.filter(
        "delivered AND attempted_at IS NOT NULL"
    ).selectExpr(
        "delivery_id",
        "alert_id",
        "channel",
        "attempted_at",
        f"pmod(hash(delivery_id, spark_partition_id()), {salts}) AS salt",
    )
    matched_df = (
        salted_alerts_df.join(salted_receipts_df, ["alert_id", "salt"])
        .filter(
            clock.micros_between("triggered_at", "attempted_at").between(
                0, clock.CYCLE_US
            )
        )
        .withColumn("latency_s", clock.seconds_between("triggered_at", "attempted_at"))
        .drop("salt")
    )

    def append_new_deliveries(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.distinct().withColumn("utc_date", clock.utc_date("attempted_at"))
        ) as deliveries_df:
            existing_df = read_matching_partitions(
                table, deliveries_df, ["delivery_id"], "attempted_at"
            )
            table.append(deliveries_df.join(existing_df, "delivery_id", "left_anti"))

    return start(
        matched_df, warehouse, "receipt_matching", append_new_deliveries, every
    )
