"""Batch pipeline scheduled every 15 minutes: ingest, stage, pair, score, test and alert."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.jobs import alerting, marts
from quaywatch.jobs.checks import refresh_data_tests
from quaywatch.jobs.ingest import (
    get_current_ports,
    ingest_feed,
    get_latest_ingestion_time,
)
from quaywatch.jobs.staging import refresh_screened_staging, refresh_staging
from quaywatch.operators.alerts import DEFAULT_THRESHOLD
from quaywatch.sources.channels import Channel
from quaywatch.sources.inputs import Inputs
from quaywatch.warehouse import Warehouse

STAGES = ("ingest", "staging", "turnaround", "scores", "tests", "alerts")


class StageResult(NamedTuple):
    """A stage's status ('done', 'failed' or 'skipped') and output rows.

    Depending on the stage, `rows` holds the appended events, the full model table, the failed tests or the
    new alerts. Rows are read lazily from the warehouse.
    """

    stage: str
    status: str
    rows: DataFrame


def run_cycle(
    inputs: Inputs,
    warehouse_dir: str,
    as_of: datetime | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    quarantine: bool = False,
    stop_after: str | None = None,
    channels: Sequence[Channel] = (),
) -> list[StageResult]:
    """Run the stages in order, through `stop_after` if given, and return their results.

    A new warehouse is seeded with the raw events and alert log from `inputs`. `as_of` defaults to the latest
    ingestion time; if given, feed records received after it are deferred to a later run. All state is stored
    in the warehouse, so calling this again resumes an interrupted run.

    Alerts are raised only if all tests on the three models pass. With `quarantine`, events at unknown
    ports and visits with invalid durations are quarantined first so they do not block alerting.
    Models are fully rebuilt on the first run or when `quarantine` is toggled, and updated incrementally otherwise.

    With `channels`, alerts logged by this run are sent by trying each channel in order until one succeeds.
    Delivered alerts are marked as notified; the rest stay pending for `alerting.dispatch_alerts`.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    warehouse = Warehouse(inputs.spark, warehouse_dir)
    results = []
    for result in _run_stages(
        inputs, warehouse, as_of, threshold, quarantine, channels
    ):
        results.append(result)
        if result.stage == stop_after:
            break
    return results


def _run_stages(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: datetime | None,
    threshold: float,
    quarantine: bool,
    channels: Sequence[Channel],
) -> Iterator[StageResult]:
    warehouse.raw_events.seed(inputs.path("vessel_events"))
    alerting.import_alert_log(warehouse, inputs.alert_log)
    feed_df = (
        inputs.event_feed.filter(F.col("received_at") <= as_of)
        if as_of
        else inputs.event_feed
    )
    yield StageResult("ingest", "done", ingest_feed(warehouse, feed_df))

    as_of = as_of or get_latest_ingestion_time(warehouse.raw_events)
    ports = get_current_ports(warehouse, inputs.ports)
    if quarantine:
        refresh_screened_staging(warehouse, ports, as_of)
    else:
        refresh_staging(warehouse, as_of)
    yield StageResult("staging", "done", warehouse.staged_events.read())

    marts.refresh_visits(warehouse, as_of)
    yield StageResult("turnaround", "done", warehouse.visits.read())

    marts.refresh_scores(warehouse, ports, as_of)
    yield StageResult("scores", "done", warehouse.scores.read())

    report = refresh_data_tests(warehouse, ports)
    if report.passed():
        yield StageResult("tests", "done", report.failed)
        new_alerts_df = alerting.raise_alerts(
            warehouse,
            marts.read_scores(warehouse, since=as_of),
            ports,
            as_of,
            threshold,
        )
        if channels:
            alerting.deliver_new_alerts(warehouse, ports, channels, as_of)
        yield StageResult("alerts", "done", new_alerts_df)
    else:
        yield StageResult("tests", "failed", report.failed)
        yield StageResult(
            "alerts", "skipped", warehouse.alert_log.read().filter("false")
        )
