"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quaywatch import schemas
from quaywatch.functions import clock
from quaywatch.jobs import alerting, exchange, ingest, marts, staging
from quaywatch.jobs.checks import run_data_tests
from quaywatch.jobs.cycle import STAGES, run_cycle
from quaywatch.jobs.dashboard import DashboardState, publish_panels
from quaywatch.operators.alerts import DEFAULT_THRESHOLD
from quaywatch.plans.catalog import QUERIES
from quaywatch.session import build_session
from quaywatch.sources.channels import Channel, Email, Webhook
from quaywatch.sources.database import Database
from quaywatch.sources.inputs import Inputs
from quaywatch.streaming import live, models
from quaywatch.streaming.runner import MAX_BYTES_PER_BATCH, read_landing_stream
from quaywatch.warehouse import Warehouse

Options = argparse.Namespace

# Each stream's job, and the landing folders that it reads with their columns.
_RAW_EVENTS = {"vessel_events": schemas.VESSEL_EVENTS_SCHEMA}
_FEED = {"event_feed": schemas.EVENT_FEED_SCHEMA}
_STREAMS = {
    "live": (models.start_live_warehouse, _FEED),
    "feed": (models.start_feed_ingest, _FEED),
    "staging": (models.start_staging, _RAW_EVENTS),
    "visits": (models.start_visits, _RAW_EVENTS),
    "scores": (models.start_scores, _RAW_EVENTS),
    "alerts": (models.start_alerts, _RAW_EVENTS),
    "hourly-counts": (live.start_hourly_counts, _RAW_EVENTS),
    "closed-hours": (live.start_closed_hours, _RAW_EVENTS),
    "vessel-status": (live.start_vessel_status, _RAW_EVENTS),
    "receipts": (
        live.start_receipt_matching,
        {
            "alert_log": schemas.ALERT_LOG_SCHEMA,
            "alert_deliveries": schemas.ALERT_DELIVERIES_SCHEMA,
        },
    ),
}


class _JobContext:
    """What the warehouse commands work on, made from their common options."""

    def __init__(self, spark: SparkSession, options: Options):
        self.inputs = Inputs(spark, options.input)
        self.warehouse = Warehouse(spark, options.warehouse)
        self._as_of = options.as_of

    @property
    def ports(self) -> DataFrame:
        return ingest.get_current_ports(self.warehouse, self.inputs.ports)

    @property
    def as_of(self) -> datetime:
        raw = self.warehouse.raw_events
        if not raw.version:
            raise SystemExit(
                f"{self.warehouse.folder} holds no events; run 'cycle' or 'rebuild' on it first"
            )
        return self._as_of or ingest.get_latest_ingestion_time(raw)


def _build_channels(settings: dict | None) -> list[Channel]:
    kinds = {"webhook": Webhook, "email": Email}
    if settings is None:
        return []
    if not settings or not settings.keys() <= kinds.keys():
        raise SystemExit(
            f"the channels must be among {', '.join(kinds)}, but are {list(settings)}"
        )
    return [kind(**settings[name]) for name, kind in kinds.items() if name in settings]


def _cycle(spark: SparkSession, options: Options) -> int:
    """Ingest, stage, pair, score, test and alert; exits with 1 if a test fails."""
    inputs = Inputs(spark, options.input)
    channels = _build_channels(options.channels)
    outcomes = run_cycle(
        inputs,
        options.warehouse,
        options.as_of,
        options.threshold,
        options.quarantine,
        options.stop_after,
        channels,
    )
    for stage, status, rows in outcomes:
        print(f"{stage:<12}{status:<9}{rows.count():>15,} rows")
    return int(any(outcome.status == "failed" for outcome in outcomes))


def _test(spark: SparkSession, options: Options) -> int:
    """Run the data tests on the stored tables; exits with 1 if one fails."""
    job = _JobContext(spark, options)
    report = run_data_tests(job.warehouse, job.ports, options.sources)
    report.results.show(100, truncate=False)
    return int(not report.passed())


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard's panel tables."""
    job = _JobContext(spark, options)
    publish_panels(
        job.warehouse, DashboardState.of(job.warehouse, job.ports, job.as_of)
    )


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Merge the current hour's scores into the level history."""
    job = _JobContext(spark, options)
    hour = clock.truncate(job.as_of, clock.HOUR)
    marts.take_snapshot(
        job.warehouse, marts.read_scores(job.warehouse, since=hour), hour
    )


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Build staging, visits and scores from the raw table again, as is needed after a rule has changed."""
    job = _JobContext(spark, options)
    job.warehouse.raw_events.seed(job.inputs.path("vessel_events"))
    as_of = job.as_of
    if staging.is_quarantine_enabled(job.warehouse):
        staging.rebuild_staging_with_quarantine(job.warehouse, job.ports, as_of)
    else:
        staging.rebuild_staging(job.warehouse, as_of)
    marts.refresh_scores(job.warehouse, job.ports, as_of)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the scores of a range of UTC days."""
    job = _JobContext(spark, options)
    moved = marts.rebuild_days(
        job.warehouse, job.ports, options.first, options.last, job.as_of
    )
    print(f"{moved.count():,} port-hours changed")


def _ports(spark: SparkSession, options: Options) -> None:
    """Merge the port updates into the stored dimension, which later commands then use."""
    job = _JobContext(spark, options)
    ingest.load_ports(job.warehouse, job.inputs.ports, job.inputs.port_updates)


def _archive(spark: SparkSession, options: Options) -> None:
    """Fold new raw events into the archive by date."""
    job = _JobContext(spark, options)
    ingest.archive_events(job.warehouse, job.as_of)


def _receipts(spark: SparkSession, options: Options) -> None:
    """Mark the alerts that the input's receipts show as delivered."""
    job = _JobContext(spark, options)
    print(
        f"{alerting.mark_delivered(job.warehouse, job.inputs.alert_deliveries).count():,} alerts marked"
    )


def _dispatch(spark: SparkSession, options: Options) -> None:
    """Send the pending alerts, by webhook or else by e-mail."""
    job = _JobContext(spark, options)
    channels = _build_channels(options.channels)
    receipts = alerting.dispatch_alerts(
        job.warehouse, job.ports, channels, options.as_of or datetime.now(UTC)
    )
    receipts.groupBy("channel", "delivered").count().show()


def _compact(spark: SparkSession, options: Options) -> None:
    """Fold the upserts and appends of all tables together, and list the folders that no table uses any more."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.compact()
    for folder in warehouse.superseded_folders():
        print(folder)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the Parquet files that arrive in LANDING/<table name>/."""
    job, (start, sources) = _JobContext(spark, options), _STREAMS[options.name]
    streams = [
        read_landing_stream(
            spark, f"{options.landing}/{name}", columns, options.bytes_per_batch
        )
        for name, columns in sources.items()
    ]
    settings = {"warehouse": job.warehouse, "every": options.every}
    if options.name in ("scores", "alerts", "live"):
        settings["ports"] = job.ports
    if options.name in ("alerts", "live"):
        settings["threshold"] = options.threshold
        alerting.import_alert_log(job.warehouse, job.inputs.alert_log)
    if options.name in ("feed", "live"):
        job.warehouse.raw_events.seed(job.inputs.path("vessel_events"))
    if options.name == "live":
        settings["channels"] = _build_channels(options.channels)
    if options.name == "receipts":
        settings["salts"] = options.salts
    start(*streams, **settings).awaitTermination()


def _exchange(spark: SparkSession, options: Options) -> None:
    """Compute visits and scores from a database's raw tables and merge them into its marts."""
    database = Database(spark, **options.database)
    if options.create:
        exchange.create_marts(database)
    exchange.exchange(database, options.as_of)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    Warehouse(spark, options.warehouse).register_views()
    _show_or_write(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of input tables."""
    _show_or_write(QUERIES[options.name](spark, options.input), options)


def _show_or_write(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(50, truncate=60)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text("utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


_ARGUMENTS = {
    "input": {"help": "folder with the input tables"},
    "warehouse": {"help": "folder with the stored tables"},
    "first": {"type": date.fromisoformat, "help": "first UTC day"},
    "last": {"type": date.fromisoformat, "help": "last UTC day"},
    "landing": {"help": "folder in which new files arrive"},
    "statement": {"help": "a SELECT statement"},
    "channels": {
        "type": _json_file,
        "help": "JSON file with the settings of 'webhook', 'email' or both",
    },
    "database": {
        "type": _json_file,
        "help": "JSON file with the JDBC 'url' and 'properties'",
    },
    "--as-of": {
        "type": _instant,
        "help": "the present, in ISO 8601 (default: the newest ingestion)",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "score from which a port raises an alert",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set failing rows aside instead of failing the tests",
    },
    "--stop-after": {"choices": STAGES, "help": "last stage to run"},
    "--sources": {
        "action": "store_true",
        "help": "test the raw events and the ports too",
    },
    "--every": {
        "help": "time between batches, such as '15 minutes' (default: handle what is there and end)"
    },
    "--channels": {
        "type": _json_file,
        "help": "JSON file with the channels by which to send new alerts",
    },
    "--bytes-per-batch": {
        "type": int,
        "default": MAX_BYTES_PER_BATCH,
        "help": "size of the batches of a backlog",
    },
    "--salts": {
        "type": int,
        "default": live.RECEIPT_SALT_BUCKETS,
        "help": "tasks over which one alert's receipts spread",
    },
    "--create": {"action": "store_true", "help": "create the mart tables first"},
    "--output": {
        "help": "new folder to write all rows to, instead of showing the first ones"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quaywatch", description="Port congestion analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add(run: Callable, *arguments: str, names: Sequence[str] = ()) -> None:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if names:
            command.add_argument(
                "name", choices=names, metavar="NAME", help="one of: %(choices)s"
            )
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])

    job = ("input", "warehouse", "--as-of")
    add(_query, "input", "--output", names=list(QUERIES))
    add(_cycle, *job, "--threshold", "--quarantine", "--stop-after", "--channels")
    add(_test, *job, "--sources")
    for run in (_dashboard, _snapshot, _rebuild, _ports, _archive, _receipts):
        add(run, *job)
    add(_backfill, *job, "first", "last")
    add(_dispatch, *job, "channels")
    tuning = ("--every", "--bytes-per-batch", "--salts")
    add(
        _stream,
        *job,
        "landing",
        *tuning,
        "--threshold",
        "--channels",
        names=list(_STREAMS),
    )
    add(_exchange, "database", "--as-of", "--create")
    add(_sql, "warehouse", "statement", "--output")
    add(_compact, "warehouse")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.run is None:
        sys.stdout.write(
            "".join(
                f"{name:<30}{query.__doc__.splitlines()[0]}\n"
                for name, query in QUERIES.items()
            )
        )
        return 0
    return options.run(build_session(options.master), options) or 0
