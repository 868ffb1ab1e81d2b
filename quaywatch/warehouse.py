"""Table definitions for one deployment, organized into raw, staging, mart, snapshot, live and quarantine layers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quaywatch import schemas
from quaywatch.functions.levels import register_sql_functions
from quaywatch.operators.activity import ACTIVITY_SCHEMA, STAY_COLUMNS
from quaywatch.operators.feed import CLASSIFIED_LINES_SCHEMA, REJECTED_LINES_SCHEMA
from quaywatch.operators.ports import PORT_DIMENSION_SCHEMA
from quaywatch.operators.quality import TEST_RESULTS_SCHEMA
from quaywatch.operators.scores import SCORE_BASIS_SCHEMA
from quaywatch.operators.staging import EVENT_STATE_COLUMNS
from quaywatch.sources.folders import StorageFolder
from quaywatch.sources.published import PublishedFolder
from quaywatch.sources.scratch import create_scratch_folder
from quaywatch.sources.table import Table

_STORED_EVENTS_SCHEMA = {**schemas.STAGED_EVENTS, "updated_at": "timestamp"}
_STORED_VISITS_SCHEMA = {
    "turnaround_id": "string",
    **schemas.VISITS,
    "computed_at": "timestamp",
    "arrival_date": "date",
}
_STORED_SCORES_SCHEMA = {
    "score_id": "string",
    **schemas.SCORES,
    "computed_at": "timestamp",
    "score_date": "date",
}
_STORED_COUNTS_SCHEMA = {**schemas.HOURLY_COUNTS, "utc_date": "date"}
_STORED_DELIVERIES_SCHEMA = {**schemas.CONFIRMED_DELIVERIES, "utc_date": "date"}
_ARCHIVED_EVENTS_SCHEMA = {**schemas.VESSEL_EVENTS_SCHEMA, "event_day": "string"}
_FAILED_TEST_SCHEMA = {"failed_test": "string"}
_REJECTED_EVENTS_SCHEMA = {
    **schemas.VESSEL_EVENTS_SCHEMA,
    "first_failed_rule": "string",
    "failed_rules": "int",
    "copies": "bigint",
    "recovered": "boolean",
}


class Warehouse:
    """All tables under one root folder. Creating an instance performs no I/O."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        table = self.table

        self.feed_ledger = table("raw/feed_ledger", CLASSIFIED_LINES_SCHEMA)
        self.raw_events = table("raw/vessel_events", schemas.VESSEL_EVENTS_SCHEMA)
        self.archive = PublishedFolder(
            spark,
            f"{self.folder}/raw/archive",
            _ARCHIVED_EVENTS_SCHEMA,
            partition="event_day",
        )
        self.ports = table("raw/ports", PORT_DIMENSION_SCHEMA, "port_code")
        self.alert_deliveries = table(
            "raw/alert_deliveries", schemas.ALERT_DELIVERIES_SCHEMA
        )

        self.staged_events = table(
            "staging/vessel_events",
            _STORED_EVENTS_SCHEMA,
            "event_id",
            partition="event_date",
            remembered=EVENT_STATE_COLUMNS,
        )

        self.visits = table(
            "marts/vessel_turnaround",
            _STORED_VISITS_SCHEMA,
            "arrival_event_id",
            partition="arrival_date",
            remembered=STAY_COLUMNS,
        )
        self.activity = table(
            "marts/hourly_activity", ACTIVITY_SCHEMA, "port_code", "hour"
        )
        self.scores = table(
            "marts/congestion_scores",
            _STORED_SCORES_SCHEMA,
            "port_code",
            "score_hour",
            partition="score_date",
            remembered=("congestion_score", "congestion_level", "active_vessels"),
        )
        self.score_basis = table("marts/score_basis", SCORE_BASIS_SCHEMA)
        self.alert_log = table("marts/alert_log", schemas.ALERT_LOG_SCHEMA, "alert_id")
        self.test_results = table("marts/test_results", TEST_RESULTS_SCHEMA)
        self.outbox = PublishedFolder(
            spark, f"{self.folder}/outbox", schemas.ALERT_OUTBOX, file_format="json"
        )

        self.level_history = table(
            "snapshots/congestion_levels",
            schemas.LEVEL_HISTORY,
            "port_code",
            "valid_from",
        )

        self.hourly_counts = table(
            "live/hourly_counts",
            _STORED_COUNTS_SCHEMA,
            "port_code",
            "event_hour_start",
            "utc_date",
            partition="utc_date",
        )
        self.early_reports = table(
            "live/early_reports", {**schemas.MOVEMENT_EVENTS, "hour_end_us": "bigint"}
        )
        self.closed_hours = table("live/closed_hours", schemas.HOURLY_COUNTS)
        self.vessel_status = table(
            "live/vessel_status", schemas.VESSEL_STATUS, "imo_number"
        )
        self.confirmed_deliveries = table(
            "live/confirmed_deliveries", _STORED_DELIVERIES_SCHEMA, partition="utc_date"
        )

        self.refused_lines = table("quarantine/feed_lines", REJECTED_LINES_SCHEMA)
        self.refused_updates = table(
            "quarantine/port_updates",
            {**schemas.PORT_UPDATES_SCHEMA, "failed_rule": "string"},
        )
        self.rejected_reports = table("quarantine/raw_events", _REJECTED_EVENTS_SCHEMA)
        self.quarantined_events = table(
            "quarantine/staged_events", {**schemas.STAGED_EVENTS, **_FAILED_TEST_SCHEMA}
        )
        self.quarantined_visits = table(
            "quarantine/visits",
            {**schemas.VISITS, **_FAILED_TEST_SCHEMA},
            "arrival_event_id",
        )
        self.untimely_reports = table(
            "quarantine/untimely_reports",
            {**schemas.VESSEL_EVENTS_SCHEMA, "reason": "string"},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint folder, scoped to this application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(
        self, name: str, columns: schemas.Columns, *key: str, **table_options
    ) -> Table:
        """Return the table at a path relative to the warehouse root, forwarding `table_options` to `Table`."""
        return Table(self.spark, f"{self.folder}/{name}", columns, key, **table_options)

    def panel(self, name: str, columns: schemas.Columns) -> Table:
        """Return the table backing a dashboard panel."""
        return self.table(f"dashboard/{name}", columns)

    def tables(self) -> dict[str, Table | PublishedFolder]:
        """Return the warehouse's tables, keyed by attribute name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table | PublishedFolder)
        }

    def compact(self) -> None:
        """Compact the upserts and appends of every table."""
        for table in self.tables().values():
            if isinstance(table, Table):
                table.compact()

    def superseded_folders(self) -> list[str]:
        """List all folders no longer referenced by any table or panel."""
        panels = [
            self.panel(name, {})
            for name in StorageFolder(self.spark, self.folder).names("dashboard/*")
        ]
        return [
            folder
            for table in (*self.tables().values(), *panels)
            for folder in table.superseded_folders()
        ]

    def register_views(self) -> None:
        """Register the `score_to_level` SQL function and a temporary view of each table's current snapshot."""
        register_sql_functions(self.spark)
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
