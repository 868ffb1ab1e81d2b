"""The six input tables, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quaywatch import schemas


@dataclass
class Inputs:
    """Reads tables stored at `<folder>/<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: schemas.Columns) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            self.path(table_name)
        )

    @cached_property
    def vessel_events(self) -> DataFrame:
        """Raw arrival and departure events, including duplicates, corrections and invalid records."""
        return self._read("vessel_events", schemas.VESSEL_EVENTS_SCHEMA)

    @cached_property
    def event_feed(self) -> DataFrame:
        """JSON messages that have been received but not yet ingested."""
        return self._read("event_feed", schemas.EVENT_FEED_SCHEMA)

    @cached_property
    def ports(self) -> DataFrame:
        """The port dimension table. It grows over time, so no job applies a broadcast hint to it."""
        return self._read("ports", schemas.PORTS_SCHEMA)

    @cached_property
    def port_updates(self) -> DataFrame:
        """Full-row updates to the port dimension table."""
        return self._read("port_updates", schemas.PORT_UPDATES_SCHEMA)

    @cached_property
    def alert_log(self) -> DataFrame:
        """The alerts raised so far."""
        return self._read("alert_log", schemas.ALERT_LOG_SCHEMA)

    @cached_property
    def alert_deliveries(self) -> DataFrame:
        """Receipts for alert delivery attempts."""
        return self._read("alert_deliveries", schemas.ALERT_DELIVERIES_SCHEMA)
