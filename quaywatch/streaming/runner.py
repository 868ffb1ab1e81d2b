"""Helpers for reading a landing folder as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaywatch.schemas import Columns, to_ddl
from quaywatch.session import default_settings, is_local
from quaywatch.sources.table import Table
from quaywatch.warehouse import Warehouse

MAX_BYTES_PER_BATCH = 1 << 30

# Some streams keep state for every movement. Spark's default state store would hold all of it on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from a folder. `bytes_per_batch` limits batch size when processing a backlog."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(str(folder))


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start or resume a named streaming query, checkpointed in the warehouse.

    `every` is the trigger interval, such as "15 minutes"; with None, the query processes the available data
    and stops. Spark retries the last batch after a failure, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(
        stream_df.sparkSession, _get_state_store_config(stream_df.sparkSession)
    ):
        return writer.option(
            "checkpointLocation", f"{warehouse.folder}/checkpoints/{name}"
        ).start()


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, with one shuffle partition per core in local mode.

    Each shuffle partition has its own state store, so the default of 200 only adds overhead on one machine.
    """
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_STORE_CONFIG | (local_config if is_local(spark) else {})


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether the table has yet to commit this batch. Writers must pass `batch_id` as progress with the data."""
    last_batch_id = table.progress.get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} has seen batch {last_batch_id} but is offered {batch_id}; was the checkpoint lost?"
        )
    return batch_id > last_batch_id


def evaluate_and_discard(batch_df: DataFrame) -> None:
    """Evaluate a batch and discard the output. A stateful stream commits its state only when the batch is evaluated."""
    batch_df.write.format("noop").mode("append").save()
