"""Materialization and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quaywatch.session import default_settings, is_local
from quaywatch.sources.folders import StorageFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quaywatch-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in the shared checkpoint directory, to be deleted when the application exits."""
    return StorageFolder(spark, _get_checkpoint_dir(spark)).make_temporary(
        f"quaywatch-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage.

    Use this for results that outlive the function that created them. Unlike `checkpoint()`, Parquet
    preserves column pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files on context exit, so they do not accumulate across micro-batches.

    Use this when one plan references a DataFrame several times, such as a lookup's filter. With caching,
    Spark would hold the full lineage and a broadcast per reference; with files, it reuses one broadcast.
    """
    spark = rows.sparkSession
    with StorageFolder(spark, _get_checkpoint_dir(spark)).temporary(
        "quaywatch-rows"
    ) as folder:
        yield _write_and_reload(rows, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on context exit. Partitions on lost executors are recomputed.

    Eager evaluation gives Spark accurate size statistics for planning joins inside the context.
    """
    # Let AQE coalesce partitions; otherwise even a small cached DataFrame keeps all its shuffle partitions.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
