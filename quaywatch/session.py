"""SparkSession helpers and tuned default configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

# None of these settings affect results, so jobs can also run in an externally created session.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run generates more classes than the default cache size of 100, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("quaywatch").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def release_memory(spark: SparkSession) -> None:
    """Release driver JVM memory held by completed queries, without affecting objects still in use.

    Spark cleans up a query's broadcasts and shuffle files only once they are garbage collected, and it triggers
    a GC only every 30 minutes. Until then, memory usage grows with each large step, even though little of it is live.
    """
    java = spark._jvm.java
    java.lang.System.gc()
    # Equivalent to `jcmd System.trim_native_heap`, which releases native memory. Not all JVMs support it.
    with suppress(Py4JError):
        mbean_name = spark._jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        trim_args = java.util.ArrayList(
            [mbean_name, "systemTrimNativeHeap", None, None]
        ).toArray()
        methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), trim_args
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running with a local master."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
