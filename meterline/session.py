"""SparkSession setup for command-line runs, and the session settings used by the library."""

import gc
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Minimum and maximum rows of a single series per task, and the broadcast size threshold for lookup tables.
MIN_PIECE_ROWS_KEY = "spark.meterline.minPieceRows"
MAX_PIECE_ROWS_KEY = "spark.meterline.maxPieceRows"
BROADCAST_BYTES_KEY = "spark.meterline.broadcastBytes"
# Maximum compressed bytes per task for file scans and shuffle reads of the fleet's tables.
TASK_BYTES_KEY = "spark.meterline.taskBytes"

_DEFAULTS = {
    MIN_PIECE_ROWS_KEY: 50_000,
    MAX_PIECE_ROWS_KEY: 250_000,
    BROADCAST_BYTES_KEY: 64 * 2**20,
    TASK_BYTES_KEY: 8 * 2**20,
}

# Settings that must be configured before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Incremental jobs run the same few dozen plans for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that apply unless overridden by the cluster or the caller.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "meterline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, resources and connector packages come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    for key, value in _PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def release_memory(spark: SparkSession) -> None:
    """Release driver JVM memory left over from completed steps to the operating system.

    Spark only cleans up broadcasts after garbage collection, and the native allocator retains memory freed by the JIT
    compilers. In a job with hundreds of query plans, these add up to hundreds of megabytes.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()
    # Not every JVM supports this command.
    with suppress(Py4JJavaError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def _run_diagnostic_command(spark: SparkSession, command: str) -> str:
    """Run a ``jcmd`` command through the MBeanServer interface, since its implementation class is inaccessible."""
    jvm = spark._jvm
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, invoke_method.getParameterCount()
    )
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    return invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library tuning setting. These affect how work is distributed but never change exact results."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
