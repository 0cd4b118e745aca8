"""Partition sizing for inputs that are small on disk but expensive to parse or large in memory."""

import re

from pyspark.sql import DataFrame, SparkSession

from meterline.session import TASK_BYTES_KEY, get_setting, get_shuffle_partitions

MAX_TASKS_PER_SPLIT = 8

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Gap filling multiplies the row count, so shuffles start with more partitions than the scan has tasks.
_PARTITIONS_PER_TASK = 2


def limit_task_size(spark: SparkSession, table_bytes: int) -> None:
    """Cap partition sizes so that the task count scales with table size. No-op if the table fits in one task.

    A reading takes about 13 bytes in Parquet and over 100 in an aggregation or sort, so default-sized tasks need
    gigabytes of memory. The limits stay set on the session because queries run lazily. Stricter existing limits are kept.
    """
    max_task_bytes = get_setting(spark, TASK_BYTES_KEY)
    if table_bytes <= max_task_bytes:
        return
    for key in (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_BYTES_KEY):
        if _parse_byte_size(spark.conf.get(key)) > max_task_bytes:
            spark.conf.set(key, max_task_bytes)
    num_partitions = _PARTITIONS_PER_TASK * table_bytes // max_task_bytes
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, num_partitions)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64MB``, ``16m`` or ``4096``, to bytes."""
    digits, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(digits) * 1024 ** ["", *"kmgtp"].index(unit)


def repartition_small_scan(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a source DataFrame to increase parallelism if its scan would leave most cores idle.

    Large tables already have more splits than the cluster has cores and are returned unchanged. A streaming
    DataFrame has no split count, so pass a batch ``scan`` of the same files.
    """
    num_splits = (df if scan is None else scan).rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_splits * MAX_TASKS_PER_SPLIT))
        if 0 < 2 * num_splits < num_cores
        else df
    )
