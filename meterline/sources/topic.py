"""Streaming sources for the meter topic: a Kafka broker or Parquet files of its records."""

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas

# Maps Kafka source columns to their stored column names.
BROKER_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "msg_timestamp_type",
}

# Start from the earliest offset and tolerate expired offsets. Split a backlog into several micro-batches so that
# a failure does not lose all progress, and split skewed partitions across tasks.
BROKER_DEFAULTS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxOffsetsPerTrigger": "5000000000",
    "maxRecordsPerPartition": "1000000",
}

# By default Spark skips files a week older than the newest it has seen, such as those of a restored backlog.
_MAX_FILE_AGE = "3650000d"


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires ``spark-sql-kafka-0-10``; ``options`` are passed to the Kafka source."""
    subscription = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    return rename_kafka_columns(
        spark.readStream.load(
            format="kafka", **BROKER_DEFAULTS | subscription | options
        )
    )


def rename_kafka_columns(messages: DataFrame) -> DataFrame:
    """Select the Kafka source columns and rename them to their stored names."""
    return messages.select(*BROKER_COLUMNS).withColumnsRenamed(BROKER_COLUMNS)


def read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream records from a directory of Parquet files, oldest file first, regardless of file age."""
    reader = spark.readStream.schema(schemas.RECORDS_SCHEMA).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
