"""Jobs that load readings into tables and write rejected input to separate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_micros, when, xxhash64

from meterline.functions.times import parse_valid_epoch, to_micros, utc_date
from meterline.operators.readings import with_time
from meterline.operators.records import with_rejection_reason
from meterline.plans.reconcile import require_same_records
from meterline.schemas import READING_FIELDS, RECORD_ID, SERIES_KEYS
from meterline.session import configured
from meterline.sources.scratch import cached, materialize
from meterline.sources.uploads import (
    SMALL_FILE_SETTINGS,
    find_empty_files,
    list_files,
    parse_csv_files,
    parse_json_files,
    read_files,
)

TYPED_READINGS_SCHEMA = (
    "measured_day date, measured_at timestamp, reported_at timestamp, "
    "device_id string, signal_name string, value float"
)


def store_by_day(
    readings: DataFrame, table_dir: str, load_name: str | None = None
) -> None:
    """Write flat readings with typed timestamps, partitioned by UTC day, using dynamic partition overwrite.

    Readings without a valid time are partitioned by ``load_name`` and only overwritten by a load of the same name.
    The default name is a hash of the days in the load, or of its rows if none has a valid time.
    """
    typed_readings = with_time(readings).select(
        utc_date("t").alias("measured_day"),
        timestamp_micros(to_micros("t")).alias("measured_at"),
        timestamp_micros(to_micros(parse_valid_epoch("t_report"))).alias("reported_at"),
        *SERIES_KEYS,
        col("value").cast("float"),
    )
    load_partition = when(
        col("measured_day").isNull(),
        f"of-{load_name or _derive_load_name(typed_readings)}",
    ).otherwise("latest")
    writer = typed_readings.withColumn("load", load_partition).write.partitionBy(
        "measured_day", "load"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table_dir, mode="overwrite"
    )


def _derive_load_name(readings: DataFrame) -> str:
    def checksum(*columns: str, where: Column) -> Column:
        return F.sum(when(where, xxhash64(*columns).cast("decimal(20)")))

    has_day = col("measured_day").isNotNull()
    days = readings.groupBy("measured_day").agg(
        checksum(*readings.columns, where=~has_day).alias("rows")
    )
    return str(
        days.agg(
            coalesce(checksum("measured_day", where=has_day), F.max("rows"))
        ).first()[0]
    )


def read_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table written by ``store_by_day``. Filters on ``measured_day`` use partition pruning."""
    stored = spark.read.schema(TYPED_READINGS_SCHEMA).parquet(table_dir)
    return stored.select("measured_day", *stored.drop("measured_day", "load").columns)


def quarantine(records: DataFrame, accepted_dir: str, quarantine_dir: str) -> None:
    """Write complete readings to the accepted table and quarantine the rest with their payload and reason."""
    spark = records.sparkSession
    validated = materialize(with_rejection_reason(records))
    is_complete = col("reason").isNull()
    validated.filter(is_complete).select(*RECORD_ID, *READING_FIELDS).write.parquet(
        accepted_dir, mode="overwrite"
    )
    validated.filter(~is_complete).select(
        *RECORD_ID, "reason", "payload"
    ).write.parquet(quarantine_dir, mode="overwrite")
    ids = records.select(*RECORD_ID)
    require_same_records(
        ids.distinct(),
        spark.read.schema(ids.schema).parquet(accepted_dir, quarantine_dir),
    )


def load_json_folder(
    spark: SparkSession, folder: str, readings_dir: str, rejected_dir: str
) -> None:
    """Load readings from a folder of JSON files and list incomplete files in ``rejected_dir``."""
    files = list_files(spark, folder, "json")
    with configured(spark, SMALL_FILE_SETTINGS), cached(
        parse_json_files(read_files(files))
    ) as rows:
        readings = rows.filter(~col("rejected")).select(
            "file_id", "element_no", *READING_FIELDS
        )
        rejected = (
            rows.filter("rejected")
            .select("file_id", "file_name")
            .union(find_empty_files(files))
        )
        readings.write.parquet(readings_dir, mode="overwrite")
        rejected.hint("rebalance").write.parquet(rejected_dir, mode="overwrite")


def load_csv_folder(
    spark: SparkSession, folder: str, readings_dir: str, rejected_dir: str
) -> None:
    """Load readings from a folder of CSV files and write lines without exactly five fields to ``rejected_dir``."""
    files = list_files(spark, folder, "csv")
    with configured(spark, SMALL_FILE_SETTINGS), cached(
        parse_csv_files(read_files(files))
    ) as rows:
        readings = rows.filter(~col("rejected")).select("file_id", *READING_FIELDS)
        rejected = rows.filter("rejected").select(
            "file_id", "file_name", "line_no", "line"
        )
        readings.write.parquet(readings_dir, mode="overwrite")
        rejected.hint("rebalance").write.parquet(rejected_dir, mode="overwrite")
