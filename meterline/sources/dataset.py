"""Readers for the fleet's input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.sources.folders import Folder
from meterline.sources.splits import limit_task_size, repartition_small_scan
from meterline.sources.topic import read_file_stream

TABLE_SCHEMAS = {
    "meter_readings": schemas.READINGS_SCHEMA,
    "meter_records": schemas.RECORDS_SCHEMA,
    "range_rules": schemas.RANGE_RULES_SCHEMA,
    "reading_files": schemas.UPLOADS_SCHEMA,
    "process_logs": schemas.RUN_LOG_SCHEMA,
    "meter_inspections": schemas.INSPECTIONS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    limit_task_size(spark, Folder(spark, path).size())
    return df


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat readings table."""
    return _read_table(spark, data_dir, "meter_readings")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter topic's records."""
    return _read_table(spark, data_dir, "meter_records")


def records_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``records``, repartitioned to parallelize payload parsing."""
    return repartition_small_scan(records(spark, data_dir))


def rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the range limits and fill strategies for each series."""
    return _read_table(spark, data_dir, "range_rules")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded meter data files, one file per row."""
    return repartition_small_scan(_read_table(spark, data_dir, "reading_files"))


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of previous ingestion and processing runs."""
    return _read_table(spark, data_dir, "process_logs")


def inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results of on-site meter inspections."""
    return _read_table(spark, data_dir, "meter_inspections")


def record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter topic's records as a stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches a file or directory.
    return read_file_stream(
        spark, re.sub(r"[^/]+$", r"{\g<0>}", table_path(data_dir, "meter_records"))
    )


def repartitioned_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``record_stream``, repartitioned to parallelize payload parsing."""
    return repartition_small_scan(
        record_stream(spark, data_dir), scan=records(spark, data_dir)
    )
