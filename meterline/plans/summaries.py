"""A small table of sketches for estimating distinct meter counts without rescanning the readings."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.estimates import (
    estimate_active_devices,
    build_device_summaries,
)
from meterline.sources.table import Table


def store_device_summaries(
    readings: DataFrame, summaries_dir: str, load_id: int | None = None
) -> None:
    """Append five-minute summaries of new readings. Idempotent when ``load_id`` is given.

    Summaries of the same window from different loads are merged at read time.
    """
    Table(readings.sparkSession, summaries_dir).append(
        build_device_summaries(readings), load_id
    )


def read_active_devices(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """Return reading counts and estimated active meter counts per five-minute window, hour and day."""
    return estimate_active_devices(Table(spark, summaries_dir).read())
