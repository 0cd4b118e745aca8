"""Approximate aggregations and audit sampling."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import estimates
from meterline.plans.summaries import read_active_devices, store_device_summaries
from meterline.sources import dataset
from meterline.sources.scratch import create_scratch_folder


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper quantiles of each series' values.

    The 1st and 99th percentiles show whether a series' range limits fit its observed values. Each quantile is an
    actual value from the series, with a relative rank error of at most 0.001.
    """
    return estimates.estimate_value_quantiles(dataset.readings(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from measurement to arrival.

    These show how close the feed is to real time. There is one row per five-minute arrival window, plus an overall
    row with a null ``window_start``. A meter clock that is ahead produces negative delays.
    """
    return estimates.estimate_delay_quantiles(dataset.records_to_parse(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active meters per five minutes, hour and day from stored sketches.

    Distinct counts are not additive, but sketches can be merged, so rollups need no second pass over the
    readings. ``devices`` has a standard error of about 1%.
    """
    summaries_dir = create_scratch_folder(spark) / "summaries"
    store_device_summaries(dataset.readings(spark, data_dir), summaries_dir)
    return read_active_devices(spark, summaries_dir)


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: device IDs that account for at least 1% of all readings.

    Such an ID is usually a factory default shared by many meters, and it is a hot key in every other job.
    """
    return estimates.find_heavy_hitter_devices(dataset.readings(spark, data_dir))


APPROX_CHATTY_DEVICES_SQL = """
SELECT device_id, count(*) AS estimated_readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM meter_readings WHERE device_id IS NOT NULL GROUP BY device_id QUALIFY 100 * estimated_readings >= total_readings
"""


def sample_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 100 records per validation outcome.

    Stratifying by outcome ensures that rare failures are reviewed as well as common ones. ``weight`` is the number
    of records that a sampled row represents.
    """
    return estimates.draw_audit_sample(
        dataset.records_to_parse(spark, data_dir), dataset.rules(spark, data_dir)
    )
