"""Approximate statistics from bounded-size sketches, and random sampling for audits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from meterline.functions.numbers import is_finite
from meterline.functions.times import DAY, HOUR, epoch_seconds, floor_to, is_valid_epoch
from meterline.operators.checks import check_by_rules
from meterline.operators.delivery import delay_ms
from meterline.operators.readings import timed
from meterline.operators.records import parse_distinct
from meterline.schemas import RECORD_ID, SERIES_KEYS
from meterline.sources.scratch import materialize

SUMMARY_SECONDS = 300

# A quantile's rank error is at most 1/5,000 of the row count.
QUANTILE_ACCURACY = 5_000

# 2**14 registers take 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14


def _aggregate_quantiles(
    grouped: GroupedData, column: str, quantiles: dict[str, float], *aggs: Column
) -> DataFrame:
    """Compute all quantiles from one sketch per group, returning one column per quantile."""
    sketch = percentile_approx(
        column, list(quantiles.values()), QUANTILE_ACCURACY
    ).alias("_quantiles")
    quantile_columns = {
        name: col("_quantiles")[index] for index, name in enumerate(quantiles)
    }
    return grouped.agg(*aggs, sketch).withColumns(quantile_columns).drop("_quantiles")


def estimate_value_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each series' finite values."""
    series = readings.filter(is_finite("value")).groupBy(*SERIES_KEYS)
    return _aggregate_quantiles(
        series,
        "value",
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
        count("*").alias("readings"),
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate measurement-to-arrival delay quantiles per five-minute window and overall (null ``window_start``)."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    window_start = floor_to(epoch_seconds("msg_timestamp"), SUMMARY_SECONDS)
    windows = (
        parse_distinct(records, "t_measurement")
        .filter(is_valid_epoch("t_measurement"))
        .select(window_start.alias("window_start"), delay_ms().alias("delay"))
        .rollup("window_start")
    )
    stats = _aggregate_quantiles(
        windows,
        "delay",
        quantiles,
        count("*").alias("records"),
        F.max("delay").alias("max_ms"),
    )
    return stats.select("window_start", "records", *quantiles, "max_ms")


def build_device_summaries(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of device IDs per five-minute window."""
    # Hash the IDs first because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64("device_id"), HLL_PRECISION)
    return (
        timed(readings)
        .dropna(subset="device_id")
        .groupBy(floor_to("t", SUMMARY_SECONDS).alias("summary_start"))
        .agg(count("*").alias("readings"), sketch.alias("sketch"))
    )


def estimate_active_devices(
    summaries: DataFrame, widths: Sequence[int] = (SUMMARY_SECONDS, HOUR, DAY)
) -> DataFrame:
    """Merge summaries into reading and distinct device counts per window. Widths must be multiples of five minutes."""
    width = col("window_seconds")
    return (
        summaries.withColumn("window_seconds", explode(lit(list(widths))))
        .groupBy(
            width, (floor(col("summary_start") / width) * width).alias("window_start")
        )
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
    )


def find_heavy_hitter_devices(readings: DataFrame, one_in: int = 100) -> DataFrame:
    """Find devices that account for at least ``1 / one_in`` of all readings, without shuffling by device.

    The first pass finds candidates with ``2 * one_in`` counters per task and has no false negatives. The second
    pass counts those candidates, with all other devices in a single group.
    """
    devices = readings.select("device_id").dropna()
    candidates = devices.freqItems(["device_id"], support=1 / (2 * one_in)).first()[0]
    candidate_id = when(col("device_id").isin(candidates), col("device_id"))
    counts = devices.groupBy(candidate_id.alias("device_id")).agg(
        count("*").alias("estimated_readings")
    )
    return (
        counts.withColumn(
            "total_readings", F.sum("estimated_readings").over(Window.partitionBy())
        )
        .dropna(subset="device_id")
        .filter(col("estimated_readings") * one_in >= col("total_readings"))
    )


def draw_audit_sample(
    records: DataFrame, rules: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` records per check outcome, each with its sampling ``weight``.

    Selecting the records with the lowest ID hashes makes the sample independent of row order and partitioning.
    Each task shuffles only its own lowest ``size`` records per outcome.
    """
    columns = [*RECORD_ID, *SERIES_KEYS, "value", "test_output"]
    checked = materialize(
        check_by_rules(parse_distinct(records), rules).select(*columns)
    )
    sample_window = Window.partitionBy("test_output").orderBy(
        xxhash64(lit(seed), *RECORD_ID), *RECORD_ID
    )
    sampled = checked.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    group_sizes = checked.groupBy("test_output").agg(count("*").alias("group_size"))
    weight = col("group_size") / least("group_size", lit(size))
    return sampled.join(group_sizes, "test_output").select(
        *columns, "group_size", weight.alias("weight")
    )
