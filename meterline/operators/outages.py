"""Detection of fleet-wide outages, single-device outages and devices with shared outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lead,
    length,
    lit,
    struct,
    when,
)

from meterline.functions.columns import coalesce_zero
from meterline.functions.times import CADENCE_SECONDS, MINUTE, floor_to
from meterline.operators.components import connected_components
from meterline.operators.coverage import SLOTS_PER_MASK, build_slot_masks
from meterline.operators.folds import before, following, previous
from meterline.operators.joins import look_up
from meterline.operators.readings import slot_window, timed
from meterline.operators.rows import replicate_rows
from meterline.operators.windows import SplitWindow
from meterline.sources.scratch import materialize


def _count_series_per_slot(readings: DataFrame) -> DataFrame:
    """Count the series that are ``present``, ``starting`` and ``ending`` in each occupied slot."""
    series_window = slot_window("mask_start")
    mask = col("mask")
    bit_index = col("place")
    lowest_bit = bit_count(mask.bitwiseXOR(mask - 1)) - 1
    highest_bit = length(F.bin(mask)) - 1
    masks = build_slot_masks(timed(readings)).withColumns(
        {
            "first_place": when(lag(mask).over(series_window).isNull(), lowest_bit),
            "last_place": when(lead(mask).over(series_window).isNull(), highest_bit),
        }
    )
    return (
        replicate_rows(masks, lit(SLOTS_PER_MASK), "place")
        .filter(bit_get(mask, bit_index.cast("int")) == 1)
        .groupBy((col("mask_start") + bit_index * CADENCE_SECONDS).alias("slot"))
        .agg(
            count("*").alias("present"),
            count_if(bit_index == col("first_place")).alias("starting"),
            count_if(bit_index == col("last_place")).alias("ending"),
        )
    )


def find_fleet_outages(readings: DataFrame, threshold_divisor: int = 10) -> DataFrame:
    """Find periods in which fewer than ``1 / threshold_divisor`` of the expected series are present.

    A series is expected from its first slot to its last, so a running sum of starts and ends gives the expected
    count without generating empty slots. Each occupied slot yields two intervals: itself and the gap after it.
    """
    slot_counts = materialize(
        _count_series_per_slot(readings).withColumn(
            "change", col("starting") - col("ending")
        )
    )
    fleet_window = SplitWindow.plan(slot_counts, [], ["slot"])
    slots = fleet_window.add(
        slot_counts, carried=before(F.sum, "change"), next=following("slot")
    )
    expected = coalesce_zero("carried") + col("starting")
    slot_end = col("slot") + CADENCE_SECONDS

    def build_interval(
        start: Column, end: Column, expected: Column, present: Column
    ) -> Column:
        missing = (expected - present) * floor((end - start) / CADENCE_SECONDS)
        is_down = present * threshold_divisor < expected
        return struct(
            start.alias("slot"),
            end.alias("end"),
            is_down.alias("is_down"),
            missing.alias("missing"),
        )

    slot_interval = build_interval(col("slot"), slot_end, expected, col("present"))
    gap_interval = build_interval(
        slot_end, col("next"), expected - col("ending"), lit(0)
    )
    intervals = slots.select(inline(array(slot_interval, gap_interval))).filter(
        col("end") > col("slot")
    )
    # Gaps and islands: all intervals of an outage share the same preceding uptime interval.
    intervals = intervals.withColumn("up_end", when(~col("is_down"), col("end")))
    return (
        fleet_window.add(intervals, up_until=previous("up_end"))
        .filter("is_down")
        .groupBy("up_until")
        .agg(
            F.min("slot").alias("outage_start"),
            F.max("end").alias("outage_end"),
            F.sum("missing").alias("missing_readings"),
        )
        .drop("up_until")
    )


def find_device_outages(readings: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in which a device has no readings on any signal.

    ``start`` and ``end`` are the reading times on either side of the gap. Such a gap cannot fit inside a time
    bucket of ``threshold_seconds``, so each bucket is pre-aggregated to its first and last timestamp.
    """
    buckets = (
        timed(readings)
        .filter(col("device_id").isNotNull())
        .groupBy("device_id", floor_to("t", threshold_seconds).alias("slot"))
        .agg(F.min("t").alias("first"), F.max("t").alias("start"))
    )
    gaps = buckets.withColumn(
        "end", lead("first").over(Window.partitionBy("device_id").orderBy("slot"))
    )
    return gaps.filter(col("end") - col("start") > threshold_seconds).select(
        "device_id", "start", "end"
    )


def outage_groups(readings: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Group devices that are linked, directly or transitively, by outages with the same start and end minute.

    Devices that share an outage each get an edge to their minimum device ID, which gives the same components as
    linking all pairs. One outage or group can span the whole fleet, so the joins on those keys are salted.
    """
    minute_keys = {name: floor(col(name) / MINUTE) for name in ("start", "end")}
    outages = materialize(
        find_device_outages(readings, threshold_seconds).withColumns(minute_keys)
    )
    min_device_ids = outages.groupBy(*minute_keys).agg(
        F.min("device_id").alias("least")
    )
    components = connected_components(
        look_up(outages, min_device_ids, list(minute_keys)).select("device_id", "least")
    )
    devices = (
        outages.groupBy("device_id")
        .agg(count("*").alias("outages"))
        .join(components.toDF("device_id", "root"), "device_id", "left")
        .withColumn("group_id", coalesce("root", "device_id"))
    )
    non_root_counts = components.groupBy(col("root").alias("group_id")).count()
    devices_with_counts = look_up(devices, non_root_counts, ["group_id"])
    return devices_with_counts.select(
        "device_id",
        "outages",
        "group_id",
        (coalesce_zero("count") + 1).alias("group_size"),
    )
