"""Reporting coverage metrics: duplicates, completeness, cadence and series status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    lpad,
    split,
    when,
)

from meterline.functions.names import normalize_name
from meterline.functions.numbers import is_finite, bit_mask
from meterline.functions.times import CADENCE_SECONDS, HOUR, floor_to
from meterline.operators.cleaning import is_gap
from meterline.operators.folds import following
from meterline.operators.medians import compute_exact_medians
from meterline.operators.readings import timed, usable, with_time
from meterline.operators.windows import SplitWindow
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

SLOTS_PER_HOUR = HOUR // CADENCE_SECONDS

# Ten minutes of slot occupancy fit in a single integer bitmask.
SLOTS_PER_MASK = 60
MASK_SECONDS = SLOTS_PER_MASK * CADENCE_SECONDS


def build_slot_masks(timed_readings: DataFrame) -> DataFrame:
    """Count ``readings`` and build a ``mask`` of occupied slots per series and ten-minute bucket (``mask_start``)."""
    slot_bit = bit_mask(floor(col("t") / CADENCE_SECONDS) % SLOTS_PER_MASK)
    grouped = timed_readings.groupBy(
        *SERIES_KEYS, floor_to("t", MASK_SECONDS).alias("mask_start")
    )
    return grouped.agg(count("*").alias("readings"), bit_or(slot_bit).alias("mask"))


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find duplicate timestamps within each series, setting ``is_conflict`` if their finite values differ."""
    finite_value = when(is_finite("value"), col("value"))
    return (
        timed(readings)
        .groupBy(*SERIES_KEYS, "t", finite_value.alias("value"))
        .count()
        .groupBy(*SERIES_KEYS, col("t").alias("t_measurement"))
        .agg(
            F.sum("count").alias("copies"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("copies") > 1)
        .withColumn("is_conflict", col("distinct_values") > 1)
    )


def compute_series_completeness(readings: DataFrame) -> DataFrame:
    """Compute each series' fraction of occupied slots and longest gap for every hour in which the fleet reported.

    Each series' expected hours are exploded from a single array, whose size is bounded by the calendar range.
    """
    masks = [
        F.max(when(col("mask_start") % HOUR == offset, col("mask")).otherwise(0))
        for offset in reversed(range(0, HOUR, MASK_SECONDS))
    ]
    # Concatenate an hour's masks into a bit string with one digit per slot; gaps are the runs of zeros.
    gaps = split(
        concat(*[lpad(F.bin(mask), SLOTS_PER_MASK, "0") for mask in masks]), "1+"
    )
    reported = materialize(
        build_slot_masks(usable(readings))
        .groupBy(*SERIES_KEYS, floor_to("mask_start", HOUR).alias("hour_start"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(bit_count("mask")).alias("occupied_slots"),
            length(array_max(gaps)).cast("long").alias("longest_hole"),
        )
    )
    hours = (
        reported.select("hour_start")
        .distinct()
        .agg(collect_list("hour_start"))
        .scalar()
    )
    expected = reported.select(*SERIES_KEYS).distinct().withColumn("hours", hours)
    return (
        expected.select(*SERIES_KEYS, explode("hours").alias("hour_start"))
        .unionByName(reported, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, "hour_start")
        .agg(
            F.max("readings").alias("readings"),
            F.max("occupied_slots").alias("occupied_slots"),
            (F.max("occupied_slots") / SLOTS_PER_HOUR).alias("completeness"),
            F.max("longest_hole").alias("longest_hole"),
        )
        .fillna(
            {
                "readings": 0,
                "occupied_slots": 0,
                "completeness": 0.0,
                "longest_hole": SLOTS_PER_HOUR,
            }
        )
    )


def cadence_profile(readings: DataFrame) -> DataFrame:
    """Summarize the steps between each series' distinct timestamps, counting gaps and those due to clock jitter."""
    time_window = SplitWindow.plan(readings, SERIES_KEYS, ["t"], timed)
    pairs = time_window.add(
        time_window.count_copies(timed(readings).select(*SERIES_KEYS, "t")),
        next=following("t"),
    )
    steps = pairs.withColumn("step", col("next") - col("t")).filter(col("step") > 0)
    has_gap = is_gap(col("t"), col("next"))
    gap_flags = {
        "gaps": has_gap.cast("int"),
        "jitter_gaps": (has_gap & (col("step") < 1.5 * CADENCE_SECONDS)).cast("int"),
    }
    # Steps sum to the series' time span, so a dense series has few distinct ones: once deduplicated, no split is needed.
    step_window = SplitWindow(
        SERIES_KEYS, ["step"], merges_copies=time_window.is_skewed
    )
    return compute_exact_medians(steps, step_window, gap_flags).select(
        *SERIES_KEYS,
        col("count").alias("step_count"),
        *[col(name).alias(f"{name}_step") for name in ("min", "median", "max")],
        *gap_flags,
    )


def series_roll_call(
    readings: DataFrame, rules: DataFrame, silent_after_seconds: int = 600
) -> DataFrame:
    """Assign a ``status`` to every series found in the readings or the rules.

    A series with a rule is active, silent or never_seen. A series without one is misspelt if its normalized
    names match those of a rule, and unknown otherwise.
    """
    observed = with_time(readings).select(
        *SERIES_KEYS, "t", lit(False).alias("has_rule")
    )
    series = materialize(
        observed.unionByName(
            rules.select(*SERIES_KEYS, lit(True).alias("has_rule")),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            count_if(~col("has_rule")).alias("readings"),
            F.max("t").alias("last_seen"),
            bool_or("has_rule").alias("has_rule"),
        )
    )
    normalized_keys = {f"tidy_{name}": normalize_name(name) for name in SERIES_KEYS}
    normalized = series.withColumns(normalized_keys)
    rule_keys = (
        normalized.filter("has_rule")
        .select(*normalized_keys, lit(True).alias("resembles_rule"))
        .distinct()
    )
    latest_timestamp = series.agg(F.max("last_seen")).scalar()
    status = (
        when(
            ~col("has_rule"),
            when(col("resembles_rule"), "misspelt").otherwise("unknown"),
        )
        .when(col("last_seen").isNull(), "never_seen")
        .when(latest_timestamp - col("last_seen") > silent_after_seconds, "silent")
        .otherwise("active")
    )
    return normalized.join(rule_keys, list(normalized_keys), "left").select(
        *SERIES_KEYS, "readings", "last_seen", status.alias("status")
    )
