"""Energy metrics for billing and grid planning."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from meterline.functions.columns import coalesce_zero
from meterline.functions.numbers import midpoint, integer_divide
from meterline.functions.times import (
    CADENCE_SECONDS,
    DAY,
    MINUTE,
    QUARTER_HOUR,
    floor_to,
)
from meterline.operators.folds import previous
from meterline.operators.joins import join_null_safe
from meterline.operators.readings import compute_slot_steps, slot_window, usable
from meterline.operators.rows import replicate_rows
from meterline.operators.windows import COPIES_COLUMN, SplitWindow
from meterline.schemas import EXPORT_SIGNAL, IMPORT_SIGNAL, SERIES_KEYS
from meterline.sources.scratch import materialize

# Sums within this tolerance count as equal, so floating-point summation order does not decide the earliest peak.
PEAK_TOLERANCE = 1e-6


def quarter_hour_energy(readings: DataFrame) -> DataFrame:
    """Compute energy per series and quarter hour, reporting measured and estimated amounts separately.

    Empty slots are estimated as the midpoint of the values around their gap. They are counted rather than
    generated: a gap produces one row for each quarter hour it overlaps.
    """
    slot = col("slot")
    quarter = col("quarter_start")
    gap_end = slot + col("steps") * CADENCE_SECONDS
    overlapping_quarters = sequence(
        floor_to(slot, QUARTER_HOUR), gap_end - 1, lit(QUARTER_HOUR)
    )
    overlap = least(gap_end, quarter + QUARTER_HOUR) - greatest(
        slot + CADENCE_SECONDS, quarter
    )
    empty_slots = integer_divide(overlap, CADENCE_SECONDS)
    slot_in_quarter = quarter <= slot
    return (
        compute_slot_steps(readings)
        .withColumn("quarter_start", explode(overlapping_quarters))
        .groupBy(*SERIES_KEYS, quarter)
        .agg(
            count_if(slot_in_quarter).alias("measured_slots"),
            F.sum(empty_slots).alias("estimated_slots"),
            coalesce_zero(F.sum(when(slot_in_quarter, col("value")))).alias(
                "measured_energy"
            ),
            coalesce_zero(F.sum(empty_slots * midpoint("value", "next_value"))).alias(
                "estimated_energy"
            ),
        )
        .withColumn("total_energy", col("measured_energy") + col("estimated_energy"))
    )


def _fill_nearby_slots(readings: DataFrame, radius: int) -> DataFrame:
    """Return the ``measured`` slots, plus empty slots within ``radius`` slots of one, filled with the gap midpoint."""
    step, steps = col("step"), col("steps")
    count = least(steps, lit(2 * radius + 1))
    return replicate_rows(compute_slot_steps(readings), count, "step").select(
        *SERIES_KEYS,
        (
            col("slot")
            + when(step <= radius, step).otherwise(step + steps - count)
            * CADENCE_SECONDS
        ).alias("slot"),
        when(step == 0, col("value"))
        .otherwise(midpoint("value", "next_value"))
        .alias("value"),
        (step == 0).alias("measured"),
    )


def peak_demand(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """Find the sliding window of ``minutes`` with the highest energy in each series, taking the earliest on ties.

    All windows inside a gap have the same sum, so the middle of a long gap is skipped. Windows are built from
    one-minute sums, since differences of running totals would lose precision everywhere after one huge value.
    """
    slots_per_minute = MINUTE // CADENCE_SECONDS
    window_slots = minutes * slots_per_minute
    window = slot_window()
    slot_columns = {
        "minute_energy": F.sum("value").over(
            window.rowsBetween(0, slots_per_minute - 1)
        ),
        "measured_so_far": count_if("measured").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    energy = reduce(
        operator.add,
        [
            lead("minute_energy", k * slots_per_minute).over(window)
            for k in range(minutes)
        ],
    )
    measured_before = col("measured_so_far") - col("measured").cast("long")
    measured_slots = (
        lead("measured_so_far", window_slots - 1).over(window) - measured_before
    )
    return (
        _fill_nearby_slots(readings, window_slots)
        .withColumns(slot_columns)
        .select(
            *SERIES_KEYS,
            "slot",
            energy.alias("energy"),
            measured_slots.alias("measured_slots"),
        )
        .filter(col("measured_slots").isNotNull())
        .withColumn(
            "peak_energy", F.max("energy").over(Window.partitionBy(*SERIES_KEYS))
        )
        .filter(col("energy") >= col("peak_energy") - PEAK_TOLERANCE)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("slot").alias("peak_start"),
            F.max("peak_energy").alias("peak_energy"),
            min_by("measured_slots", "slot").alias("measured_slots"),
        )
    )


def find_coincident_peaks(readings: DataFrame) -> DataFrame:
    """Return each series' ``energy`` and ``share`` in its signal's daily fleet-wide peak quarter hour.

    Grid costs are allocated by this share rather than by a meter's own peak. Ties go to the earliest peak.
    """
    energy = col("total_energy").alias("energy")
    quarters = materialize(
        quarter_hour_energy(readings).select(*SERIES_KEYS, "quarter_start", energy)
    )
    daily_window = Window.partitionBy("signal_name", floor_to("quarter_start", DAY))
    is_near_peak = (
        col("fleet_energy") >= F.max("fleet_energy").over(daily_window) - PEAK_TOLERANCE
    )
    peaks = (
        quarters.groupBy("signal_name", "quarter_start")
        .agg(F.sum("energy").alias("fleet_energy"))
        .withColumn("peak_start", when(is_near_peak, col("quarter_start")))
        .withColumn("peak_start", F.min("peak_start").over(daily_window))
        .filter(col("quarter_start") == col("peak_start"))
    )
    return join_null_safe(
        quarters, materialize(peaks), ["signal_name", "quarter_start"]
    ).select(
        *SERIES_KEYS,
        "peak_start",
        "energy",
        "fleet_energy",
        try_divide("energy", "fleet_energy").alias("share"),
    )


def _select_imports_and_exports(readings: DataFrame) -> DataFrame:
    """Select imports with their ``t_measurement`` string, and exports with ``export_t`` and ``export_value``."""
    is_import = col("signal_name") == IMPORT_SIGNAL
    return (
        usable(readings)
        .filter(
            col("device_id").isNotNull()
            & col("signal_name").isin(IMPORT_SIGNAL, EXPORT_SIGNAL)
        )
        .select(
            "device_id",
            "t",
            is_import.alias("is_import"),
            "value",
            when(is_import, col("t_measurement")).alias("t_measurement"),
            *[
                when(~is_import, col(name)).alias(f"export_{name}")
                for name in ("t", "value")
            ],
        )
    )


def compute_net_export_asof(
    readings: DataFrame, max_age_seconds: float = 30
) -> DataFrame:
    """Compute net export for each import reading from the meter's latest export within ``max_age_seconds``.

    The as-of join uses a window to avoid generating row pairs: both signals are sorted together by time, with
    ties ordered exports first and then by value, and each import takes the preceding export.
    """
    window = SplitWindow.plan(
        readings,
        ["device_id"],
        ["t", "is_import", "value"],
        _select_imports_and_exports,
    )
    flows = window.count_copies(_select_imports_and_exports(readings))
    matched = window.add(
        flows, partner_t=previous("export_t"), partner_value=previous("export_value")
    )
    age = col("t") - col("partner_t")
    export_value = when(age <= max_age_seconds, col("partner_value"))
    imports = matched.filter("is_import").select(
        "device_id",
        "t_measurement",
        col("value").alias("import_value"),
        export_value.alias("export_value"),
        when(age <= max_age_seconds, age).alias("export_age"),
        (export_value.cast("double") - col("value").cast("double")).alias("net_export"),
        COPIES_COLUMN,
    )
    return window.restore_copies(imports)


def compute_fleet_load_curve(readings: DataFrame, hold_minutes: int = 5) -> DataFrame:
    """Sum the mean levels of all series per signal and minute, forward-filling each for up to ``hold_minutes``."""
    minutes_to_next = integer_divide(
        lead("reported").over(slot_window("reported")) - col("reported"), MINUTE
    )
    levels = (
        usable(readings)
        .groupBy(*SERIES_KEYS, floor_to("t", MINUTE).alias("reported"))
        .agg(avg("value").alias("level"))
        .withColumn("lasts", least(minutes_to_next, lit(hold_minutes + 1)))
    )
    curve = materialize(
        replicate_rows(levels, "lasts", "age")
        .groupBy(
            "signal_name", (col("reported") + col("age") * MINUTE).alias("minute_start")
        )
        .agg(
            count_if(col("age") == 0).alias("reporting_series"),
            count_if(col("age") > 0).alias("held_series"),
            F.sum("level").alias("total_level"),
        )
    )
    last_minute = (
        curve.filter(col("reporting_series") > 0).agg(F.max("minute_start")).scalar()
    )
    return curve.filter(col("minute_start") <= last_minute)
