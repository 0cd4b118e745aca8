"""Base transformations shared by all analyses: timestamped readings, usable readings and 10-second slots.

A *series* is an exact (device_id, signal_name) pair, including nulls. A *slot* is a reading's timestamp
rounded down to a multiple of ten seconds.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, count, lead, lit

from meterline.functions.numbers import is_finite, integer_divide
from meterline.functions.times import (
    CADENCE_SECONDS,
    floor_to,
    is_valid_epoch,
    parse_epoch,
    parse_valid_epoch,
)
from meterline.operators.rows import repeat, with_expensive_column
from meterline.schemas import SERIES_KEYS


def with_time(readings: DataFrame) -> DataFrame:
    """Add ``t``, the measurement time in epoch seconds, or null if it is missing or invalid."""
    return readings.withColumn("t", parse_valid_epoch("t_measurement"))


def timed(readings: DataFrame) -> DataFrame:
    """Return the readings with a valid timestamp ``t``, regardless of their value."""
    return with_expensive_column(readings, "t", parse_epoch("t_measurement")).filter(
        is_valid_epoch("t")
    )


def usable(readings: DataFrame) -> DataFrame:
    """Return the readings with a valid timestamp ``t`` and a finite value."""
    return timed(readings.filter(is_finite("value")))


def slot_window(slot_col: str = "slot") -> WindowSpec:
    """Return a time-ordered window per series, for rows aggregated to slots or to a coarser grid.

    Aggregation starts before the shuffle and leaves at most 8,640 rows per series per day, however dense the
    input, so this window is not skewed. Use a ``SplitWindow`` for unaggregated readings.
    """
    return Window.partitionBy(*SERIES_KEYS).orderBy(slot_col)


def compute_slot_means(readings: DataFrame) -> DataFrame:
    """Compute the mean ``value`` and the number of ``readings`` per series and occupied ``slot``."""
    grouped = usable(readings).groupBy(
        *SERIES_KEYS, floor_to("t", CADENCE_SECONDS).alias("slot")
    )
    return grouped.agg(avg("value").alias("value"), count("*").alias("readings"))


def compute_slot_steps(readings: DataFrame) -> DataFrame:
    """Aggregate readings to slots and add the next occupied slot's value and distance."""
    return with_steps(compute_slot_means(readings))


def with_steps(slots: DataFrame) -> DataFrame:
    """Add ``next_value``, the value of the series' next occupied slot, and ``steps``, the distance to it in slots.

    The last slot of a series has one step and a null next value.
    """
    seconds_to_next = lead("slot").over(slot_window()) - col("slot")
    return slots.withColumns(
        {
            "next_value": lead("value").over(slot_window()),
            "steps": coalesce(integer_divide(seconds_to_next, CADENCE_SECONDS), lit(1)),
        }
    )


def explode_slot_grid(slots: DataFrame) -> DataFrame:
    """Explode each occupied slot into ``steps`` rows: ``step`` 0 is the slot itself, the rest are the gap after it."""
    return repeat(slots, "steps", "step").withColumn(
        "slot", col("slot") + col("step") * CADENCE_SECONDS
    )
