"""Numeric column expressions for meter values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    call_function,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    typeof,
    when,
)

from meterline.functions.columns import as_column, bind_once


def parse_number(value: Column | str, number_type: str = "double") -> Column:
    """A decimal text, NaN or an infinity as a number, and any other text as null. A number stays what it is.

    A cast alone also accepts Java's literals, such as ``12f``, ``1d`` and ``0x1p3``.
    """
    value = as_column(value)
    is_java_literal = (typeof(value) == "string") & value.cast("string").rlike(
        "[xXdDfF](?<![nN].)"
    )
    return when(~is_java_literal, value.try_cast(number_type))


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", as_column(dividend), lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the inclusive range from ``low`` to ``high``. Null becomes ``high``."""
    return greatest(lit(low), least(lit(high), value))


def midpoint(left: Column | str, right: Column | str) -> Column:
    """Return the mean of two values in double precision, or null if either is null."""
    return (as_column(left).cast("double") + as_column(right).cast("double")) / 2


def interpolate(left: Column | str, right: Column | str, fraction: Column) -> Column:
    """Linearly interpolate from ``left`` to ``right`` by ``fraction``."""
    return as_column(left) + (as_column(right) - as_column(left)) * fraction


def array_median(values: Column | str) -> Column:
    """Return the median of the non-null values in a small array, or null if there are none."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return midpoint(
            get(sorted_values, shiftright(size - 1, 1)),
            get(sorted_values, shiftright(size, 1)),
        )

    return bind_once(sort_array(array_compact(values)), compute_median)
