"""Epoch timestamp helpers. They use plain arithmetic, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    overlay,
    printf,
    replace,
    rint,
    rpad,
    substring_index,
    unix_micros,
    when,
)

from meterline.functions.columns import as_column
from meterline.functions.numbers import is_finite, parse_number

CADENCE_SECONDS = 10
MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Exclusive upper bound for epoch seconds. Larger values are in milliseconds or invalid.
EPOCH_LIMIT = 1e10

# Tables store epoch seconds as strings with seven decimal places.
EPOCH_FORMAT = "%.7f"

# From 2001 to 2223, epoch seconds have ten integer digits and adjacent doubles are 0.1 to 1 microsecond apart.
_FAST_PATH_EPOCH_RANGE = (1e9, 8e9)
_LARGE_NUMBER_THRESHOLD = 1e16


def parse_epoch(value: Column | str) -> Column:
    """Parse epoch seconds as a double; return null for unparseable input regardless of ANSI mode."""
    return parse_number(value)


def is_valid_epoch(seconds: Column | str) -> Column:
    """Return whether a number is within the valid range for epoch seconds."""
    seconds = as_column(seconds)
    return (seconds >= 0) & (seconds < EPOCH_LIMIT)


def parse_valid_epoch(value: Column | str) -> Column:
    """Parse a string or number as epoch seconds (double); return null if it is unparseable or out of range."""
    seconds = parse_epoch(value)
    return when(is_valid_epoch(seconds), seconds)


def to_micros(seconds: Column | str) -> Column:
    """Convert valid epoch seconds to integer microseconds, rounding down."""
    return floor(as_column(seconds) * MICROS_PER_SECOND)


def floor_to(seconds: Column | str, interval_seconds: int) -> Column:
    """Round epoch seconds down to an integer multiple of ``interval_seconds``."""
    return floor(as_column(seconds) / interval_seconds) * interval_seconds


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / DAY).cast("int"))


def format_epoch(seconds: Column | str) -> Column:
    """Format epoch seconds for storage: shortest round-trip digits padded to seven decimals, or ``"null"`` for null.

    ``format_string`` is slow, so typical timestamps take an integer-arithmetic fast path. It rounds to the
    nearest microsecond if that round-trips to the same double, and otherwise to the nearest 0.1 microsecond.
    """
    seconds = as_column(seconds)
    whole_seconds = floor(seconds)

    def to_ticks(ticks_per_second: int) -> Column:
        return whole_seconds * ticks_per_second + rint(
            (seconds - whole_seconds) * ticks_per_second
        ).cast("long")

    micros = to_ticks(MICROS_PER_SECOND)
    digits = (
        when(micros / MICROS_PER_SECOND == seconds, micros * 10)
        .otherwise(to_ticks(MICROS_PER_SECOND * 10))
        .cast("string")
    )
    formatted = overlay(digits, lit("."), pos=11, len=0)
    return (
        when(seconds.between(*_FAST_PATH_EPOCH_RANGE), formatted)
        .when(
            (F.abs(seconds) >= _LARGE_NUMBER_THRESHOLD) & is_finite(seconds),
            _format_large_number(seconds),
        )
        .otherwise(format_string(EPOCH_FORMAT, seconds))
    )


def _format_large_number(number: Column) -> Column:
    """Format a large number, trying lower precisions because Java versions before 19 can emit redundant digits."""
    magnitude = F.abs(number)
    precision = lit(16)
    for candidate in (15, 14):
        precision = when(
            format_string(f"%.{candidate}e", magnitude).try_cast("double") == magnitude,
            candidate,
        ).otherwise(precision)
    scientific = printf(
        concat(lit("%."), precision.cast("string"), lit("e")), magnitude
    )
    mantissa = substring_index(scientific, "e", 1)
    exponent = substring_index(scientific, "+", -1).try_cast("int")
    integer_part = rpad(replace(mantissa, lit(".")), exponent + 1, "0")
    return concat(
        when(number < 0, "-").otherwise(""), format_integer_epoch(integer_part)
    )


def format_integer_epoch(seconds: Column) -> Column:
    """Format integer epoch seconds like ``format_epoch``, without the overhead of ``format_string``."""
    return concat(seconds.cast("string"), lit(".0000000"))
