"""Data quality checks: label every reading with the results of its presence, range and order checks."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    grouping,
    isnan,
    lag,
    lead,
    lit,
    when,
)

from meterline.functions.columns import is_true
from meterline.functions.times import parse_epoch
from meterline.operators.joins import fits_broadcast, look_up
from meterline.operators.records import with_text_times
from meterline.schemas import READING_FIELDS, SERIES_KEYS, TIME_FIELDS

# Device, signal and inclusive range of allowed values, used when there is no rules table.
BUILT_IN_LIMITS = (
    ("device1", "energy export", 50, 70),
    ("device1", "energy import", 10, 20),
    ("device2", "energy export", 80, 90),
    ("device2", "energy import", 0, 10),
)

# Messages for test_output; failures are listed in this order.
PASS_MESSAGE = "All checks passed"
FAILURE_MESSAGES = {
    "present_ok": "Data type or Null value error",
    "range_ok": "Range check failed",
    "order_ok": "Consistency check failed",
}

CHECKED_FIELDS = (*READING_FIELDS, "all_tests_passed", "test_output")


def _with_check_results(
    readings: DataFrame, range_ok: Column, *, unknown_fails: bool
) -> DataFrame:
    """Add one column per check, the combined result ``all_tests_passed`` and the message ``test_output``."""
    checked = readings.withColumn(
        "order_ok", parse_epoch("t_report") < parse_epoch("t_measurement")
    )
    has_timestamps = col("order_ok").isNotNull()
    checked = checked.withColumns(
        {"present_ok": has_timestamps & col("value").isNotNull(), "range_ok": range_ok}
    )
    passed = reduce(operator.and_, map(col, FAILURE_MESSAGES))
    failures = [
        when(~col(check), message) for check, message in FAILURE_MESSAGES.items()
    ]
    return checked.select(
        *readings.columns,
        *FAILURE_MESSAGES,
        (is_true(passed) if unknown_fails else passed).alias("all_tests_passed"),
        concat_ws("-", when(passed, PASS_MESSAGE), *failures).alias("test_output"),
    )


def check_by_limits(
    readings: DataFrame,
    limits: Iterable[tuple[str, str, float, float]] = BUILT_IN_LIMITS,
) -> DataFrame:
    """Check flat or cleaned readings against a few fixed limits, without a shuffle.

    Uses three-valued logic: ``all_tests_passed`` is null if a reading could pass but its device or signal
    is null. Series without a limit fail the range check.
    """
    typed = readings.withColumns(
        {name: parse_epoch(name) for name in TIME_FIELDS}
        | {"value": col("value").cast("float")}
    )
    range_ok = lit(False)
    for *series_key, low, high in limits:
        key_conditions = [
            col(name) == expected for name, expected in zip(SERIES_KEYS, series_key)
        ]
        range_ok |= reduce(
            operator.and_, key_conditions, col("value").between(low, high)
        )
    return with_text_times(
        _with_check_results(typed, range_ok, unknown_fails=False)
    ).select(*CHECKED_FIELDS)


def merge_rule_bands(rules: DataFrame) -> DataFrame:
    """Merge each series' rules into disjoint bands from ``low`` to ``high``. A band with ``low > high`` is empty."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("low")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_max_high = col("covered")
    return (
        rules.groupBy(*SERIES_KEYS, "low")
        .agg(F.max("high").alias("high"))
        .withColumns(
            {
                "covered": F.max("high").over(preceding_window),
                "top": F.max("high").over(full_window),
            }
        )
        # A rule that starts above all preceding upper bounds starts a new band and ends the previous one.
        .filter(prev_max_high.isNull() | (col("low") > prev_max_high))
        .select(
            *SERIES_KEYS,
            "low",
            coalesce(lead(prev_max_high).over(window), "top").alias("high"),
        )
    )


def can_broadcast_rules(rules: DataFrame) -> bool:
    """Return whether the rules are small enough to broadcast, which avoids shuffling the readings."""
    return fits_broadcast(rules.select(*SERIES_KEYS, "low", "high"))


def with_in_range(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``in_range``: whether any rule for the series allows the value, or null if there is no value or rule.

    A value is joined only to the last band that starts at or below it, falling back to the first, so duplicate and
    overlapping rules never cause join fan-out. ``readings`` may be a streaming DataFrame.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("low")
    bands = merge_rule_bands(rules).select(
        *SERIES_KEYS,
        col("low").alias("_low"),
        col("high").alias("_high"),
        lag("low").over(window).isNull().alias("_is_first"),
        lead("low").over(window).alias("_next_low"),
    )
    value, low = col("value"), col("_low")
    join_condition = (col("_is_first") | (value >= low)) & ~is_true(
        value >= col("_next_low")
    )
    joined = look_up(
        readings,
        bands,
        SERIES_KEYS,
        join_condition,
        broadcast=can_broadcast_rules(rules),
    )
    in_range = when(low.isNotNull(), value.between(low, col("_high")) & ~isnan(value))
    return joined.select(*readings.columns, in_range.alias("in_range"))


def check_by_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Check batch or streaming readings against a rules table, adding per-check and overall results.

    Values are compared as floats, the precision in which meters send them. A null result counts as a failure, and
    a value without a rule is out of range.
    """
    range_checked = with_in_range(
        readings.withColumn("value", col("value").cast("float")), rules
    )
    range_ok = when(col("value").isNotNull(), is_true(col("in_range")))
    return _with_check_results(range_checked, range_ok, unknown_fails=True).drop(
        "in_range"
    )


def quality_summary(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count passed and failed checks per series, per device and for the fleet, as indicated by ``grain``.

    The rollup runs on pre-aggregated per-series counts to avoid expanding every reading into three rows.
    """
    count_conditions = {
        "readings": lit(True),
        "passed": col("all_tests_passed"),
        "presence_failures": ~col("present_ok"),
        "range_failures": ~col("range_ok"),
        "order_failures": ~col("order_ok"),
    }
    grain = when(grouping("device_id") == 1, "fleet").when(
        grouping("signal_name") == 1, "device"
    )
    return (
        check_by_rules(readings, rules)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .rollup(*SERIES_KEYS)
        .agg(
            grain.otherwise("series").alias("grain"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
        .select(
            "grain",
            *SERIES_KEYS,
            *count_conditions,
            (col("passed") / col("readings")).alias("pass_rate"),
        )
    )
