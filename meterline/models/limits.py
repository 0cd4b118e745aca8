"""Derive range limits from each series' history using iterative sigma clipping.

The retained values of a series always form an interval, so a small *state* struct describes them. Readings are
first aggregated into value counts. Low-cardinality series are then collected into one array each and clipped in
a single expression. High-cardinality series stay distributed and need two aggregations per iteration.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from meterline.functions.columns import alias_columns, bind_once
from meterline.functions.numbers import is_finite
from meterline.operators.joins import fits_broadcast, join_null_safe
from meterline.schemas import SERIES_KEYS
from meterline.session import MIN_PIECE_ROWS_KEY, get_setting
from meterline.sources.scratch import materialize

# Values within this tolerance of a limit are retained, so rounding errors never clip a constant series.
TOLERANCE = 1e-9

_STATE_SCHEMA = (
    "struct<least: double, greatest: double, kept: bigint, removed: bigint, rounds: int, "
    "mean: double, deviation: double, is_stable: boolean>"
)


def derive_range_limits(
    readings: DataFrame, sigmas: float = 3, max_steps: int = 20
) -> DataFrame:
    """Derive per-series limits by removing values beyond ``sigmas`` standard deviations until convergence.

    ``rounds`` counts the iterations that removed values; ``low`` and ``high`` are computed from the ``kept`` values.
    """
    finite_readings = readings.filter(is_finite("value"))
    value_counts = materialize(
        finite_readings.groupBy(
            *SERIES_KEYS, col("value").cast("double").alias("value")
        ).count()
    )
    max_array_size = get_setting(readings.sparkSession, MIN_PIECE_ROWS_KEY)
    large_series = materialize(
        value_counts.groupBy(*SERIES_KEYS)
        .count()
        .filter(col("count") > max_array_size)
        .select(*SERIES_KEYS)
    )

    states = _sigma_clip_in_array(
        join_null_safe(value_counts, large_series, SERIES_KEYS, "left_anti"),
        sigmas,
        max_steps,
    )
    if not large_series.isEmpty():
        large_counts = materialize(
            join_null_safe(value_counts, large_series, SERIES_KEYS, "left_semi")
        )
        states = states.unionByName(
            _sigma_clip_distributed(large_counts, large_series, sigmas, max_steps)
        )

    mean = col("state.mean")
    margin = sigmas * col("state.deviation")
    limits = {"low": mean - margin, "high": mean + margin}
    return states.select(
        *SERIES_KEYS,
        "state.rounds",
        "state.kept",
        "state.removed",
        *alias_columns(limits)
    )


def _initial_state() -> Column:
    """Return the initial state: an unbounded interval with no statistics yet."""
    return struct(*map(lit, (-math.inf, math.inf, None, 0, 0, None, None, False))).cast(
        _STATE_SCHEMA
    )


def _next_state(
    state: Column, kept_count: Column, mean: Column, variance: Column, sigmas: float
) -> Column:
    """Record the statistics of the values within the state's interval and use them to tighten its bounds."""
    removed_count = coalesce(state["kept"] - kept_count, lit(0))
    margin = sigmas * sqrt(variance) + TOLERANCE
    fields = {
        "least": greatest(state["least"], mean - margin),
        "greatest": least(state["greatest"], mean + margin),
        "kept": kept_count,
        "removed": state["removed"] + removed_count,
        "rounds": state["rounds"] + (removed_count > 0).cast("int"),
        "mean": mean,
        "deviation": sqrt(variance),
        "is_stable": state["kept"].eqNullSafe(kept_count),
    }
    return struct(*alias_columns(fields)).cast(_STATE_SCHEMA)


def _sigma_clip_in_array(
    value_counts: DataFrame, sigmas: float, max_steps: int
) -> DataFrame:
    """Compute the final ``state`` of series whose value counts fit in a single array."""

    def clip_step(state: Column, _: Column) -> Column:
        def sum_in_bounds(term_fn) -> Column:
            def add_entry(acc: Column, entry: Column) -> Column:
                in_bounds = entry["value"].between(state["least"], state["greatest"])
                return when(
                    in_bounds, acc + entry["count"] * term_fn(entry["value"])
                ).otherwise(acc)

            return aggregate("entries", lit(0.0), add_entry)

        def update_state(sums: Column) -> Column:
            mean = sums["total"] / sums["kept"]
            variance = (
                sum_in_bounds(lambda value: (value - mean) * (value - mean))
                / sums["kept"]
            )
            return bind_once(
                variance,
                lambda bound_variance: _next_state(
                    state, sums["kept"], mean, bound_variance, sigmas
                ),
            )

        sums = struct(
            sum_in_bounds(lambda value: 1).alias("kept"),
            sum_in_bounds(lambda value: value).alias("total"),
        )
        return when(state["is_stable"], state).otherwise(bind_once(sums, update_state))

    series = value_counts.groupBy(*SERIES_KEYS).agg(
        sort_array(collect_list(struct("value", "count"))).alias("entries")
    )
    steps = sequence(lit(0), lit(max_steps))
    return series.select(
        *SERIES_KEYS, aggregate(steps, _initial_state(), clip_step).alias("state")
    )


def _sigma_clip_distributed(
    value_counts: DataFrame, series: DataFrame, sigmas: float, max_steps: int
) -> DataFrame:
    """Compute the final ``state`` of series of any size, materializing each iteration to truncate the lineage."""
    state = col("state")
    value = col("value")
    count = col("count")
    can_broadcast = fits_broadcast(series)

    def get_values_in_bounds(stats: DataFrame) -> DataFrame:
        joined = join_null_safe(
            value_counts, broadcast(stats) if can_broadcast else stats, SERIES_KEYS
        )
        return joined.filter(value.between(state["least"], state["greatest"]))

    states = series.withColumn("state", _initial_state())
    for _ in range(max_steps + 1):
        active = states.filter(~state["is_stable"])
        if active.isEmpty():
            break
        means = (
            get_values_in_bounds(active)
            .groupBy(*SERIES_KEYS, "state")
            .agg((F.sum(value * count) / F.sum(count)).alias("mean"))
        )
        variance = F.sum(F.pow(value - col("mean"), 2) * count) / F.sum(count)
        next_state = _next_state(state, F.sum(count), col("mean"), variance, sigmas)
        updated = (
            get_values_in_bounds(means)
            .groupBy(*SERIES_KEYS, "state", "mean")
            .agg(next_state.alias("next"))
        )
        states = materialize(
            states.filter(state["is_stable"]).union(
                updated.select(*SERIES_KEYS, "next")
            )
        )
    return states
