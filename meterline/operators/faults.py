"""Fault detection for series values: stuck meters, spikes, range violations, level shifts and drift."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    transform,
    try_divide,
    when,
)

from meterline.functions.columns import is_true, alias_columns, coalesce_zero
from meterline.functions.numbers import array_median, is_finite
from meterline.operators.checks import with_in_range
from meterline.operators.folds import after, before, following, overall, strictly_before
from meterline.operators.readings import compute_slot_means, slot_window, usable
from meterline.operators.records import parse_distinct
from meterline.operators.rows import with_expensive_column
from meterline.operators.windows import COPIES_COLUMN, SplitWindow
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

# Gains within this relative tolerance of the maximum count as ties.
GAIN_TOLERANCE = 1e-9


def stuck_value_runs(
    readings: DataFrame, min_readings: int = 10, min_seconds: int = 180
) -> DataFrame:
    """Find long runs of consecutive readings with the same value.

    Runs are first detected within each piece of a split series. Only those that are long enough or touch a piece
    boundary are kept and merged across pieces.
    """
    window = SplitWindow.plan(readings, SERIES_KEYS, ["t", "value"], usable)
    points = window.count_copies(usable(readings).select(*SERIES_KEYS, "t", "value"))
    piece_window = window.within_piece
    value_changed = ~col("value").eqNullSafe(lag("value").over(piece_window))
    is_long_run = (col("readings") >= min_readings) & (
        col("run_end") - col("run_start") >= min_seconds
    )
    partial_runs = (
        window.with_piece(points)
        .withColumns(
            {"changes": value_changed, "is_last": lead("t").over(piece_window).isNull()}
        )
        .withColumn("part", count_if("changes").over(piece_window))
        .groupBy(*window.piece_keys, "part", "value")
        .agg(
            F.min("t").alias("run_start"),
            F.max("t").alias("run_end"),
            F.sum(COPIES_COLUMN).alias("readings"),
            bool_or("is_last").alias("is_last"),
        )
        .filter(is_long_run | (col("part") == 1) | col("is_last"))
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("run_start", "value")
    is_continuation = (col("part") == 1) & col("value").eqNullSafe(
        lag("value").over(series_window)
    )
    return (
        partial_runs.withColumn("begins", ~is_continuation)
        .withColumn("run", count_if("begins").over(series_window))
        .groupBy(*SERIES_KEYS, "run", "value")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("readings").alias("readings"),
        )
        .filter(is_long_run)
        .select(*SERIES_KEYS, "run_start", "run_end", "value", "readings")
    )


def spike_readings(
    readings: DataFrame, radius: int = 5, threshold: float = 6, min_spread: float = 1
) -> DataFrame:
    """Find points more than ``threshold`` median absolute deviations from their local median (Hampel filter)."""
    window = SplitWindow.plan(readings, SERIES_KEYS, ["t", "value"], usable)
    points = window.group_by_position(
        usable(readings).select(*SERIES_KEYS, "t", "value")
    ).count()
    neighbourhoods = window.with_neighbours(points, "value", radius)
    value = col("value").cast("double")
    median = col("local_median")

    # Prefilter to skip the sort for most points: the median can only be far away if half of the neighbourhood is.
    neighbours = [col("neighbours")[index] for index in range(2 * radius)]
    window_size = 1 + sum(neighbour.isNotNull().cast("int") for neighbour in neighbours)
    num_far_above, num_far_below = (
        sum(
            is_true(sign * (neighbour - value) > threshold * min_spread).cast("int")
            for neighbour in neighbours
        )
        for sign in (1, -1)
    )
    candidates = neighbourhoods.filter(
        2 * greatest(num_far_above, num_far_below) >= window_size
    )

    values = concat(array("value"), "neighbours")
    spread = array_median(transform(values, lambda x: F.abs(x - median)))
    candidates = with_expensive_column(candidates, "local_median", array_median(values))
    return (
        with_expensive_column(candidates, "local_spread", spread)
        .filter(
            F.abs(value - median)
            > threshold * greatest("local_spread", lit(min_spread))
        )
        .select(
            *SERIES_KEYS,
            col("t").alias("t_measurement"),
            "value",
            "local_median",
            "local_spread",
        )
    )


def _duplicate_into_next_period(readings: DataFrame, seconds: int) -> DataFrame:
    """Emit each reading twice: with its value as ``own`` in its period, and as ``prior`` in the next period.

    ``tick`` sorts a period's rows by phase, the offset from the start of the period they were measured in. Ticks
    use the finest resolution that fits a bigint, and prior values sort right after own values of the same phase.
    """
    is_prior = col("is_prior")
    period = floor(col("t") / seconds)
    phase = floor((col("t") - period * seconds) * 2 ** (62 - seconds.bit_length()))
    duplicated = usable(readings).withColumn("is_prior", explode(lit([0, 1])))
    return duplicated.select(
        *SERIES_KEYS,
        (period + is_prior).alias("period"),
        (2 * phase + is_prior).alias("tick"),
        when(is_prior == 0, col("t_measurement")).alias("t_measurement"),
        when(is_prior == 0, col("value")).alias("own"),
        when(is_prior == 1, col("value")).alias("prior"),
    )


def compute_rolling_baseline(readings: DataFrame, seconds: int = 300) -> DataFrame:
    """Return each reading with the count, mean, min and max of its series over the lookback ``[t - seconds, t)``.

    A sliding frame would take quadratic time on a dense series, so time is bucketed into periods of ``seconds``.
    The lookback then covers the current period's readings at an earlier phase, plus the prior period's readings
    at the same or a later phase, and can be computed from two running aggregates.
    """
    duplicate_readings = partial(_duplicate_into_next_period, seconds=seconds)
    window = SplitWindow.plan(
        readings, [*SERIES_KEYS, "period"], ["tick"], duplicate_readings
    )

    terms, folds = {}, {}
    for column, make_fold in (("own", strictly_before), ("prior", after)):
        terms[f"{column}_rows"] = when(col(column).isNotNull(), col(COPIES_COLUMN))
        terms[f"{column}_amount"] = col(column).cast("double") * col(COPIES_COLUMN)
        folds[f"{column}_count"] = make_fold(F.sum, f"{column}_rows")
        folds[f"{column}_sum"] = make_fold(F.sum, f"{column}_amount")
        folds[f"{column}_min"] = make_fold(F.min, column)
        folds[f"{column}_max"] = make_fold(F.max, column)
    count = coalesce_zero("own_count") + coalesce_zero("prior_count")
    history_min = least("own_min", "prior_min")
    history_max = greatest("own_max", "prior_max")
    baselines = (
        window.add(
            window.count_copies(duplicate_readings(readings)).withColumns(terms),
            **folds,
        )
        .filter(col("own").isNotNull())
        .select(
            *SERIES_KEYS,
            "t_measurement",
            col("own").alias("value"),
            count.alias("history_count"),
            try_divide(
                coalesce_zero("own_sum") + coalesce_zero("prior_sum"), count
            ).alias("history_mean"),
            history_min.alias("history_min"),
            history_max.alias("history_max"),
            (~col("own").between(history_min, history_max)).alias("outside_history"),
            COPIES_COLUMN,
        )
    )
    return window.restore_copies(baselines)


def range_violation_episodes(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find runs of consecutive timestamps at which a series violates its rules, keyed by recovery time."""
    window = SplitWindow.plan(readings, SERIES_KEYS, ["t"], usable)
    checked = with_in_range(usable(readings), rules).filter(col("in_range").isNotNull())
    points = checked.select(
        *SERIES_KEYS, "t", when(~col("in_range"), col("value")).alias("bad_value")
    )
    timestamp_stats = window.group_by_position(points).agg(
        F.count("bad_value").alias("bad"),
        F.min("bad_value").alias("least"),
        F.max("bad_value").alias("greatest"),
    )
    timestamp_stats = timestamp_stats.withColumn(
        "good_time", when(col("bad") == 0, col("t"))
    )
    episode_aggs = {
        "episode_start": F.min("t"),
        "episode_end": F.max("t"),
        "bad_readings": F.sum("bad"),
        "min_value": F.min("least"),
        "max_value": F.max("greatest"),
    }
    return (
        window.add(timestamp_stats, recovered_at=following("good_time"))
        .filter(col("bad") > 0)
        .groupBy(*SERIES_KEYS, "recovered_at")
        .agg(*alias_columns(episode_aggs))
        .select(*SERIES_KEYS, *episode_aggs, "recovered_at")
    )


def level_shifts(readings: DataFrame, min_slots: int = 30) -> DataFrame:
    """Find the single change point in each series that explains the most variance in its slot means."""
    left_window = slot_window().rowsBetween(Window.unboundedPreceding, -1)
    # Compute the later mean directly: subtracting from the total would lose precision after one huge early value.
    right_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    splits = compute_slot_means(readings).withColumns(
        {
            "slots_before": F.count("*").over(left_window),
            "mean_before": avg("value").over(left_window),
            "slots_after": F.count("*").over(right_window),
            "mean_after": avg("value").over(right_window),
        }
    )
    left_count = col("slots_before")
    right_count = col("slots_after")
    mean_diff = col("mean_after") - col("mean_before")
    max_gain = col("best")
    return (
        splits.filter((left_count >= min_slots) & (right_count >= min_slots))
        .withColumn(
            "gain",
            left_count
            * right_count
            / (left_count + right_count)
            * mean_diff
            * mean_diff,
        )
        .withColumn("best", F.max("gain").over(Window.partitionBy(*SERIES_KEYS)))
        .filter(col("gain") >= max_gain - GAIN_TOLERANCE * (1 + max_gain))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("slot").alias("shift_slot"),
            *[
                min_by(name, "slot").alias(name)
                for name in ("slots_before", "mean_before", "mean_after")
            ],
        )
    )


def value_drift(
    readings: DataFrame, records: DataFrame, min_values: int = 30
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each series' stored values and those on the topic."""
    sides = {"stored": ~col("is_fresh"), "fresh": col("is_fresh")}
    stored = readings.select(*SERIES_KEYS, "value", lit(False).alias("is_fresh"))
    fresh = parse_distinct(records, *SERIES_KEYS, "value").select(
        *SERIES_KEYS, "value", lit(True).alias("is_fresh")
    )
    value_counts = materialize(
        stored.unionByName(fresh)
        .filter(is_finite("value"))
        .groupBy(*SERIES_KEYS, "value")
        .agg(*[count_if(condition).alias(side) for side, condition in sides.items()])
    )
    folds = {f"{side}_below": before(F.sum, side) for side in sides}
    folds |= {f"{side}_total": overall(F.sum, side) for side in sides}
    ecdfs = {
        side: try_divide(coalesce_zero(f"{side}_below") + col(side), f"{side}_total")
        for side in sides
    }
    means = {
        side: try_divide(F.sum(col("value").cast("double") * col(side)), F.sum(side))
        for side in sides
    }
    return (
        SplitWindow.plan(value_counts, SERIES_KEYS, ["value"])
        .add(value_counts, **folds)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[F.sum(side).alias(f"{side}_count") for side in sides],
            *[means[side].alias(f"{side}_mean") for side in sides],
            F.max(F.abs(ecdfs["stored"] - ecdfs["fresh"])).alias("ks_distance"),
        )
        .filter(least("stored_count", "fresh_count") >= min_values)
    )
