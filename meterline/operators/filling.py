"""Alternatives to the cleaner's gap filling, and a per-series comparison of fill strategies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    min_by,
    trim,
    when,
)

from meterline.functions.numbers import interpolate, midpoint, integer_divide
from meterline.functions.times import CADENCE_SECONDS, MICROS_PER_SECOND, to_micros
from meterline.operators.checks import with_in_range
from meterline.operators.folds import following, previous
from meterline.operators.joins import look_up
from meterline.operators.readings import (
    explode_slot_grid,
    compute_slot_means,
    compute_slot_steps,
    slot_window,
    usable,
)
from meterline.operators.rows import repeat
from meterline.operators.windows import SplitWindow
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

DEFAULT_STRATEGY = "midpoint"

# If a series' rules specify several strategies, the one listed first here takes precedence.
STRATEGY_PRECEDENCE = ("linear", "midpoint", "previous")

ERROR_TOLERANCE = 1e-9


def _estimates_by_strategy(
    left: Column, right: Column, fraction: Column
) -> dict[str, Column]:
    """Return each strategy's estimate at ``fraction`` of the way from ``left`` to ``right``."""
    return {
        "midpoint": midpoint(left, right),
        "linear": interpolate(left, right, fraction),
        "previous": left,
    }


def _select_usable_in_micros(readings: DataFrame) -> DataFrame:
    return usable(readings).select(
        *SERIES_KEYS, to_micros("t").alias("t_micros"), "value"
    )


def fill_linear(readings: DataFrame) -> DataFrame:
    """Return one row per measured timestamp, followed by linearly interpolated rows every ten seconds.

    Filling stops half a cadence before the next measurement, so clock jitter never duplicates a reading.
    """
    cadence = CADENCE_SECONDS * MICROS_PER_SECOND
    window = SplitWindow.plan(
        readings, SERIES_KEYS, ["t_micros"], _select_usable_in_micros
    )
    timestamp_means = window.group_by_position(_select_usable_in_micros(readings)).agg(
        avg("value").alias("value")
    )
    intervals = window.add(
        timestamp_means, end=following("t_micros"), end_value=following("value")
    )
    duration = col("end") - col("t_micros")
    missing_count = greatest(integer_divide(duration - cadence // 2, cadence), lit(0))
    offset = col("step") * cadence
    interpolated = interpolate("value", "end_value", offset / duration)
    return repeat(intervals, missing_count + 1, "step").select(
        *SERIES_KEYS,
        (col("t_micros") + offset).alias("t_micros"),
        when(offset > 0, interpolated).otherwise(col("value")).alias("value"),
        (offset > 0).alias("is_filled"),
    )


def resample_to_grid(readings: DataFrame, max_age_seconds: int = 300) -> DataFrame:
    """Resample each series to every slot in its time range, forward-filling for up to ``max_age_seconds``."""
    age = col("step") * CADENCE_SECONDS
    return explode_slot_grid(compute_slot_steps(readings).drop("next_value")).select(
        *SERIES_KEYS,
        "slot",
        when(age == 0, col("readings")).otherwise(0).alias("readings"),
        age.alias("age_seconds"),
        when(age <= max_age_seconds, col("value")).alias("value"),
    )


def normalized_strategy() -> Column:
    """Return a rule's ``fill_strategy`` trimmed and lowercased, or null if the strategy is unknown."""
    name = lower(trim("fill_strategy"))
    return when(name.isin(*STRATEGY_PRECEDENCE), name)


def fill_by_strategy(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every slot in each series' time range, filling empty slots with the strategy set in its rules."""
    return fill_slots(compute_slot_steps(readings).drop("readings"), rules)


def fill_slots(slots: DataFrame, rules: DataFrame, *extra_columns: str) -> DataFrame:
    """Like ``fill_by_strategy``, but take occupied slots from ``with_steps`` and forward-fill ``extra_columns``."""
    rule_strategies = rules.select(
        *SERIES_KEYS, normalized_strategy().alias("strategy")
    ).dropna()
    precedence = array_position(lit(list(STRATEGY_PRECEDENCE)), col("strategy"))
    series_strategies = rule_strategies.groupBy(*SERIES_KEYS).agg(
        min_by("strategy", precedence).alias("strategy")
    )
    # Slots are bounded per series and already partitioned by series, so the join need not salt or reshuffle them.
    grid = explode_slot_grid(slots.join(series_strategies, list(SERIES_KEYS), "left"))

    step = col("step")
    value = when(step == 0, col("value"))
    for name, estimate in _estimates_by_strategy(
        col("value"), col("next_value"), step / col("steps")
    ).items():
        value = value.when(col("strategy") == name, estimate)
    return grid.fillna({"strategy": DEFAULT_STRATEGY}).select(
        *SERIES_KEYS,
        "slot",
        "strategy",
        value.alias("value"),
        (step > 0).alias("is_filled"),
        *extra_columns,
    )


def compare_strategies(readings: DataFrame) -> DataFrame:
    """Compute each strategy's mean absolute error per series by estimating occupied slots from their neighbours."""
    window = slot_window()
    slots = compute_slot_means(readings).withColumns(
        {
            "left_slot": lag("slot").over(window),
            "left": lag("value").over(window),
            "right_slot": lead("slot").over(window),
            "right": lead("value").over(window),
        }
    )
    interior_slots = slots.dropna(subset=["left", "right"])
    fraction = (col("slot") - col("left_slot")) / (col("right_slot") - col("left_slot"))
    estimates = _estimates_by_strategy(col("left"), col("right"), fraction)
    errors = interior_slots.groupBy(*SERIES_KEYS).agg(
        count("*").alias("trials"),
        *[
            avg(F.abs(estimate - col("value"))).alias(f"{name}_error")
            for name, estimate in estimates.items()
        ],
    )
    min_error = least(*[f"{name}_error" for name in estimates])
    best_strategies = [
        when(col(f"{name}_error") - min_error <= ERROR_TOLERANCE, name)
        for name in estimates
    ]
    return errors.withColumn("best_strategy", coalesce(*best_strategies))


def repair_out_of_range(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each out-of-range reading with a repaired value: the midpoint of the nearest valid values around it.

    Readings are checked once. Valid ones are averaged per timestamp, and only timestamps with an invalid reading
    are joined back. Duplicate invalid readings are collapsed to a count before that join, which is salted to
    handle the skew from stuck clocks.
    """
    is_valid = col("in_range")
    checked = with_in_range(usable(readings), rules).filter(is_valid.isNotNull())
    invalid_time_text = when(~is_valid, col("t_measurement")).alias("t_measurement")
    checked = materialize(
        checked.select(*SERIES_KEYS, "t", "value", is_valid, invalid_time_text)
    )
    window = SplitWindow.plan(checked, SERIES_KEYS, ["t"])
    timestamp_stats = window.group_by_position(checked.drop("t_measurement")).agg(
        avg(when(is_valid, col("value"))).alias("good"),
        bool_and(is_valid).alias("all_good"),
    )
    neighbours = window.add(
        timestamp_stats, good_before=previous("good"), good_after=following("good")
    )
    invalid = window.count_copies(checked.filter(~is_valid))
    repairs = window.restore_copies(
        look_up(invalid, neighbours.filter(~col("all_good")), [*SERIES_KEYS, "t"])
    )
    return repairs.select(
        *SERIES_KEYS,
        "t_measurement",
        "value",
        "good_before",
        "good_after",
        midpoint("good_before", "good_after").alias("repaired_value"),
    )
