"""One-step-ahead forecasting of each series at five-minute intervals."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, lit, try_divide, when

from meterline.functions.numbers import array_median
from meterline.models.linear import (
    scale_and_clip,
    compute_gram_matrices,
    solve_ridge,
    robust_scale,
    weighted_sum,
)
from meterline.operators.medians import compute_interval_medians
from meterline.operators.readings import slot_window
from meterline.operators.rows import with_expensive_column
from meterline.operators.windows import with_global_row_number
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

INTERVAL_SECONDS = 300
NUM_LAGS = 11
TRAILING_WINDOW_SECONDS = (60, 150)

_LAG_FEATURES = [f"earlier_{lag}" for lag in range(1, NUM_LAGS + 1)]
_TRAILING_FEATURES = [f"closing_{seconds}" for seconds in TRAILING_WINDOW_SECONDS]
_FEATURES = [*_LAG_FEATURES, *_TRAILING_FEATURES]


def forecast_next_interval(
    readings: DataFrame, test_size_divisor: int = 5
) -> DataFrame:
    """Train on earlier intervals and forecast the last ``1 / test_size_divisor``, with the actual and previous levels.

    A single fleet-wide linear model predicts the change in level from the past hour's lagged levels and the last
    interval's trailing means. Features are centred on the last level and scaled by the series' recent variation.
    """
    intervals = materialize(_aggregate_intervals(readings))
    examples = _build_examples(intervals)
    is_test = col("next_start") >= lit(_find_test_start(intervals, test_size_divisor))
    weights = solve_ridge(
        compute_gram_matrices(examples.filter(~is_test), [*_FEATURES, "change"])[0]
    )
    return examples.filter(is_test).select(
        *SERIES_KEYS,
        col("next_start").alias("interval_start"),
        col("next_level").alias("actual"),
        col("level").alias("previous_level"),
        (col("level") + col("scale") * weighted_sum(_FEATURES, weights)).alias(
            "forecast"
        ),
    )


def _aggregate_intervals(readings: DataFrame) -> DataFrame:
    """Compute the median ``level``, the ``spread`` and the trailing-window means per series and interval."""
    sum_exprs = {}
    for name, seconds in zip(_TRAILING_FEATURES, TRAILING_WINDOW_SECONDS):
        in_trailing_window = (
            col("t") >= col("interval_start") + INTERVAL_SECONDS - seconds
        )
        sum_exprs[f"{name}_sum"] = when(in_trailing_window, col("value").cast("double"))
        sum_exprs[f"{name}_count"] = in_trailing_window.cast("int")
    return compute_interval_medians(readings, INTERVAL_SECONDS, sum_exprs).select(
        *SERIES_KEYS,
        "interval_start",
        col("median").alias("level"),
        ((col("max").cast("double") - col("min")) / 4).alias("spread"),
        *[
            try_divide(f"{name}_sum", f"{name}_count").alias(name)
            for name in _TRAILING_FEATURES
        ],
    )


def _find_test_start(intervals: DataFrame, test_size_divisor: int) -> int | None:
    """Return the start time of the test set: the last ``1 / test_size_divisor`` of distinct intervals, rounded up."""
    starts = materialize(intervals.select("interval_start").distinct())
    count = starts.count()
    cutoff = with_global_row_number(starts, ["interval_start"], "place").filter(
        col("place") == count - math.ceil(count / test_size_divisor) + 1
    )
    return cutoff.agg(F.min("interval_start")).first()[0]


def _build_examples(intervals: DataFrame) -> DataFrame:
    """Build ``_FEATURES`` and the ``change`` target for each interval that is immediately followed by another."""
    series_window = slot_window("interval_start")
    level = col("level")
    scale = col("scale")
    shifted_columns = {
        name: F.lag(level, lag).over(series_window)
        for lag, name in enumerate(_LAG_FEATURES, start=1)
    }
    shifted_columns |= {
        "next_start": lead("interval_start").over(series_window),
        "next_level": lead(level).over(series_window),
    }
    pairs = intervals.withColumns(shifted_columns).filter(
        col("next_start") == col("interval_start") + INTERVAL_SECONDS
    )

    variation = array_median(
        array("spread", *[F.abs(col(name) - level) for name in _LAG_FEATURES])
    )
    scaled_columns = {
        name: scale_and_clip(col(name) - level, scale) for name in _FEATURES
    }
    scaled_columns["change"] = scale_and_clip(col("next_level") - level, scale)
    return with_expensive_column(
        pairs, "scale", robust_scale(variation, level)
    ).withColumns(scaled_columns)
