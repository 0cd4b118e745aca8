"""Exact medians for arbitrarily large groups.

The built-in ``median`` buffers all values of a group in a single task's memory. This module uses a sort instead,
which can spill to disk and be distributed across tasks, and finds the middle one or two values by cumulative count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from meterline.functions.columns import alias_columns, coalesce_zero
from meterline.functions.times import floor_to
from meterline.operators.folds import before, overall
from meterline.operators.readings import usable
from meterline.operators.windows import COPIES_COLUMN, SplitWindow
from meterline.schemas import SERIES_KEYS


def compute_exact_medians(
    df: DataFrame,
    value_window: SplitWindow,
    sum_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``count``, ``min``, ``median`` and ``max`` of the window's non-null ordering column for each group.

    ``sum_exprs`` maps output column names to additional expressions to sum per group in the same pass.
    """
    (value_col,), sum_exprs = value_window.order, sum_exprs or {}
    weighted = value_window.count_copies(
        df.select(*value_window.keys, value_col, *alias_columns(sum_exprs))
    )
    ranked = value_window.add(
        weighted,
        below=before(F.sum, COPIES_COLUMN),
        count=overall(F.sum, COPIES_COLUMN),
    )
    is_middle = (col("count") / 2).between(
        coalesce_zero("below"), coalesce_zero("below") + col(COPIES_COLUMN)
    )
    return ranked.groupBy(*value_window.keys).agg(
        F.sum(COPIES_COLUMN).alias("count"),
        F.min(value_col).alias("min"),
        avg(when(is_middle, col(value_col))).alias("median"),
        F.max(value_col).alias("max"),
        *[F.sum(col(name) * col(COPIES_COLUMN)).alias(name) for name in sum_exprs],
    )


def compute_interval_medians(
    readings: DataFrame,
    interval_seconds: int,
    sum_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply ``compute_exact_medians`` to the usable values per series and interval, keyed by ``interval_start``."""

    def assign_intervals(df: DataFrame) -> DataFrame:
        return usable(df).withColumn("interval_start", floor_to("t", interval_seconds))

    value_window = SplitWindow.plan(
        readings, [*SERIES_KEYS, "interval_start"], ["value"], assign_intervals
    )
    return compute_exact_medians(assign_intervals(readings), value_window, sum_exprs)


def compute_median_levels(readings: DataFrame, interval_seconds: int) -> DataFrame:
    """Return one row per series and interval, with ``interval_start`` and the median as ``level``."""
    return compute_interval_medians(readings, interval_seconds).select(
        *SERIES_KEYS, "interval_start", col("median").alias("level")
    )
