"""Exponential and Whittaker smoothing over each series' slots.

Both smoothers depend on the whole series in principle, but the influence of distant slots decays geometrically.
Series are therefore split into blocks with enough overlap that even the largest float has a negligible effect beyond it.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    when,
)

from meterline.functions.numbers import clamp, interpolate
from meterline.functions.times import CADENCE_SECONDS
from meterline.operators.readings import (
    explode_slot_grid,
    compute_slot_means,
    slot_window,
)
from meterline.schemas import SERIES_KEYS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# After this many half-lives, the full float range (2**129) decays to below 1e-15.
DECAY_HORIZON_HALF_LIVES = 180

# A weight doubled this many times can be multiplied by the largest float without overflowing a double.
HALF_LIVES_PER_BLOCK = 720


def smooth_exponentially(
    readings: DataFrame, half_life_seconds: float = 60
) -> DataFrame:
    """Return each occupied slot with ``smoothed``, its exponentially weighted moving average for the given half-life.

    The recurrence unrolls into one running sum: each slot gets a weight that grows at the decay rate,
    and the sum is divided by the current weight.
    """
    block_seconds = HALF_LIVES_PER_BLOCK * half_life_seconds
    overlap_seconds = DECAY_HORIZON_HALF_LIVES * half_life_seconds
    slot, value = col("slot"), col("value")
    primary_block = floor(slot / block_seconds)
    block_window = Window.partitionBy(*SERIES_KEYS, "block").orderBy("slot")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    decay = coalesce(
        F.pow(0.5, (slot - lag(slot).over(block_window)) / half_life_seconds), lit(0.0)
    )
    weight = F.pow(2.0, (slot - col("block") * block_seconds) / half_life_seconds)
    smoothed = F.sum("contribution").over(running_window) / weight
    return (
        compute_slot_means(readings)
        .withColumn(
            "block",
            explode(
                sequence(primary_block, floor((slot + overlap_seconds) / block_seconds))
            ),
        )
        .withColumn("contribution", (1 - decay) * value * weight)
        .withColumn(
            "smoothed",
            clamp(
                smoothed,
                F.min(value).over(running_window),
                F.max(value).over(running_window),
            ),
        )
        .filter(col("block") == primary_block)
        .select(*SERIES_KEYS, "slot", "value", "smoothed")
    )


def fill_smooth_curve(
    readings: DataFrame, stiffness: float = 10, block_size: int = 16_384
) -> DataFrame:
    """Return every slot in each series' time range with the ``fitted`` value of a first-order Whittaker smoother.

    The fit minimizes the squared residuals at occupied slots plus ``stiffness`` times the squared differences
    between adjacent slots. It is linear across gaps, so only occupied slots are solved for.
    """
    decay = np.exp(-np.arccosh(1 + 1 / (2 * stiffness)))
    overlap = int(np.ceil(DECAY_HORIZON_HALF_LIVES / -np.log2(decay)))

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("slot")
        steps = np.diff(block["slot"].to_numpy()) // CADENCE_SECONDS
        fitted = _solve_tridiagonal(block["value"].to_numpy(), stiffness / steps)
        new_columns = {
            "fitted": fitted,
            "next_fitted": np.append(fitted[1:], fitted[-1]),
            "steps": np.append(steps, 1),
        }
        for name, values in new_columns.items():
            block = block.append_column(name, pa.array(values))
        return block

    rank = col("rank")
    first_block, primary_block, last_block = (
        floor(greatest(rank + offset, lit(0)) / block_size)
        for offset in (-overlap, 0, overlap)
    )
    blocks = (
        compute_slot_means(readings)
        .withColumn("rank", row_number().over(slot_window()) - 1)
        .withColumn("block", explode(sequence(first_block, last_block)))
        .select(
            *SERIES_KEYS,
            "block",
            "slot",
            "value",
            (col("block") == primary_block).alias("is_own"),
        )
    )
    schema = f"{blocks.schema.toDDL()}, fitted double, next_fitted double, steps bigint"
    fitted_slots = (
        blocks.groupBy(*SERIES_KEYS, "block")
        .applyInArrow(fit_block, schema)
        .filter("is_own")
        .drop("block", "is_own")
    )

    step = col("step")
    return explode_slot_grid(fitted_slots).select(
        *SERIES_KEYS,
        "slot",
        when(step == 0, col("value")).alias("value"),
        interpolate("fitted", "next_fitted", step / col("steps")).alias("fitted"),
    )


def _solve_tridiagonal(values: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Minimize sum((x - values)**2) + sum(penalties * diff(x)**2) by parallel cyclic reduction.

    Each x is a constant plus a weighted sum of the two unknowns ``stride`` away; substituting them doubles the stride.
    """
    left = np.append(0, penalties)
    right = np.append(penalties, 0)
    equations = np.stack([values, left, right]) / (1 + left + right)
    stride = 1
    while stride < len(values) and equations[1:].any():
        constant, left, right = equations
        prev_eq = np.roll(equations, stride, axis=1)
        next_eq = np.roll(equations, -stride, axis=1)
        substituted = [
            constant + left * prev_eq[0] + right * next_eq[0],
            left * prev_eq[1],
            right * next_eq[2],
        ]
        equations = np.stack(substituted) / (1 - left * prev_eq[2] - right * next_eq[1])
        stride *= 2
    return equations[0].clip(values.min(), values.max())
