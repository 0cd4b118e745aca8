"""Imputation of slot values from neighbouring slots, using a regression trained on the fleet's observed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lead, least, lit, when

from meterline.functions.columns import alias_columns, coalesce_zero
from meterline.functions.numbers import clamp, midpoint, integer_divide
from meterline.functions.times import CADENCE_SECONDS
from meterline.models.linear import (
    scale_and_clip,
    assign_fold,
    compute_gram_matrices,
    solve_ridge,
    robust_scale,
)
from meterline.operators.readings import compute_slot_means, slot_window
from meterline.operators.rows import repeat
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

NEIGHBOURS_PER_SIDE = 3
NUM_FOLDS = 5

_SIDES = ("earlier", "later")
_NEIGHBOUR_COLUMNS = [
    f"{side}_{rank}" for side in _SIDES for rank in range(NEIGHBOURS_PER_SIDE)
]
_FEATURES = [
    f"{kind}_{rank}"
    for rank in range(NEIGHBOURS_PER_SIDE)
    for kind in ("plain", "near")
]


def _with_neighbours(readings: DataFrame) -> DataFrame:
    """Return each series' observed slots except the last, with the value and slot of each of ``_NEIGHBOUR_COLUMNS``."""
    neighbours = {}
    for side, shift in zip(_SIDES, (lag, lead)):
        for rank in range(NEIGHBOURS_PER_SIDE):
            neighbours[f"{side}_{rank}"] = shift("value", rank + 1).over(slot_window())
            neighbours[f"{side}_{rank}_slot"] = shift("slot", rank + 1).over(
                slot_window()
            )
    return (
        compute_slot_means(readings)
        .select(*SERIES_KEYS, "slot", "value", *alias_columns(neighbours))
        .dropna(subset="later_0")
    )


def _mean_of_side_medians(values: dict[str, Column]) -> Column:
    """Average the medians of the earlier and later neighbours. A side with too few falls back to its nearest value."""
    medians = []
    for side in _SIDES:
        nearest, second, third = (
            values[f"{side}_{rank}"] for rank in range(NEIGHBOURS_PER_SIDE)
        )
        third = coalesce(third, nearest)
        medians.append(clamp(nearest, least(second, third), greatest(second, third)))
    return midpoint(*medians)


def _with_features(slots: DataFrame) -> DataFrame:
    """Add features for each interior slot using only its neighbours, standardized by their ``centre`` and ``scale``."""
    centre, scale = col("centre"), col("scale")
    spread = _mean_of_side_medians(
        {name: F.abs(col(name) - centre) for name in _NEIGHBOUR_COLUMNS}
    )
    features = {}
    for rank in range(NEIGHBOURS_PER_SIDE):
        neighbour_pair = [f"{side}_{rank}" for side in _SIDES]
        deviations = [
            scale_and_clip(col(name) - centre, scale) for name in neighbour_pair
        ]
        inverse_distances = [
            coalesce_zero(CADENCE_SECONDS / F.abs(col(f"{name}_slot") - col("slot")))
            for name in neighbour_pair
        ]
        features[f"plain_{rank}"] = deviations[0] + deviations[1]
        features[f"near_{rank}"] = (
            deviations[0] * inverse_distances[0] + deviations[1] * inverse_distances[1]
        )
    return (
        slots.filter(col("earlier_0").isNotNull())
        .withColumn(
            "centre",
            _mean_of_side_medians({name: col(name) for name in _NEIGHBOUR_COLUMNS}),
        )
        .withColumn("scale", robust_scale(spread, centre))
        .withColumns(features | {"fold": assign_fold("device_id", NUM_FOLDS)})
    )


def _with_empty_slots(observed_slots: DataFrame) -> DataFrame:
    """Add a row per empty slot, derived from the preceding observed slot.

    Each new row inherits that slot's neighbours, shifted so that the slot itself is the nearest earlier neighbour.
    """
    is_observed = col("step") == 0
    shifted_columns = {
        "slot": col("slot") + col("step") * CADENCE_SECONDS,
        "value": when(is_observed, col("value")),
    }
    for base_column, suffix in (("value", ""), ("slot", "_slot")):
        lag_columns = [
            base_column,
            *[f"earlier_{rank}{suffix}" for rank in range(NEIGHBOURS_PER_SIDE)],
        ]
        for source, target in zip(lag_columns, lag_columns[1:]):
            shifted_columns[target] = when(is_observed, col(target)).otherwise(
                col(source)
            )
    return repeat(
        observed_slots,
        integer_divide(col("later_0_slot") - col("slot"), CADENCE_SECONDS),
        "step",
    ).withColumns(shifted_columns)


def impute_gap_values(readings: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each series' interior slots, with the ``actual`` value and neighbour ``midpoint``.

    A linear model weights the three nearest observed slots on each side by rank and distance. Each meter is scored
    by the model trained on the other folds of meters, so the errors on observed slots are out-of-sample.
    """
    observed_slots = materialize(_with_neighbours(readings))
    centre, scale = col("centre"), col("scale")
    examples = _with_features(observed_slots).withColumn(
        "target", scale_and_clip(col("value") - centre, scale)
    )
    gram_matrices = compute_gram_matrices(
        examples, [*_FEATURES, "target"], col("fold"), NUM_FOLDS
    )
    models = [
        solve_ridge(
            sum(gram_matrices[fold] for fold in range(NUM_FOLDS) if fold != test_fold)
        )
        for test_fold in range(NUM_FOLDS)
    ]
    correction = sum(
        col(name) * lit(list(fold_weights))[col("fold")]
        for name, *fold_weights in zip(_FEATURES, *models)
    )
    return _with_features(_with_empty_slots(observed_slots)).select(
        *SERIES_KEYS,
        "slot",
        col("value").alias("actual"),
        midpoint("earlier_0", "later_0").alias("midpoint"),
        (centre + scale * correction).alias("estimate"),
    )
