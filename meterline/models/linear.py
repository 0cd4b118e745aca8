"""Linear models on a few features, fitted from a Gram matrix computed in one aggregation.

Gram matrices are additive over any split of the rows, so one pass also yields the model for every held-out fold.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from meterline.functions.numbers import clamp

RIDGE_PENALTY = 1.0
CLIP_LIMIT = 4.0


def assign_fold(device_id_col: str, num_folds: int) -> Column:
    """Hash a device ID to a cross-fitting fold, independently of readings and labels."""
    return pmod(xxhash64(device_id_col), lit(num_folds)).cast("int")


def robust_scale(spread: Column, level: Column) -> Column:
    """Return a scale for normalizing deviations that is positive even for a constant series."""
    return spread + 0.02 * F.abs(level) + 1e-9


def scale_and_clip(deviation: Column, scale: Column) -> Column:
    """Divide a deviation by ``scale`` and clip it so outliers cannot dominate a fit. Nulls become 0."""
    return clamp(coalesce(deviation / scale, lit(0.0)), -CLIP_LIMIT, CLIP_LIMIT)


def compute_gram_matrices(
    df: DataFrame,
    columns: Sequence[str],
    fold: Column | None = None,
    num_folds: int = 1,
) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise column products) for each fold, indexed from 0."""
    upper_indices = np.triu_indices(len(columns))
    sums_sql = ", ".join(
        f"sum(`{columns[i]}` * `{columns[j]}`)" for i, j in zip(*upper_indices)
    )
    grouped = df.groupBy((lit(0) if fold is None else fold).alias("fold"))
    matrices = np.zeros((num_folds, len(columns), len(columns)))
    for fold_id, values in grouped.agg(expr(f"array({sums_sql})")).collect():
        matrices[fold_id][upper_indices] = matrices[fold_id][upper_indices[::-1]] = (
            values
        )
    return matrices


def solve_ridge(gram_matrix: np.ndarray) -> list[float]:
    """Return ridge weights that predict a Gram matrix's last column from the others, or zeros if there were no rows."""
    feature_gram = gram_matrix[:-1, :-1]
    return np.linalg.solve(
        feature_gram + RIDGE_PENALTY * np.eye(len(feature_gram)), gram_matrix[:-1, -1]
    ).tolist()


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return reduce(
        operator.add,
        [
            col(name) * float(weight)
            for name, weight in zip(columns, weights, strict=True)
        ],
    )
