"""Embedding validation and vector operations for Spark columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
    sqrt,
    transform,
    zip_with,
)

from meterline.functions.columns import bind_once


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is a non-zero vector of finite values. Relies on Spark sorting NaN above infinity."""
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ~exists("embedding", isnull)
    )
    return coalesce(is_finite & ((min_value != 0) | (max_value != 0)), lit(False))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def normalize_vector(vector: Column) -> Column:
    """L2-normalize a valid vector in double precision, using the same two-step scaling as ``normalize_rows``."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor,
            lambda bound_divisor: transform(
                values, lambda value: value / bound_divisor
            ),
        )

    max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
    return bind_once(
        divide_elements(vector, max_abs),
        lambda scaled: divide_elements(scaled, sqrt(dot(scaled, scaled))),
    )


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``embedding`` column to a float64 matrix. Embeddings must be valid and of equal dimension."""
    values = pc.list_flatten(batch["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(batch), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, dividing by its maximum absolute value first to avoid overflow or underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
