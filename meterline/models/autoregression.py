"""First-order autoregressive (AR(1)) models, fitted per series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    regr_intercept,
    regr_slope,
    sqrt,
)

from meterline.operators.readings import compute_slot_steps
from meterline.schemas import SERIES_KEYS


def fit_autoregression(readings: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per series, fit a least-squares regression of each slot's value on the immediately preceding slot's value.

    ``rmse`` is computed from individual residuals, because deriving it from variances would lose the error of a
    near-perfect fit to floating-point cancellation.
    """
    current_value = col("value")
    next_value = col("next_value")
    series_window = Window.partitionBy(*SERIES_KEYS)
    coefficients = {
        "slope": regr_slope(next_value, current_value).over(series_window),
        "intercept": regr_intercept(next_value, current_value).over(series_window),
    }
    residual = next_value - col("intercept") - col("slope") * current_value
    return (
        compute_slot_steps(readings)
        .filter((col("steps") == 1) & next_value.isNotNull())
        .withColumns(coefficients)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("pairs"),
            *[first(name).alias(name) for name in coefficients],
            sqrt(avg(residual * residual)).alias("rmse"),
            (F.min(current_value) < F.max(current_value)).alias("varies"),
        )
        .filter((col("pairs") >= min_pairs) & col("varies"))
        .drop("varies")
    )
