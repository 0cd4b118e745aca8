"""Unsupervised anomaly detection on quarter-hour intervals, without predefined thresholds."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
)

from meterline.functions.times import QUARTER_HOUR, floor_to
from meterline.models.linear import (
    scale_and_clip,
    compute_gram_matrices,
    robust_scale,
    weighted_sum,
)
from meterline.operators.readings import compute_slot_means
from meterline.operators.windows import with_global_row_number
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

ANOMALY_FEATURES = ("level", "spread", "jump", "repeats", "coverage")

# Interdecile range (P90 - P10) of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563

# Regularisation that keeps low-variance or highly correlated features from dominating the scores.
MIN_DEVIATION = 0.05
SHRINKAGE = 0.1


def compute_quarter_hour_features(readings: DataFrame) -> DataFrame:
    """Compute ``ANOMALY_FEATURES`` per series and quarter hour, as deviations from the series' medians.

    The features are the median level, standard deviation, largest change between slots, fraction of repeated
    values and number of non-empty slots. All are scale-invariant, so they are comparable across the fleet.
    """
    abs_diff = F.abs(
        col("value")
        - lag("value").over(
            Window.partitionBy(*SERIES_KEYS, "quarter_start").orderBy("slot")
        )
    )
    quarter_hour_stats = (
        compute_slot_means(readings)
        .withColumn("quarter_start", floor_to("slot", QUARTER_HOUR))
        .withColumn("step", abs_diff)
        .groupBy(*SERIES_KEYS, "quarter_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.median("value").alias("level"),
            stddev_pop("value").alias("spread"),
            coalesce(F.max("step"), lit(0.0)).alias("jump"),
            (count_if(col("step") == 0) / count("*")).alias("repeats"),
            count("*").alias("coverage"),
        )
        .withColumns(
            {
                f"usual_{name}": F.median(name).over(Window.partitionBy(*SERIES_KEYS))
                for name in ANOMALY_FEATURES
            }
        )
    )
    scale = robust_scale(col("usual_spread"), col("usual_level"))

    def log_ratio(name: str, smoothing: Column | float) -> Column:
        return log((col(name) + smoothing) / (col(f"usual_{name}") + smoothing))

    features = {
        "level": asinh((col("level") - col("usual_level")) / (4 * scale)),
        "spread": log_ratio("spread", scale / 4),
        "jump": log_ratio("jump", scale),
        "repeats": col("repeats") - col("usual_repeats"),
        "coverage": log_ratio("coverage", 10),
    }
    return quarter_hour_stats.select(
        *SERIES_KEYS,
        "quarter_start",
        "readings",
        *[features[name].alias(name) for name in ANOMALY_FEATURES],
    )


def score_anomalies(readings: DataFrame) -> DataFrame:
    """Score and rank each series' quarter hours by Mahalanobis distance from the fleet-wide feature medians.

    Centre and scale are estimated from quantiles and correlations from clipped values, so outliers do not skew
    the baseline. ``main_trait`` is the feature with the largest deviation, ``anomaly_rank`` is 1 for the fleet's
    most anomalous quarter hour, and ``series_rank`` is the minimum ``anomaly_rank`` within the series.
    """
    features = _standardize_features(
        materialize(compute_quarter_hour_features(readings))
    )
    top_feature = greatest(
        *[
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in ANOMALY_FEATURES
        ]
    )
    scored = features.select(
        *SERIES_KEYS,
        "quarter_start",
        "readings",
        _fit_mahalanobis_distance(features).alias("anomaly_score"),
        top_feature["name"].alias("main_trait"),
    ).withColumn("normality", -col("anomaly_score"))
    ranked = with_global_row_number(
        scored, ["normality", *SERIES_KEYS, "quarter_start"], "anomaly_rank"
    ).drop("normality")
    return ranked.withColumn(
        "series_rank", F.min("anomaly_rank").over(Window.partitionBy(*SERIES_KEYS))
    )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Convert features to robust z-scores, using fleet medians and standard deviations estimated from deciles."""
    deciles = features.agg(
        *[percentile_approx(name, [0.1, 0.5, 0.9]) for name in ANOMALY_FEATURES]
    ).first()
    z_scores = {}
    for name, feature_deciles in zip(ANOMALY_FEATURES, deciles):
        p10, median, p90 = feature_deciles or (0, 0, 0)
        z_scores[name] = (col(name) - median) / max(
            (p90 - p10) / NORMAL_INTERDECILE_RANGE, MIN_DEVIATION
        )
    return features.withColumns(z_scores)


def _fit_mahalanobis_distance(features: DataFrame) -> Column:
    """Estimate the covariance of standardized features and return the Mahalanobis distance as a column expression."""
    clipped = features.select(
        *[scale_and_clip(col(name), lit(1)).alias(name) for name in ANOMALY_FEATURES],
        lit(1.0).alias("one"),
    )
    gram_matrix = compute_gram_matrices(clipped, clipped.columns)[0]
    num_rows = max(gram_matrix[-1, -1], 1)
    covariance = gram_matrix[:-1, :-1] / num_rows + SHRINKAGE * np.eye(
        len(ANOMALY_FEATURES)
    )
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    return sqrt(
        sum(
            F.pow(weighted_sum(ANOMALY_FEATURES, weights), 2)
            for weights in whitening_matrix
        )
    )
