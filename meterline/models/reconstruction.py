"""Impute long outages from the meters that kept reporting.

Series are clustered by load shape, and the mean of each cluster is a *pattern*. Every series is regressed on
each of these few patterns, and its outages are imputed from the best-fitting one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    map_contains_key,
    map_from_entries,
    regr_intercept,
    regr_r2,
    regr_slope,
    sort_array,
    struct,
    try_divide,
    when,
)

from meterline.functions.numbers import midpoint
from meterline.functions.times import CADENCE_SECONDS, floor_to
from meterline.models.shapes import assign_clusters, build_load_profiles
from meterline.operators.joins import join_null_safe
from meterline.operators.medians import compute_median_levels
from meterline.operators.readings import explode_slot_grid, compute_slot_steps
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

PATTERN_SECONDS = 300
MIN_FITTED_INTERVALS = 6


def impute_outages_from_fleet(
    readings: DataFrame, longer_than_seconds: int = 600
) -> DataFrame:
    """Return an ``estimate`` for every empty slot of a long outage, alongside the ``midpoint`` used in cleaning.

    ``pattern_id`` is the best-fitting pattern with at least one meter reporting at the time, and ``fit`` is its
    R-squared for the series. If there is no such pattern, both are null and the estimate falls back to the midpoint.
    """
    levels = materialize(
        _with_own_pattern(materialize(compute_median_levels(readings, PATTERN_SECONDS)))
    )
    patterns = materialize(
        levels.dropna(subset="own_pattern")
        .groupBy(col("own_pattern").alias("pattern_id"), "interval_start")
        .agg(avg("own_shape").alias("shape"), count("*").alias("members"))
    )
    shapes_by_interval = patterns.groupBy("interval_start").agg(
        map_from_entries(collect_list(struct("pattern_id", "shape"))).alias("shapes")
    )
    outages = compute_slot_steps(readings).filter(
        col("steps") * CADENCE_SECONDS > longer_than_seconds
    )
    missing_slots = (
        explode_slot_grid(
            join_null_safe(
                outages, _fit_pattern_regressions(levels, patterns), SERIES_KEYS, "left"
            )
        )
        .filter(col("step") > 0)
        .withColumn("interval_start", floor_to("slot", PATTERN_SECONDS))
        .join(shapes_by_interval, "interval_start", "left")
        .withColumn(
            "best",
            get(
                F.filter(
                    "fits", lambda fit: map_contains_key("shapes", fit["pattern_id"])
                ),
                0,
            ),
        )
    )
    best_fit = col("best")
    fallback = midpoint("value", "next_value")
    prediction = (
        best_fit["intercept"]
        + best_fit["slope"] * col("shapes")[best_fit["pattern_id"]]
    )
    estimate = coalesce(prediction, fallback).alias("estimate")
    return missing_slots.select(
        *SERIES_KEYS,
        "slot",
        estimate,
        fallback.alias("midpoint"),
        "best.pattern_id",
        "best.fit"
    )


def _with_own_pattern(levels: DataFrame) -> DataFrame:
    """Add the series' cluster ID as ``own_pattern`` and the level's z-score as ``own_shape``."""
    clusters = assign_clusters(build_load_profiles(levels)).select(
        *SERIES_KEYS, "mean", "deviation", "cluster_id"
    )
    z_score = (col("level") - col("mean")) / col("deviation")
    return join_null_safe(levels, clusters, SERIES_KEYS, "left").select(
        *levels.columns,
        col("cluster_id").alias("own_pattern"),
        z_score.alias("own_shape")
    )


def _fit_pattern_regressions(levels: DataFrame, patterns: DataFrame) -> DataFrame:
    """Regress each series on each pattern and collect the results in ``fits``, sorted by descending R-squared.

    A series' own pattern uses the leave-one-out mean. Otherwise its own values would inflate its fit to a small cluster.
    """
    shape = col("shape")
    member_count = col("members")
    leave_one_out_mean = try_divide(
        shape * member_count - col("own_shape"), member_count - 1
    )
    predictor = when(
        col("own_pattern") == col("pattern_id"), leave_one_out_mean
    ).otherwise(shape)
    return (
        levels.join(patterns, "interval_start")
        .withColumn("shape", predictor)
        .groupBy(*SERIES_KEYS, "pattern_id")
        .agg(
            count("shape").alias("intervals"),
            regr_r2("level", "shape").alias("fit"),
            regr_slope("level", "shape").alias("slope"),
            regr_intercept("level", "shape").alias("intercept"),
        )
        .filter((col("intervals") >= MIN_FITTED_INTERVALS) & (col("slope") > 0))
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(
                collect_list(struct("fit", "pattern_id", "slope", "intercept")),
                asc=False,
            ).alias("fits")
        )
    )
