"""Which meters to visit next, learned from the findings of earlier visits."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    median,
    sqrt,
    struct,
    try_divide,
    when,
)

from meterline.functions.numbers import is_finite
from meterline.functions.times import DAY, floor_to
from meterline.models.linear import assign_fold, robust_scale, weighted_sum
from meterline.operators.checks import with_in_range
from meterline.operators.readings import with_time
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

INTERVAL_SECONDS = 300
NUM_FOLDS = 5
FAULT_FEATURES = ("missing", "out_of_range", "stuck", "spiky", "noise")


def compute_fault_features(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per device, its ``readings`` and how strongly its worst series shows each of ``SYMPTOMS``, from 0 to 1.

    Missing values and values out of range are shares of the readings. Stuck and spiky are shares of the
    five-minute intervals, whose range of values is zero or far above the day's usual one. Noise is that usual
    range against the level. Every share starts from a few sound observations, so stray rows do not count.
    """
    value = when(is_finite("value"), col("value").cast("double"))
    intervals = (
        with_in_range(with_time(readings.dropna(subset="device_id")), rules)
        .groupBy(*SERIES_KEYS, floor_to("t", INTERVAL_SECONDS).alias("slot"))
        .agg(
            count("*").alias("readings"),
            count(value).alias("values"),
            count_if(~col("in_range")).alias("violations"),
            avg(F.abs(value)).alias("level"),
            (F.max(value) - F.min(value)).alias("range"),
        )
    )
    own, usual = col("range"), col("usual_range")
    reading_base = F.sum("readings") + 100
    interval_base = count("*") + 5
    shares = {
        "missing": F.sum(col("readings") - col("values")) / reading_base,
        "out_of_range": F.sum("violations") / reading_base,
        "stuck": count_if((col("values") >= 8) & (own == 0) & (usual > 0))
        / interval_base,
        "spiky": count_if(own > 3 * robust_scale(usual, col("level"))) / interval_base,
        "noise": F.sum(try_divide(usual, usual + col("level"))) / interval_base,
    }
    return (
        intervals.withColumn(
            "usual_range",
            median("range").over(
                Window.partitionBy(*SERIES_KEYS, floor_to("slot", DAY))
            ),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("readings").alias("series_readings"),
            *[shares[name].alias(name) for name in FAULT_FEATURES]
        )
        .groupBy("device_id")
        .agg(
            F.sum("series_readings").alias("readings"),
            *[sqrt(F.max(name)).alias(name) for name in FAULT_FEATURES]
        )
        .fillna(0.0, subset=FAULT_FEATURES)
    )


def get_latest_labels(inspections: DataFrame) -> DataFrame:
    """Per device, the ``label`` from its latest visit that had a finding."""
    latest = F.max(struct("inspected_at", "inspection_id", "faulty"))
    return (
        inspections.dropna(subset=["device_id", "faulty"])
        .groupBy("device_id")
        .agg(latest["faulty"].alias("label"))
    )


def classify_faulty_meters(
    readings: DataFrame, rules: DataFrame, inspections: DataFrame
) -> DataFrame:
    """A ``fault_score`` for every device, from a logistic regression on the labelled devices of other folds."""
    devices = compute_fault_features(readings, rules).join(
        get_latest_labels(inspections), "device_id", "left"
    )
    devices = materialize(
        devices.withColumn("fold", assign_fold("device_id", NUM_FOLDS))
    )
    labelled = devices.dropna(subset="label")
    classes = labelled.select("fold", "label").distinct().collect()

    def score_of(fold: int) -> Column:
        has_both = len({label for other, label in classes if other != fold}) == 2
        score = (
            _fit_fault_score(labelled.filter(col("fold") != fold))
            if has_both
            else lit(0.5)
        )
        return when(col("fold") == fold, score)

    # A fit is a chain of small jobs, so the folds run side by side.
    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        fits = [
            pool.submit(inheritable_thread_target(devices.sparkSession)(score_of), fold)
            for fold in range(NUM_FOLDS)
        ]
    scores = [fit.result() for fit in fits]
    return devices.select(
        "device_id", "readings", "label", coalesce(*scores).alias("fault_score")
    )


def _fit_fault_score(training: DataFrame) -> Column:
    """Fit a model, and return its probability of a fault as an expression, so that one pass scores all folds."""
    examples = training.select(
        array_to_vector(array(*FAULT_FEATURES)).alias("features"),
        col("label").cast("double"),
    )
    model = LogisticRegression(regParam=0.02, tol=1e-4).fit(examples)
    return 1 / (
        1
        + exp(
            -weighted_sum(FAULT_FEATURES, model.coefficients.toArray())
            - model.intercept
        )
    )
