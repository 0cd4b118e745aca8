"""Queries that fit models and return their results."""

from pyspark.sql import DataFrame, SparkSession

from meterline.models import (
    anomalies,
    autoregression,
    faulty_meters,
    forecast,
    gap_values,
    limits,
    reconstruction,
    shapes,
    similarity,
    smoothing,
)
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def derive_range_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive range limits for each series by iterative sigma clipping.

    The limits are suggestions for series that have no rule yet. Values beyond three standard deviations are removed
    until convergence, for at most 20 iterations. The limits are the mean of the remaining values plus or minus
    three standard deviations.
    """
    return limits.derive_range_limits(dataset.readings(spark, data_dir))


DERIVE_RANGE_LIMITS_SQL = """
WITH RECURSIVE clipping AS (
    SELECT device_id, signal_name, 0 AS rounds, count(*) AS total, list(value::DOUBLE) AS remaining
    FROM meter_readings WHERE isfinite(value) GROUP BY device_id, signal_name
    UNION ALL
    SELECT device_id, signal_name, rounds + 1, total, [v FOR v IN remaining IF abs(v - m) <= 3 * s + 1e-9] AS fewer
    FROM (SELECT *, list_avg(remaining) AS m, list_stddev_pop(remaining) AS s FROM clipping WHERE rounds < 20)
    WHERE len(fewer) < len(remaining)
)
SELECT device_id, signal_name, rounds, len(remaining) AS kept, total - kept AS removed,
       list_avg(remaining) - 3 * list_stddev_pop(remaining) AS low,
       list_avg(remaining) + 3 * list_stddev_pop(remaining) AS high
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id, signal_name)
"""


def smooth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-minute half-life to each series.

    Weights decay by elapsed time rather than by reading count, so earlier values have little effect after a long
    gap. There is no lookahead, as in a live display.
    """
    return smoothing.smooth_exponentially(dataset.readings(spark, data_dir))


def fill_smooth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to the grid and apply a Whittaker smoother to fill gaps and remove noise.

    ``fitted`` balances fit to the readings against differences between adjacent slots. It uses both earlier and
    later values, so it suits offline analysis.
    """
    return smoothing.fill_smooth_curve(dataset.readings(spark, data_dir))


def fit_series_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model per series, predicting each value from the previous one.

    A slope near 1 with a small ``rmse`` indicates a meter whose gaps are easy to fill. A series needs at least 30
    pairs of adjacent slots and must not be constant.
    """
    return autoregression.fit_autoregression(dataset.readings(spark, data_dir))


FIT_SERIES_AUTOREGRESSION_SQL = f"""
WITH {sql.GRID_CTES},
fits AS (
    SELECT *, regr_slope(next_value, value) OVER w AS slope, regr_intercept(next_value, value) OVER w AS intercept
    FROM spans WHERE span = 10 WINDOW w AS (PARTITION BY device_id, signal_name)
)
SELECT device_id, signal_name, count(*) AS pairs, slope, intercept,
       sqrt(avg((next_value - intercept - slope * value) ** 2)) AS rmse
FROM fits GROUP BY device_id, signal_name, slope, intercept HAVING pairs >= 30 AND min(value) < max(value)
"""


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five nearest neighbours by load shape among other meters.

    These are good candidates for imputing a long gap. Shapes are centred and normalized quarter-hour medians,
    compared within a signal. A ``similarity`` of 1 means identical shapes.
    """
    return similarity.find_similar_series(dataset.readings(spark, data_dir))


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series to one of eight load shape clusters.

    Fill strategies and limits can then be chosen per cluster. A large ``distance`` indicates a series that fits no
    cluster well. Short and constant series are excluded.
    """
    return shapes.cluster_load_shapes(dataset.readings(spark, data_dir))


def forecast_next_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five-minute intervals for the last 20% of the time range, training on the first 80%.

    Each forecast is returned with the ``actual`` median level and the ``previous_level``, which serves as the naive
    baseline.
    """
    return forecast.forecast_next_interval(dataset.readings(spark, data_dir))


def learn_gap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a value for every interior slot of each series with a trained model.

    The model never sees the slot that it predicts. Non-empty slots can therefore be used to evaluate ``estimate``
    against the cleaner's ``midpoint``, while empty slots provide the imputed values.
    """
    return gap_values.impute_gap_values(dataset.readings(spark, data_dir))


def fill_outages_from_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute long outages from the load patterns of the meters that kept reporting.

    Load varies too much over gaps longer than ten minutes for a constant midpoint to be accurate. Returns one row
    per empty slot in such an outage.
    """
    return reconstruction.impute_outages_from_fleet(dataset.readings(spark, data_dir))


def classify_faulty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely each meter is to be found faulty on inspection.

    Site visits are expensive, and the scores help prioritize them. The model is trained on past inspection results,
    but never on a meter's own, so scores of inspected and uninspected meters are comparable.
    """
    tables = (
        read(spark, data_dir)
        for read in (dataset.readings, dataset.rules, dataset.inspections)
    )
    return faulty_meters.classify_faulty_meters(*tables)


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quarter hours of all series by anomaly score.

    This detects anomalies that the rule-based checks do not cover. Each quarter hour is compared with the baseline
    of its own series, and ``main_trait`` names the feature that deviates most.
    """
    return anomalies.score_anomalies(dataset.readings(spark, data_dir))
