"""Queries for gap filling, resampling and value repair."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import filling
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only the missing readings of each series, using linear interpolation.

    Unlike the cleaner, this never inserts an estimate within five seconds of the next measurement, so values can be
    summed without double counting. Timestamps are in microseconds.
    """
    return filling.fill_linear(dataset.readings(spark, data_dir))


FILL_LINEAR_SQL = f"""
WITH {sql.TIMED_CTES},
instants AS (SELECT device_id, signal_name, floor(t * 1e6)::BIGINT AS a, avg(value) AS v FROM usable GROUP BY ALL),
pairs AS (
    SELECT *, lead(a) OVER w AS b, lead(v) OVER w AS next_v
    FROM instants WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY a)
)
SELECT device_id, signal_name, a AS t_micros, v AS value, false AS is_filled FROM instants
UNION ALL
SELECT device_id, signal_name, x, v + (next_v - v) * ((x - a) / (b - a)), true
FROM (SELECT *, unnest(generate_series(a + 10000000, b - 5000000, 10000000)) AS x FROM pairs)
"""


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a 10-second grid, forward-filling gaps for up to five minutes.

    A common grid lets series be joined and compared. No value depends on a later reading. ``age_seconds`` gives
    the age of each value; after five minutes the value is null.
    """
    return filling.resample_to_grid(dataset.readings(spark, data_dir))


RESAMPLE_TO_GRID_SQL = f"""
WITH {sql.GRID_CTES}
SELECT device_id, signal_name, slot, if(age = 0, readings, 0) AS readings, age AS age_seconds,
       if(age <= 300, value, NULL) AS value
FROM grid
"""


def fill_by_series_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to the grid and fill its gaps with the strategy configured in its rules.

    Forward fill suits a steady load and interpolation a changing one. If the rules specify several strategies, the
    order of precedence is linear, midpoint, previous. The default is midpoint.
    """
    return filling.fill_by_strategy(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


FILL_BY_SERIES_STRATEGY_SQL = f"""
WITH {sql.GRID_CTES},
strategies AS (
    SELECT device_id, signal_name, min(lower(trim(fill_strategy, ' '))) AS chosen FROM range_rules
    WHERE lower(trim(fill_strategy, ' ')) IN ('linear', 'midpoint', 'previous') GROUP BY ALL
)
SELECT device_id, signal_name, slot, coalesce(chosen, 'midpoint') AS strategy,
       CASE WHEN age = 0 OR strategy = 'previous' THEN value
            WHEN strategy = 'linear' THEN value + (next_value - value) * (age / span) ELSE filled END AS value,
       age > 0 AS is_filled
FROM grid LEFT JOIN strategies USING (device_id, signal_name)
"""


def compare_fill_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fill strategies by leave-one-out cross-validation and select the best for each series.

    Each non-empty interior slot is held out and estimated from its neighbours. The strategy with the lowest mean
    absolute error is the suggested ``fill_strategy`` for the series.
    """
    return filling.compare_strategies(dataset.readings(spark, data_dir))


COMPARE_FILL_STRATEGIES_SQL = f"""
WITH {sql.SLOTS_CTES},
trials AS (
    SELECT *, lag(slot) OVER w AS a, lag(value) OVER w AS va, lead(slot) OVER w AS b, lead(value) OVER w AS vb
    FROM slots WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY slot) QUALIFY a + b IS NOT NULL
),
errors AS (
    SELECT device_id, signal_name, count(*) AS trials, avg(abs((va + vb) / 2 - value)) AS midpoint_error,
           avg(abs(va + (vb - va) * (slot - a) / (b - a) - value)) AS linear_error,
           avg(abs(va - value)) AS previous_error
    FROM trials GROUP BY ALL
)
SELECT *, CASE WHEN midpoint_error <= least(linear_error, previous_error) + 1e-9 THEN 'midpoint'
               WHEN linear_error <= previous_error + 1e-9 THEN 'linear' ELSE 'previous' END AS best_strategy
FROM errors
"""


def repair_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range readings with replacement values imputed from their valid neighbours.

    Error codes and spikes would distort every total. The replacement is the midpoint of the in-range values at the
    nearest earlier and later timestamps. Series without a rule are excluded.
    """
    return filling.repair_out_of_range(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


REPAIR_OUT_OF_RANGE_SQL = f"""
WITH {sql.RANGE_CHECKED_CTES},
goods AS (SELECT device_id, signal_name, t, avg(value) AS mean FROM judged WHERE good GROUP BY ALL)
SELECT r.device_id, r.signal_name, t_measurement, value, a.mean AS good_before, b.mean AS good_after,
       (a.mean + b.mean) / 2 AS repaired_value
FROM (FROM judged WHERE NOT good) r
ASOF LEFT JOIN goods a ON a.device_id = r.device_id AND a.signal_name = r.signal_name AND a.t < r.t
ASOF LEFT JOIN goods b ON b.device_id = r.device_id AND b.signal_name = r.signal_name AND b.t > r.t
"""
