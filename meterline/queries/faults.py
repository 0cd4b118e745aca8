"""Fault detection reports for meter readings."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import faults
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with the same value.

    A stuck register is not caught by range checks. A run must have at least ten readings and last at least three
    minutes. Gaps do not end a run.
    """
    return faults.stuck_value_runs(dataset.readings(spark, data_dir))


STUCK_VALUE_RUNS_SQL = f"""
WITH {sql.TIMED_CTES},
runs AS (
    SELECT *, dense_rank() OVER (PARTITION BY device_id, signal_name ORDER BY t, value)
              - dense_rank() OVER (PARTITION BY device_id, signal_name, value ORDER BY t) AS run
    FROM usable
)
SELECT device_id, signal_name, min(t) AS run_start, max(t) AS run_end, value, count(*) AS readings
FROM runs GROUP BY device_id, signal_name, value, run HAVING readings >= 10 AND run_end - run_start >= 180
"""


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes with a Hampel filter.

    No range limits are required. The window covers a reading and five points on each side. A spike differs from the
    window median by more than six times the median absolute deviation (MAD), with a minimum threshold of 6.
    """
    return faults.spike_readings(dataset.readings(spark, data_dir))


SPIKE_READINGS_SQL = f"""
WITH {sql.TIMED_CTES},
points AS (
    SELECT *, list(value::DOUBLE) OVER (
        PARTITION BY device_id, signal_name ORDER BY t, value ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
    FROM (SELECT DISTINCT device_id, signal_name, t, value FROM usable)
)
SELECT device_id, signal_name, t AS t_measurement, value, local_median,
       list_median([abs(other - local_median) FOR other IN around]) AS local_spread
FROM (SELECT *, list_median(around) AS local_median FROM points)
WHERE abs(value - local_median) > 6 * greatest(local_spread, 1)
"""


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with rolling statistics over the preceding five minutes of its series.

    The statistics give an expected range that tracks the load. Readings with the same timestamp are excluded from
    the window, and ``outside_history`` is null when the window is empty.
    """
    return faults.compute_rolling_baseline(dataset.readings(spark, data_dir))


ROLLING_BASELINE_SQL = f"""
WITH {sql.TIMED_CTES}
SELECT device_id, signal_name, t_measurement, value, count(*) OVER w AS history_count,
       avg(value) OVER w AS history_mean, min(value) OVER w AS history_min, max(value) OVER w AS history_max,
       value NOT BETWEEN history_min AND history_max AS outside_history
FROM usable
WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY t RANGE BETWEEN 300 PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""


def range_violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' out-of-range episodes and their recovery times.

    Consecutive violations are grouped into one row that an operator can act on. A timestamp is in violation if any
    of its readings is out of range. ``recovered_at`` is null while an episode is ongoing.
    """
    return faults.range_violation_episodes(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


RANGE_VIOLATION_EPISODES_SQL = f"""
WITH {sql.RANGE_CHECKED_CTES},
instants AS (
    SELECT device_id, signal_name, t, count(bad) AS bad_rows, min(bad) AS low, max(bad) AS high
    FROM (SELECT *, if(good, NULL, value) AS bad FROM judged) GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (bad_rows = 0) OVER w AS run, lead(t) OVER w AS next_t
    FROM instants WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY t)
)
SELECT device_id, signal_name, min(t) AS episode_start, max(t) AS episode_end, sum(bad_rows)::BIGINT AS bad_readings,
       min(low) AS min_value, max(high) AS max_value, last(next_t ORDER BY t) AS recovered_at
FROM runs WHERE bad_rows > 0 GROUP BY device_id, signal_name, run
"""


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in the mean of each series.

    A sustained shift suggests a replaced or miscalibrated meter. The best split is returned for every series with
    at least 60 non-empty slots, so compare the two means to distinguish a real shift from noise.
    """
    return faults.level_shifts(dataset.readings(spark, data_dir))


LEVEL_SHIFTS_SQL = f"""
WITH {sql.SLOTS_CTES},
splits AS (
    SELECT device_id, signal_name, slot AS shift_slot, count(*) OVER earlier AS slots_before,
           avg(value) OVER earlier AS mean_before, avg(value) OVER rest AS mean_after, count(*) OVER rest AS others,
           slots_before * others / (slots_before + others) * (mean_after - mean_before) ** 2 AS gain
    FROM slots
    WINDOW earlier AS (
               PARTITION BY device_id, signal_name ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           rest AS (PARTITION BY device_id, signal_name ORDER BY slot DESC)
    QUALIFY least(slots_before, others) >= 30
)
SELECT device_id, signal_name, shift_slot, slots_before, mean_before, mean_after
FROM (SELECT *, max(gain) OVER (PARTITION BY device_id, signal_name) AS best FROM splits)
WHERE gain >= best - 1e-9 * (1 + best)
QUALIFY row_number() OVER (PARTITION BY device_id, signal_name ORDER BY shift_slot) = 1
"""


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each series' incoming and stored values.

    ``ks_distance`` is the Kolmogorov-Smirnov statistic, from 0 for identical distributions to 1 for non-overlapping
    ones. It also detects changes that do not affect the mean. A series needs at least 30 values in each sample.
    """
    return faults.value_drift(
        dataset.readings(spark, data_dir), dataset.records_to_parse(spark, data_dir)
    )


VALUE_DRIFT_SQL = f"""
WITH {sql.PARSED_CTES},
sides AS (
    SELECT device_id, signal_name, value, value AS stored, NULL AS fresh FROM meter_readings WHERE isfinite(value)
    UNION ALL SELECT device_id, signal_name, value, NULL, value FROM parsed WHERE isfinite(value)
),
shares AS (
    SELECT *, count(stored) OVER (w ORDER BY value) / count(stored) OVER w
              - count(fresh) OVER (w ORDER BY value) / count(fresh) OVER w AS difference
    FROM sides WINDOW w AS (PARTITION BY device_id, signal_name)
)
SELECT device_id, signal_name, count(stored) AS stored_count, count(fresh) AS fresh_count,
       avg(stored) AS stored_mean, avg(fresh) AS fresh_mean, max(abs(difference)) AS ks_distance
FROM shares GROUP BY ALL HAVING least(stored_count, fresh_count) >= 30
"""
