"""Reports on data coverage, reporting cadence and outages."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import coverage, outages
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated timestamps within each series, distinguishing duplicates from conflicts.

    Duplicates come from redelivery and are harmless. Different finite values at the same timestamp suggest a
    correction or meters that share an ID.
    """
    return coverage.conflicting_readings(dataset.readings(spark, data_dir))


CONFLICTING_READINGS_SQL = f"""
WITH {sql.TIMED_CTES}
SELECT device_id, signal_name, t AS t_measurement, count(*) AS copies, count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, distinct_values > 1 AS is_conflict
FROM (SELECT *, if(isfinite(value), value, NULL) AS v FROM timed) GROUP BY device_id, signal_name, t HAVING copies > 1
"""


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of occupied slots and the longest gap per series and hour.

    Completeness is relative to the 360 readings expected per hour. Hours in which only other series reported are
    included with a completeness of 0.
    """
    return coverage.compute_series_completeness(dataset.readings(spark, data_dir))


SERIES_COMPLETENESS_SQL = f"""
WITH {sql.SLOTS_CTES},
fences AS (
    SELECT *, unnest([hour_start - 10, hour_start + 3600]) AS slot, 0 AS readings
    FROM (SELECT *, unnest((SELECT list(DISTINCT slot // 3600 * 3600) FROM slots)) AS hour_start
          FROM (SELECT DISTINCT device_id, signal_name FROM slots))
),
holes AS (
    SELECT *, (slot - lag(slot) OVER (PARTITION BY device_id, signal_name, hour_start ORDER BY slot)) // 10 - 1 AS hole
    FROM (SELECT *, slot // 3600 * 3600 AS hour_start FROM slots UNION ALL BY NAME FROM fences)
)
SELECT device_id, signal_name, hour_start, sum(readings)::BIGINT AS readings, count(value) AS occupied_slots,
       count(value) / 360 AS completeness, max(hole) AS longest_hole
FROM holes GROUP BY ALL
"""


def cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the reporting intervals of each series.

    A step is the number of seconds between consecutive distinct timestamps. ``jitter_gaps`` counts steps that the
    cleaning stage treats as gaps but that are under 15 seconds, so no reading is actually missing.
    """
    return coverage.cadence_profile(dataset.readings(spark, data_dir))


CADENCE_PROFILE_SQL = f"""
WITH {sql.TIMED_CTES},
steps AS (
    SELECT *, lead(t) OVER (PARTITION BY device_id, signal_name ORDER BY t) AS later, later - t AS step,
           floor(later) - floor(t) > 10 AS is_gap
    FROM timed QUALIFY step > 0
)
SELECT device_id, signal_name, count(*) AS step_count, min(step) AS min_step, median(step) AS median_step,
       max(step) AS max_step, count(*) FILTER (is_gap) AS gaps, count(*) FILTER (is_gap AND step < 15) AS jitter_gaps
FROM steps GROUP BY ALL
"""


def series_roll_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the status of every expected or observed series.

    A series with a rule is ``active``, ``silent`` (last seen over ten minutes before the fleet's latest reading) or
    ``never_seen``. A series without one is ``misspelt`` if its normalized names match a rule, otherwise ``unknown``.
    """
    return coverage.series_roll_call(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


SERIES_ROLL_CALL_SQL = f"""
WITH mentions AS (
    SELECT device_id, signal_name, TRY_CAST(t_measurement AS DOUBLE) AS t, false AS is_rule FROM meter_readings
    UNION ALL SELECT device_id, signal_name, NULL, true FROM range_rules
),
series AS (
    SELECT device_id, signal_name, count(*) FILTER (NOT is_rule) AS readings,
           max(t) FILTER (t >= 0 AND t < 1e10) AS last_seen, bool_or(is_rule) AS has_rule,
           {sql.NORMALIZED_NAMES} AS tidied
    FROM mentions GROUP BY device_id, signal_name
)
SELECT device_id, signal_name, readings, last_seen,
       CASE WHEN has_rule AND last_seen IS NULL THEN 'never_seen'
            WHEN has_rule AND max(last_seen) OVER () - last_seen > 600 THEN 'silent'
            WHEN has_rule THEN 'active'
            WHEN bool_or(has_rule) OVER (PARTITION BY tidied) THEN 'misspelt' ELSE 'unknown' END AS status
FROM series
"""


def fleet_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which nearly the whole fleet stopped reporting.

    If fewer than 10% of the expected series report, the fault is attributed to the broker or network rather than
    the meters. A series is expected to report between its first and last readings.
    """
    return outages.find_fleet_outages(dataset.readings(spark, data_dir))


FLEET_OUTAGES_SQL = f"""
WITH {sql.TIMED_CTES},
present AS (SELECT DISTINCT device_id, signal_name, 10 * floor(t / 10)::BIGINT AS slot FROM timed),
expected AS (
    SELECT unnest(generate_series(min(slot), max(slot), 10)) AS slot FROM present GROUP BY device_id, signal_name
),
down AS (
    SELECT slot, sum(e) - sum(p) AS missing
    FROM (SELECT slot, 1 AS e, 0 AS p FROM expected UNION ALL SELECT slot, 0, 1 FROM present)
    GROUP BY slot HAVING 10 * sum(p) < sum(e)
)
SELECT min(slot) AS outage_start, max(slot) + 10 AS outage_end, sum(missing)::BIGINT AS missing_readings
FROM (SELECT *, slot - 10 * row_number() OVER (ORDER BY slot) AS run FROM down) GROUP BY run
"""


def outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters that go offline and recover together.

    Such meters probably share a line or a gateway. Two meters are linked if they have outages of over five minutes
    with the same start and end minutes. Each group is a connected component, identified by its smallest device ID.
    """
    return outages.outage_groups(dataset.readings(spark, data_dir))


OUTAGE_GROUPS_SQL = f"""
WITH RECURSIVE {sql.TIMED_CTES},
silences AS (
    SELECT device_id, floor(t / 60) AS a, floor(lead(t) OVER w / 60) AS b FROM timed WHERE device_id IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY t) QUALIFY lead(t) OVER w - t > 300
),
links AS (SELECT x.device_id AS one, y.device_id AS other FROM silences x JOIN silences y USING (a, b)),
reach AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON l.one = r.other)
SELECT device_id, outages, group_id, group_size
FROM (SELECT device_id, count(*) AS outages FROM silences GROUP BY ALL)
JOIN (SELECT one AS device_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL) USING (device_id)
"""
