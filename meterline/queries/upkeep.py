"""Queries that repair and audit the input data."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import upkeep
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def rescue_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled series names and convert millisecond timestamps to seconds.

    Run this before cleaning, which would otherwise estimate values that were actually measured. A name is only
    changed if it matches exactly one series in the rules table.
    """
    return upkeep.repair_readings(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


RESCUE_READINGS_SQL = f"""
WITH proper AS (
    SELECT device_id, signal_name, {sql.NORMALIZED_NAMES} AS tidied
    FROM (SELECT DISTINCT device_id, signal_name FROM range_rules) QUALIFY count(*) OVER (PARTITION BY tidied) = 1
),
numbers AS (
    SELECT *, {sql.NORMALIZED_NAMES} AS tidied, TRY_CAST(t_measurement AS DOUBLE) AS m, TRY_CAST(t_report AS DOUBLE) AS r,
           (m >= 1e12 AND m < 1e13) IS TRUE AS m_in_millis, (r >= 1e12 AND r < 1e13) IS TRUE AS r_in_millis
    FROM meter_readings
)
SELECT if(m_in_millis, {sql.epoch_text("m / 1000")}, t_measurement) AS t_measurement,
       if(r_in_millis, {sql.epoch_text("r / 1000")}, t_report) AS t_report,
       coalesce(p.device_id, n.device_id) AS device_id, coalesce(p.signal_name, n.signal_name) AS signal_name, value,
       (p.device_id <> n.device_id OR p.signal_name <> n.signal_name) IS TRUE AS renamed,
       m_in_millis OR r_in_millis AS rescaled
FROM numbers n LEFT JOIN proper p USING (tidied)
"""


def audit_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each series' range rules for configuration errors and count the values they reject.

    The rules are maintained manually, and an incorrect rule silently rejects valid readings. ``finding`` is the
    series' most severe issue, or "ok".
    """
    return upkeep.audit_rules(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


AUDIT_RANGE_RULES_SQL = f"""
WITH entries AS (
    SELECT *, lower(trim(fill_strategy, ' ')) AS strategy, strategy IN ('linear', 'midpoint', 'previous') AS known,
           low <= high AND NOT EXISTS ({sql.SERIES_RULES_SUBQUERY} AND k.low < r.low AND k.high >= r.low) AS opens_band
    FROM range_rules r
),
series AS (
    SELECT device_id, signal_name, count(*) AS rules, count(*) FILTER (low > high) AS inverted_rules,
           count(DISTINCT strategy) FILTER (known) AS strategies, count(*) FILTER (NOT known) AS unknown_strategies,
           count(DISTINCT low) FILTER (opens_band) AS bands
    FROM entries GROUP BY ALL
),
verdicts AS (
    SELECT device_id, signal_name, count(*) AS checked, count(*) FILTER (NOT good) AS rejected
    FROM (SELECT *, {sql.MATCHES_ANY_RULE} AS good FROM meter_readings r WHERE value IS NOT NULL) GROUP BY ALL
)
SELECT series.*, coalesce(checked, 0) AS checked_values, coalesce(rejected, 0) AS rejected_values,
       CASE WHEN inverted_rules > 0 THEN 'inverted' WHEN 2 * rejected > checked THEN 'rejects_most'
            WHEN strategies > 1 THEN 'strategy_conflict' WHEN unknown_strategies > 0 THEN 'unknown_strategy'
            WHEN bands < rules THEN 'redundant' ELSE 'ok' END AS finding
FROM series LEFT JOIN verdicts USING (device_id, signal_name)
"""


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each uploaded file that are new, match the stored data or conflict with it.

    Review this before a backfill: a file with mostly conflicts probably came from another meter or an incorrect
    clock. Every file gets a row, including rejected files and those with no usable readings.
    """
    return upkeep.reconcile_uploads(
        dataset.uploads(spark, data_dir), dataset.readings(spark, data_dir)
    )


RECONCILE_UPLOADS_SQL = f"""
WITH stored AS (
    WITH {sql.TIMED_CTES}
    SELECT device_id, signal_name, floor(t / 10) AS slot, min(value) AS low, max(value) AS high FROM usable GROUP BY ALL
),
{sql.UPLOADED_CTES}, {sql.timed_ctes("uploaded")},
compared AS (
    SELECT file_id, count(*) AS readings, count(*) FILTER (low IS NULL) AS new,
           count(*) FILTER (value BETWEEN low AND high) AS confirming,
           count(*) FILTER (value NOT BETWEEN low AND high) AS contradicting
    FROM (SELECT *, floor(t / 10) AS slot FROM usable WHERE device_id IS NOT NULL AND signal_name IS NOT NULL)
    LEFT JOIN stored USING (device_id, signal_name, slot) GROUP BY file_id
),
sizes AS (
    SELECT file_id, count(*) AS entries
    FROM (SELECT file_id FROM elements UNION ALL SELECT file_id FROM lines WHERE line NOT IN ('', header)) GROUP BY ALL
),
files AS (
    SELECT file_id, file_format = 'csv' OR (file_format = 'json'
           AND (entries IS NOT NULL OR regexp_full_match(file_text, '\\s*\\[\\s*\\]\\s*'))) AS accepted, entries
    FROM reading_files LEFT JOIN sizes USING (file_id)
)
SELECT file_id, coalesce(readings, 0) AS readings, coalesce(new, 0) AS new, coalesce(confirming, 0) AS confirming,
       coalesce(contradicting, 0) AS contradicting, coalesce(entries, 0) - coalesce(readings, 0) AS unusable,
       NOT accepted AS rejected
FROM files LEFT JOIN compared USING (file_id)
"""
