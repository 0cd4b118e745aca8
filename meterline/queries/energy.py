"""Energy reports."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import energy
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def quarter_hour_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measured and estimated energy per series and quarter hour.

    The quarter hour is the billing interval, and a bill must show what was estimated. Multiple readings in a slot
    are averaged, and an empty slot is filled with the midpoint of the values on either side of the gap.
    """
    return energy.quarter_hour_energy(dataset.readings(spark, data_dir))


QUARTER_HOUR_ENERGY_SQL = f"""
WITH {sql.GRID_CTES}
SELECT device_id, signal_name, slot // 900 * 900 AS quarter_start,
       count(*) FILTER (age = 0) AS measured_slots, count(*) FILTER (age > 0) AS estimated_slots,
       sum(if(age = 0, filled, 0)) AS measured_energy, sum(if(age > 0, filled, 0)) AS estimated_energy,
       sum(filled) AS total_energy
FROM grid GROUP BY ALL
"""


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15-minute sliding window with the highest energy for each series.

    Peak demand determines demand charges and connection capacity. The window may start at any slot, gaps are
    filled with midpoints, and ``measured_slots`` counts the slots in the window that have readings.
    """
    return energy.peak_demand(dataset.readings(spark, data_dir))


PEAK_DEMAND_SQL = f"""
WITH {sql.GRID_CTES},
stretches AS (
    SELECT device_id, signal_name, slot, sum(filled) OVER w AS energy, count(*) FILTER (age = 0) OVER w AS measured
    FROM grid WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY slot ROWS BETWEEN CURRENT ROW AND 89 FOLLOWING)
    QUALIFY count(*) OVER w = 90
)
SELECT device_id, signal_name, min(slot) AS peak_start, max(energy) AS peak_energy,
       arg_min(measured, slot) AS measured_slots
FROM (FROM stretches QUALIFY energy >= max(energy) OVER (PARTITION BY device_id, signal_name) - 1e-6) GROUP BY ALL
"""


def coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' share of the fleet's daily peak quarter hour.

    The power grid is sized for peak load, so its costs are allocated by each meter's contribution to that peak.
    Days are in UTC, and each signal has its own peak.
    """
    return energy.find_coincident_peaks(dataset.readings(spark, data_dir))


COINCIDENT_PEAKS_SQL = f"""
WITH quarters AS (
    SELECT *, sum(total_energy) OVER (PARTITION BY signal_name, quarter_start) AS fleet_energy
    FROM ({QUARTER_HOUR_ENERGY_SQL})
),
near_peak AS (
    FROM quarters
    QUALIFY fleet_energy >= max(fleet_energy) OVER (PARTITION BY signal_name, quarter_start // 86400) - 1e-6
)
SELECT device_id, signal_name, quarter_start AS peak_start, total_energy AS energy, fleet_energy,
       total_energy / nullif(fleet_energy, 0) AS share
FROM near_peak QUALIFY quarter_start = min(quarter_start) OVER (PARTITION BY signal_name, quarter_start // 86400)
"""


def net_export_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net export with an as-of join of each import reading to the meter's latest export reading.

    A meter's two signals rarely share a timestamp, so an equi-join would not work. The join tolerance is 30
    seconds; without a match, the last three columns are null.
    """
    return energy.compute_net_export_asof(dataset.readings(spark, data_dir))


NET_EXPORT_ASOF_SQL = f"""
WITH {sql.TIMED_CTES},
exports AS (SELECT device_id, t, max(value) AS value FROM usable WHERE signal_name = 'energy export' GROUP BY ALL)
SELECT i.device_id, t_measurement, i.value AS import_value, if(i.t - e.t <= 30, e.value, NULL) AS export_value,
       if(i.t - e.t <= 30, i.t - e.t, NULL) AS export_age, export_value::DOUBLE - i.value AS net_export
FROM (FROM usable WHERE signal_name = 'energy import' AND device_id IS NOT NULL) i
ASOF LEFT JOIN exports e ON e.device_id = i.device_id AND e.t <= i.t
"""


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's total load per signal and minute.

    Each series contributes the mean of its readings in that minute. A series that stops reporting is forward-filled
    for up to five minutes, so that lost messages do not look like a drop in load.
    """
    return energy.compute_fleet_load_curve(dataset.readings(spark, data_dir))


FLEET_LOAD_CURVE_SQL = f"""
WITH {sql.TIMED_CTES},
levels AS (
    SELECT device_id, signal_name, 60 * floor(t / 60)::BIGINT AS m, avg(value) AS level FROM usable GROUP BY ALL
),
held AS (
    SELECT *, unnest(range(m, least(next_m, m + 360), 60)) AS minute_start
    FROM (SELECT *, lead(m) OVER (PARTITION BY device_id, signal_name ORDER BY m) AS next_m FROM levels)
)
SELECT signal_name, minute_start, count(*) FILTER (m = minute_start) AS reporting_series,
       count(*) FILTER (m < minute_start) AS held_series, sum(level) AS total_level
FROM held WHERE minute_start <= (SELECT max(m) FROM levels) GROUP BY ALL
"""
