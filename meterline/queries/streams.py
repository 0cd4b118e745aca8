"""Queries that run each streaming job over all available topic records and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.queries import shared_sql as sql
from meterline.sources import dataset
from meterline.sources.hourly import HOUR_START
from meterline.sources.scratch import create_scratch_folder
from meterline.sources.table import read_stored
from meterline.streaming import monitors, readings
from meterline.streaming.cleaning import StreamCleaner


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery], records: DataFrame, *inputs: DataFrame
) -> str:
    """Run a streaming job until its input is exhausted and return the output table path."""
    scratch_dir = create_scratch_folder(records.sparkSession)
    start(
        records, *inputs, scratch_dir / "table", scratch_dir / "checkpoint"
    ).awaitTermination()
    return scratch_dir / "table"


def stream_check_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream and return the union of the passed and failed tables.

    Validating on arrival makes valid readings available to consumers, and failures to operators, immediately. Each
    delivery is written to exactly one of the two tables.
    """
    scratch_dir = create_scratch_folder(spark)
    passed_dir = scratch_dir / "passed"
    failed_dir = scratch_dir / "failed"
    records = dataset.repartitioned_record_stream(spark, data_dir)
    rules = dataset.rules(spark, data_dir)
    readings.start_checking(
        records, rules, passed_dir, failed_dir, scratch_dir / "checkpoint"
    ).awaitTermination()
    return (
        read_stored(spark, passed_dir)
        .unionByName(read_stored(spark, failed_dir))
        .drop(HOUR_START, "msg_timestamp")
    )


STREAM_CHECK_READINGS_SQL = f"""
WITH {sql.PARSED_CTES}, {sql.checked("delivered")}
SELECT topic, msg_partition, msg_offset, t_measurement, t_report, device_id, signal_name, value,
       all_tests_passed, test_output
FROM checked
"""


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of readings.

    Both the broker and the producers can send duplicates, which would inflate sums. The deduplication key is the
    series, measurement time and value, regardless of offset.
    """
    table_dir = _run_stream_to_completion(
        readings.start_distinct_readings,
        dataset.repartitioned_record_stream(spark, data_dir),
    )
    return readings.read_distinct_readings(spark, table_dir)


STREAM_DISTINCT_READINGS_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES} SELECT DISTINCT device_id, signal_name, t_measurement, value FROM usable
"""


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time readings with gaps filled.

    This is the streaming version of the cleaning stage. Readings that reach the broker more than five minutes after
    their event time go to a separate late-data table, so older rows are final.
    """
    cleaner = StreamCleaner(spark, create_scratch_folder(spark).path)
    cleaner.start(
        dataset.repartitioned_record_stream(spark, data_dir)
    ).awaitTermination()
    cleaner.finish()
    return cleaner.read()


STREAM_CLEAN_READINGS_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES},
flat AS (SELECT {sql.FLAT_COLUMNS} FROM usable WHERE epoch_us(msg_timestamp) / 1e6 - t <= 300),
{sql.cleaned("flat")}
SELECT * FROM cleaned
"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each series.

    This table backs a live view of the fleet. Late or duplicate records never overwrite a newer reading, but a
    correction with the same measurement time replaces the stored one.
    """
    table_dir = _run_stream_to_completion(
        readings.start_latest_reading,
        dataset.repartitioned_record_stream(spark, data_dir),
    )
    return read_stored(spark, table_dir)


STREAM_LATEST_READING_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES}
SELECT device_id, signal_name, t_measurement, value, msg_timestamp FROM usable
QUALIFY row_number() OVER (
    PARTITION BY device_id, signal_name ORDER BY t DESC, msg_timestamp DESC, msg_offset DESC, value DESC) = 1
"""


def stream_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by series and minute, counting late arrivals separately.

    Windows are based on measurement time. Each accepts readings until five minutes after it ends, at which point
    its aggregates are final.
    """
    table_dir = _run_stream_to_completion(
        readings.start_minute_totals,
        dataset.repartitioned_record_stream(spark, data_dir),
    )
    return readings.read_minute_totals(spark, table_dir)


STREAM_MINUTE_TOTALS_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES}
SELECT device_id, signal_name, minute_start, count(in_time) AS readings, count(*) - count(in_time) AS late_readings,
       sum(in_time) AS value_sum, min(in_time) AS value_min, max(in_time) AS value_max
FROM (SELECT *, 60 * floor(t / 60)::BIGINT AS minute_start,
             if(epoch_us(msg_timestamp) > (minute_start + 360) * 1000000, NULL, value) AS in_time FROM usable)
GROUP BY ALL
"""


def stream_net_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy import, export and net export per meter and time slot.

    A slot appears as soon as either signal has a reading, and ``net_export`` is populated once both do. Late readings
    still update their slot.
    """
    table_dir = _run_stream_to_completion(
        readings.start_net_export, dataset.repartitioned_record_stream(spark, data_dir)
    )
    return readings.read_net_export(spark, table_dir)


STREAM_NET_EXPORT_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES}
SELECT device_id, 10 * floor(t / 10)::BIGINT AS slot, avg(value) FILTER (signal_name = 'energy import') AS import_value,
       avg(value) FILTER (signal_name = 'energy export') AS export_value, export_value - import_value AS net_export
FROM usable WHERE device_id IS NOT NULL AND signal_name IN ('energy import', 'energy export') GROUP BY device_id, slot
"""


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which at least 20% of a meter's records failed validation.

    Isolated failures are expected, but a high failure rate needs investigation. Windows slide by one minute, are based
    on arrival time, and require at least ten records.
    """
    records = dataset.repartitioned_record_stream(spark, data_dir)
    rules = dataset.rules(spark, data_dir)
    table_dir = _run_stream_to_completion(monitors.start_failure_alerts, records, rules)
    return monitors.read_failure_alerts(spark, table_dir)


STREAM_FAILURE_ALERTS_SQL = f"""
WITH {sql.PARSED_CTES}, {sql.checked("parsed")}
SELECT device_id, window_start, count(*) AS records, count(*) FILTER (NOT all_tests_passed) AS failures
FROM (SELECT *, 60 * (floor(epoch(msg_timestamp) / 60)::BIGINT - unnest(range(5))) AS window_start FROM checked)
WHERE device_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 10 AND 5 * failures >= count(*)
"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for meters that sent no records for over two minutes.

    An alert opens while the meter is still inactive, with ``heard_again`` set to null. Timing is based on broker
    timestamps, so a replay raises the same alerts as the live run.
    """
    table_dir = _run_stream_to_completion(
        monitors.start_silence_alerts,
        dataset.repartitioned_record_stream(spark, data_dir),
    )
    return monitors.read_silence_alerts(spark, table_dir)


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {sql.PARSED_CTES}
SELECT device_id, msg_timestamp AS silent_since,
       lead(msg_timestamp) OVER (PARTITION BY device_id ORDER BY msg_timestamp) AS heard_again
FROM parsed
QUALIFY device_id IS NOT NULL
    AND epoch_us(coalesce(heard_again, max(msg_timestamp) OVER ())) - epoch_us(msg_timestamp) > 120000000
"""


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's readings into periods of continuous measurement.

    Sessions indicate meter availability. A gap of a minute or more between measurements starts a new session, and a
    late reading that bridges the gap merges the two sessions.
    """
    table_dir = _run_stream_to_completion(
        monitors.start_online_sessions,
        dataset.repartitioned_record_stream(spark, data_dir),
    )
    return monitors.read_online_sessions(spark, table_dir)


STREAM_ONLINE_SESSIONS_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES},
steps AS (SELECT device_id, t, t - lag(t) OVER (PARTITION BY device_id ORDER BY t) AS step FROM timed)
SELECT device_id, min(t) AS session_start, max(t) AS session_end, count(*) AS records
FROM (SELECT *, count(*) FILTER (step >= 60) OVER (PARTITION BY device_id ORDER BY t) AS breaks FROM steps)
WHERE device_id IS NOT NULL GROUP BY device_id, breaks
"""


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and payload bytes delivered per topic partition and minute.

    Skewed counts indicate a poor partition key, and missing counts indicate a stalled partition.
    """
    table_dir = _run_stream_to_completion(
        monitors.start_topic_throughput, dataset.record_stream(spark, data_dir)
    )
    return monitors.read_topic_throughput(spark, table_dir)


STREAM_TOPIC_THROUGHPUT_SQL = """
SELECT topic, msg_partition, 60 * floor(epoch(msg_timestamp) / 60)::BIGINT AS minute_start, count(*) AS delivered,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM meter_records GROUP BY ALL
"""
