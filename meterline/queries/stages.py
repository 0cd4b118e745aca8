"""Queries for the four pipeline stages, individually and end to end, plus cleaning and validation diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import checks, cleaning, records
from meterline.plans.stages import (
    Datastore,
    run_all_stages,
    run_checking,
    run_cleaning,
    run_processing,
)
from meterline.queries import shared_sql as sql
from meterline.sources import dataset
from meterline.sources.scratch import create_scratch_folder
from meterline.sources.table import read_stored
from meterline.sources.topic import BROKER_COLUMNS
from meterline.streaming.ingest import start_archive, start_ingest


def _create_scratch_datastore(spark: SparkSession) -> Datastore:
    return Datastore.under(create_scratch_folder(spark).path)


def ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: ingest all available topic records and return the raw table.

    Broker retention is limited, so downstream stages read from this copy. It has one row per delivery, including
    duplicates and malformed payloads, with the key and payload decoded as strings.
    """
    store = _create_scratch_datastore(spark)
    start_ingest(
        dataset.record_stream(spark, data_dir), store.raw, store.checkpoint, store.log
    ).awaitTermination()
    return read_stored(spark, store.raw).select(*BROKER_COLUMNS.values())


INGEST_RECORDS_SQL = """
SELECT * REPLACE (decode(msg_key) AS msg_key, decode(msg_value) AS msg_value) FROM meter_records
"""


def archive_records_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's records in binary form and return the archive.

    Unlike the raw table, this also preserves payloads that are not valid text, so any record can be replayed
    exactly as it was sent.
    """
    store = _create_scratch_datastore(spark)
    start_archive(
        dataset.record_stream(spark, data_dir), store.raw, store.checkpoint
    ).awaitTermination()
    return spark.read.parquet(store.raw)


ARCHIVE_RECORDS_BINARY_SQL = "SELECT * FROM meter_records"


def process_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: parse all payloads into the flat table.

    Returns one row per delivery. Unparseable fields become null, so a single faulty meter never fails the run.
    Timestamps are strings with seven decimal places, or the literal string "null".
    """
    store = _create_scratch_datastore(spark)
    run_processing(
        spark, dataset.table_path(data_dir, "meter_records"), store.flat, store.log
    )
    return spark.read.parquet(store.flat)


PROCESS_RECORDS_SQL = f"WITH {sql.PARSED_CTES} SELECT {sql.FLAT_COLUMNS} FROM delivered"


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: fill gaps and impute null values in the readings.

    Downstream consumers expect a value every ten seconds. All input rows are kept, rows are generated from the start
    to the end of each gap, and missing values are imputed as the midpoint of the nearest values on either side.
    """
    store = _create_scratch_datastore(spark)
    run_cleaning(spark, dataset.table_path(data_dir, "meter_readings"), store.cleaned)
    return spark.read.parquet(store.cleaned)


CLEAN_READINGS_SQL = f"WITH {sql.cleaned('meter_readings')} SELECT * FROM cleaned"


def check_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: run the data quality checks on the readings using the built-in limits.

    A row passes if both timestamps and the value are present, the value is within its series' range, and the report
    time precedes the measurement time. Failing rows are kept, and ``test_output`` lists their failed checks.
    """
    store = _create_scratch_datastore(spark)
    run_checking(spark, dataset.table_path(data_dir, "meter_readings"), store.checked)
    return spark.read.parquet(store.checked)


def _check_by_limits_sql(source_table: str) -> str:
    range_predicate = " OR ".join(
        f"(device_id = '{device}' AND signal_name = '{signal}' AND value BETWEEN {low} AND {high})"
        for device, signal, low, high in checks.BUILT_IN_LIMITS
    )
    return f"""
SELECT {sql.FLAT_COLUMNS}, present_ok AND range_ok AND order_ok AS all_tests_passed, {sql.TEST_OUTPUT} AS test_output
FROM (
    SELECT *, t_measurement IS NOT NULL AND t_report IS NOT NULL AND value IS NOT NULL AS present_ok,
           {range_predicate} AS range_ok, t_report < t_measurement AS order_ok
    FROM (SELECT TRY_CAST(t_measurement AS DOUBLE) AS t_measurement, TRY_CAST(t_report AS DOUBLE) AS t_report,
                 device_id, signal_name, value::FLOAT AS value FROM {source_table})
)
"""


CHECK_READINGS_SQL = _check_by_limits_sql("meter_readings")


def records_to_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages on the topic and return the checked table.

    Each stage reads the table written by the previous one, so any stage can be inspected or rerun
    independently.
    """
    store = run_all_stages(
        dataset.record_stream(spark, data_dir), create_scratch_folder(spark).path
    )
    return spark.read.parquet(store.checked)


RECORDS_TO_CHECKED_SQL = f"""
WITH {sql.PARSED_CTES}, flat AS (SELECT {sql.FLAT_COLUMNS} FROM delivered), {sql.cleaned("flat")}
{_check_by_limits_sql("cleaned")}
"""


def parse_quoted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records with quoted numbers allowed, flagging those where strict parsing would lose a field.

    Some firmware quotes its timestamps, which stage 2 treats as missing by default. ``recovered`` shows how much
    data is lost that way.
    """
    return records.parse_leniently(dataset.records_to_parse(spark, data_dir))


PARSE_QUOTED_NUMBERS_SQL = f"""
WITH {sql.parsed_ctes("coalesce(number, quoted)")}
SELECT topic, msg_partition, msg_offset, t_measurement, t_report, device_id, signal_name, value,
       coalesce(quoted_numbers > 0, false) AS recovered
FROM parsed
"""


def detect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each series and the number of rows that cleaning generates for each gap.

    A gap is a pair of consecutive timestamps more than ten seconds apart after flooring to whole seconds. Run this
    before cleaning to see how much the table will grow.
    """
    return cleaning.detect_gaps(dataset.readings(spark, data_dir))


DETECT_GAPS_SQL = f"""
WITH {sql.TIMED_CTES}
SELECT device_id, signal_name, t AS gap_start,
       lead(t) OVER (PARTITION BY device_id, signal_name ORDER BY t) AS gap_end,
       (floor(gap_end) - floor(t))::BIGINT AS time_diff,
       (floor(gap_end * 1e6)::BIGINT - floor(t * 1e6)::BIGINT) // 10000000 + 1 AS fill_rows
FROM timed QUALIFY time_diff > 10
"""


def trace_cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table with row-level lineage to distinguish estimates from measurements.

    ``origin`` is "measured", "imputed" or "generated", or "empty" for an input or generated row left without a value.
    ``anchor_micros`` is the row's timestamp, the gap start for a generated row, or -1 if there is no timestamp.
    """
    return cleaning.clean_with_origin(dataset.readings(spark, data_dir))


TRACE_CLEANED_READINGS_SQL = f"""
WITH {sql.cleaned("meter_readings")}
SELECT t_measurement, t_report, device_id, signal_name, imputed AS value,
       if(imputed IS NULL, 'empty', if(neighbours.value IS NULL, 'imputed', 'measured')) AS origin,
       coalesce(micros, -1) AS anchor_micros
FROM neighbours
UNION ALL
SELECT label || '.0000000', (label - 10) || '.0000000', device_id, signal_name, value,
       if(value IS NULL, 'empty', 'generated'), micros
FROM generated_rows
"""


def impute_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null values in the readings and include the neighbouring values used.

    Intended for consumers who need only the input rows, without gap filling. ``interpolated_value`` flags rows whose
    value was originally null. The value stays null if either neighbour is missing.
    """
    return cleaning.impute_nulls(dataset.readings(spark, data_dir))


IMPUTE_NULL_VALUES_SQL = f"""
WITH {sql.cleaned("meter_readings")}
SELECT t_measurement, t_report, device_id, signal_name, imputed AS value, prev_value, next_value,
       neighbours.value IS NULL AS interpolated_value
FROM neighbours
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each cleaned series is measured, imputed, generated or empty.

    ``estimated_share`` is the fraction of a series' cleaned rows that were generated or imputed, which indicates
    how reliable its values are.
    """
    return cleaning.cleaning_report(dataset.readings(spark, data_dir))


CLEANING_REPORT_SQL = f"""
WITH {sql.cleaned("meter_readings")},
events AS (
    SELECT device_id, signal_name, 'input' AS kind, value IS NULL AS was_null, imputed IS NULL AS is_empty
    FROM neighbours
    UNION ALL SELECT device_id, signal_name, 'gap', false, false FROM gaps
    UNION ALL SELECT device_id, signal_name, 'generated', false, value IS NULL FROM generated_rows
)
SELECT device_id, signal_name, count(*) FILTER (kind = 'input') AS input_rows, count(*) FILTER (kind = 'gap') AS gaps,
       count(*) FILTER (kind = 'generated') AS generated_rows,
       count(*) FILTER (was_null AND NOT is_empty) AS imputed_rows, count(*) FILTER (is_empty) AS empty_rows,
       (generated_rows + imputed_rows) / (input_rows + generated_rows) AS estimated_share
FROM events GROUP BY device_id, signal_name
"""


def check_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the readings against the rules table and include the result of each check.

    This is the fleet-wide version of stage 4. A value passes if it matches any rule for its series, and fails if the
    series has no rules. A check that cannot be evaluated is null, in which case the row does not pass.
    """
    return checks.check_by_rules(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


CHECK_BY_RULES_SQL = f"WITH {sql.checked('meter_readings')} SELECT * FROM checked"


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up check results by series, device and fleet.

    These metrics feed a data quality dashboard. ``grain`` identifies the aggregation level, since null can also be a
    real grouping key. A row can count towards several failure types.
    """
    return checks.quality_summary(
        dataset.readings(spark, data_dir), dataset.rules(spark, data_dir)
    )


QUALITY_SUMMARY_SQL = f"""
WITH {sql.checked("meter_readings")}
SELECT CASE grouping(device_id, signal_name) WHEN 0 THEN 'series' WHEN 1 THEN 'device' ELSE 'fleet' END AS grain,
       device_id, signal_name, count(*) AS readings, count(*) FILTER (all_tests_passed) AS passed,
       count(*) FILTER (NOT present_ok) AS presence_failures, count(*) FILTER (NOT range_ok) AS range_failures,
       count(*) FILTER (NOT order_ok) AS order_failures, passed / readings AS pass_rate
FROM checked GROUP BY ROLLUP (device_id, signal_name) HAVING count(*) > 0
"""
