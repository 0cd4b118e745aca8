"""Jobs that load, export and update stored readings."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import loading, maintenance
from meterline.queries import shared_sql as sql
from meterline.sources import dataset, uploads
from meterline.sources.csv_export import export_csv, read_export
from meterline.sources.scratch import create_scratch_folder
from meterline.sources.table import Table


def store_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings with typed timestamps, partitioned by day, and return the table.

    String timestamps do not support partition pruning; this table lets time range queries scan only the relevant UTC
    days. Rows without a plausible timestamp go to the null partition.
    """
    table_dir = create_scratch_folder(spark) / "typed"
    loading.store_by_day(dataset.readings(spark, data_dir), table_dir)
    return loading.read_by_day(spark, table_dir)


STORE_TYPED_READINGS_SQL = """
SELECT measured::DATE AS measured_day, measured AT TIME ZONE 'UTC' AS measured_at,
       reported AT TIME ZONE 'UTC' AS reported_at, device_id, signal_name, value
FROM (
    SELECT *, TRY_CAST(t_measurement AS DOUBLE) AS m, TRY_CAST(t_report AS DOUBLE) AS r,
           CASE WHEN m >= 0 AND m < 1e10 THEN make_timestamp(floor(m * 1e6)::BIGINT) END AS measured,
           CASE WHEN r >= 0 AND r < 1e10 THEN make_timestamp(floor(r * 1e6)::BIGINT) END AS reported
    FROM meter_readings
)
"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid or incomplete records and return them with their payload and rejection reason.

    The payload is kept so a record can be replayed once its producer or the parser is fixed. The reason is the first
    match among "empty", "unreadable", "no_series", "bad_time" and "bad_value".
    """
    scratch_dir = create_scratch_folder(spark)
    loading.quarantine(
        dataset.records_to_parse(spark, data_dir),
        scratch_dir / "accepted",
        scratch_dir / "quarantine",
    )
    return spark.read.parquet(scratch_dir / "quarantine")


QUARANTINE_BAD_RECORDS_SQL = f"""
WITH {sql.PARSED_CTES}
SELECT topic, msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN coalesce(t_measurement, t_report, value) IS NULL AND coalesce(device_id, signal_name) IS NULL
                THEN 'unreadable'
            WHEN device_id IS NULL OR signal_name IS NULL THEN 'no_series'
            WHEN (t_measurement >= 0 AND t_measurement < 1e10 AND t_report >= 0 AND t_report < 1e10) IS NOT TRUE
                THEN 'bad_time'
            WHEN isfinite(value) IS NOT TRUE THEN 'bad_value' END AS reason,
       decode(msg_value) AS payload
FROM parsed WHERE reason IS NOT NULL
"""


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings to CSV and read them back.

    Intended for partners who cannot read Parquet. The round trip is lossless: nulls stay distinct from empty strings,
    and whitespace, quotes and line breaks are preserved.
    """
    export_dir = create_scratch_folder(spark) / "csv"
    export_csv(dataset.readings(spark, data_dir), export_dir)
    return read_export(spark, export_dir)


EXPORT_READINGS_CSV_SQL = "SELECT * FROM meter_readings"


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected readings from the topic into the store, keyed by series and measurement time.

    A meter corrects a reading by resending the same measurement time, and the record with the latest broker timestamp
    takes precedence. ``outcome`` and ``old_value`` show what the merge changed.
    """
    store = maintenance.ReadingStore(spark, create_scratch_folder(spark) / "store")
    store.load(dataset.readings(spark, data_dir))
    store.merge(dataset.records_to_parse(spark, data_dir))
    return store.read()


UPSERT_READINGS_SQL = f"""
WITH stored AS (
    WITH {sql.TIMED_CTES} SELECT device_id, signal_name, t, max(value) AS old_value FROM usable GROUP BY ALL
),
offered AS (
    WITH {sql.PARSED_AND_TIMED_CTES}
    SELECT device_id, signal_name, t, first(value ORDER BY msg_timestamp DESC, msg_offset DESC, value DESC) AS offer
    FROM usable GROUP BY ALL
),
merged AS (
    SELECT device_id, signal_name, t AS t_measurement, coalesce(max(offer), max(old_value)) AS value,
           max(old_value) AS old_value
    FROM (FROM stored UNION ALL BY NAME FROM offered) GROUP BY device_id, signal_name, t
)
SELECT *, CASE WHEN old_value IS NULL THEN 'inserted' WHEN old_value <> value THEN 'updated' ELSE 'unchanged' END
          AS outcome
FROM merged
"""


def parse_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readings from the table of uploaded JSON and CSV files.

    Each row includes its source file and upload time. Incomplete JSON files and CSV lines without exactly five fields
    are skipped; the ``load-files`` job reports those.
    """
    return uploads.parse_uploaded_readings(dataset.uploads(spark, data_dir))


PARSE_UPLOADED_FILES_SQL = f"WITH {sql.UPLOADED_CTES} SELECT * FROM uploaded"


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored copy of the flat table from uploaded files and return the added readings.

    Readings from a meter's local storage are preferable to estimates. Each missing time slot gets one reading from
    the latest upload that covers it. Existing rows are never modified.
    """
    store = Table(spark, create_scratch_folder(spark) / "readings")
    store.append(dataset.readings(spark, data_dir))
    maintenance.backfill(store, dataset.uploads(spark, data_dir))
    return maintenance.read_backfilled_readings(store)


BACKFILL_FROM_FILES_SQL = f"""
WITH stored AS (WITH {sql.SLOTS_CTES} FROM slots),
offered AS (
    WITH {sql.UPLOADED_CTES}, {sql.timed_ctes("uploaded")}
    SELECT *, 10 * floor(t / 10)::BIGINT AS slot FROM usable WHERE device_id IS NOT NULL AND signal_name IS NOT NULL
)
SELECT device_id, signal_name, slot, t_measurement, value, file_id
FROM offered ANTI JOIN stored USING (device_id, signal_name, slot)
QUALIFY row_number() OVER (
    PARTITION BY device_id, signal_name, slot ORDER BY received_at DESC, file_id DESC, t, value) = 1
"""
