"""Audit queries for the Kafka topic and the run log."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import delivery, logs
from meterline.queries import shared_sql as sql
from meterline.sources import dataset


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered, deduplicated, complete and in-range records per minute.

    Each stage is a subset of the previous one, so the drop between stages shows where records are filtered out:
    redelivery, duplicate payloads, missing fields or the range check.
    """
    return delivery.ingest_funnel(
        dataset.records(spark, data_dir), dataset.rules(spark, data_dir)
    )


INGEST_FUNNEL_SQL = f"""
WITH {sql.PARSED_CTES},
steps AS (
    SELECT *, {sql.MATCHES_ANY_RULE} AS fits,
           msg_value IS NULL OR row_number() OVER (
               PARTITION BY msg_value ORDER BY msg_timestamp, topic, msg_partition, msg_offset) = 1 AS is_fresh,
           device_id IS NOT NULL AND signal_name IS NOT NULL
               AND isfinite(t_measurement) AND isfinite(t_report) AND isfinite(value) AS is_complete
    FROM parsed r
)
SELECT 60 * floor(epoch(msg_timestamp) / 60)::BIGINT AS minute_start, sum(copies)::BIGINT AS delivered,
       count(*) AS records, count(*) FILTER (is_fresh) AS fresh, count(*) FILTER (is_fresh AND is_complete) AS complete,
       count(*) FILTER (is_fresh AND is_complete AND fits) AS in_range
FROM steps GROUP BY ALL
"""


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition.

    Ingestion continues when the broker expires records before they are consumed. This report exposes that data
    loss, with the message timestamps before and after each range.
    """
    return delivery.find_missing_offsets(dataset.records(spark, data_dir))


LOST_OFFSETS_SQL = """
SELECT topic, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER w - 1 AS last_missing,
       last_missing - msg_offset AS missing_records, msg_timestamp AS before_timestamp,
       lead(msg_timestamp) OVER w AS after_timestamp
FROM meter_records WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset) QUALIFY missing_records > 0
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in the payloads.

    New firmware can rename a field or change its type, which the parser silently reads as null. Rows where
    ``declared`` is false show this schema drift and when it began.
    """
    return delivery.profile_payload_fields(dataset.records_to_parse(spark, data_dir))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {sql.PAYLOAD_FIELDS_CTES},
typed AS (
    SELECT key AS field_name, msg_timestamp,
           CASE WHEN type IN {sql.JSON_NUMBER_TYPES} THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
                ELSE lower(type) END AS json_type
    FROM fields
)
SELECT field_name, json_type, count(*) AS records, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       (json_type = 'number' AND field_name IN ('t_measurement', 't_report', 'value'))
           OR (json_type = 'string' AND field_name IN ('device_id', 'signal_name')) AS declared
FROM typed GROUP BY field_name, json_type
"""


def clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's clock offset and drift.

    Both are measured against arrival time, using the minimum delay in each minute. A positive ``offset_ms`` means
    the meter's clock is behind. A meter needs records in at least five distinct minutes.
    """
    return delivery.clock_drift(dataset.records_to_parse(spark, data_dir))


CLOCK_DRIFT_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES},
minutes AS (
    SELECT device_id, floor(epoch(msg_timestamp) / 60) AS m, min(epoch_ms(msg_timestamp) - floor(1000 * t)) AS delay
    FROM timed WHERE device_id IS NOT NULL GROUP BY ALL
)
SELECT device_id, count(*) AS minute_count, median(delay) AS offset_ms,
       regr_slope(delay, m - (SELECT min(m) FROM minutes)) AS drift_ms_per_minute
FROM minutes GROUP BY device_id HAVING minute_count >= 5
"""


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that arrived after a newer reading of the same series.

    ``behind_seconds`` shows how far back cleaned data can still change, and therefore how much lateness the
    streaming jobs should allow.
    """
    return delivery.find_out_of_order_arrivals(
        dataset.records_to_parse(spark, data_dir)
    )


OUT_OF_ORDER_ARRIVALS_SQL = f"""
WITH {sql.PARSED_AND_TIMED_CTES}
SELECT topic, msg_partition, msg_offset, device_id, signal_name, t_measurement,
       max(t) OVER (PARTITION BY device_id, signal_name ORDER BY epoch_us(msg_timestamp)
                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
       newest_before - t AS behind_seconds
FROM timed QUALIFY t < newest_before
"""


def log_batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged batch with its attempt count and the time until the next batch.

    More than one attempt means that ingestion was restarted during that batch. A batch is ``paused`` if the next
    one started more than a minute after it.
    """
    return logs.summarize_batch_history(dataset.run_log(spark, data_dir))


LOG_BATCH_HISTORY_SQL = """
WITH batches AS (
    SELECT message[18:]::BIGINT AS batch_id, count(DISTINCT log_timestamp) AS attempts,
           min(log_timestamp) AS first_logged, max(log_timestamp) AS last_logged
    FROM process_logs WHERE log_level = 'INFO' AND regexp_full_match(message, 'Processing batch [0-9]{1,18}')
    GROUP BY ALL
)
SELECT b.*, epoch_us(n.first_logged) - epoch_us(b.first_logged) AS wait_micros,
       coalesce(wait_micros > 60000000, false) AS paused
FROM batches b LEFT JOIN batches n ON n.batch_id = b.batch_id + 1
"""


def log_failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive processing failures.

    A period runs from its first error to the next successful write, and shows how long the flat table was stale.
    ``recovered_at`` is null if the period is ongoing.
    """
    return logs.find_failure_periods(dataset.run_log(spark, data_dir))


LOG_FAILURE_SPELLS_SQL = """
SELECT min(f.log_timestamp) AS first_failure, s.log_timestamp AS recovered_at, count(*) AS failures,
       count(*) FILTER (starts_with(f.message, 'Error processing data')) AS read_failures,
       count(*) FILTER (starts_with(f.message, 'Failed to write data')) AS write_failures
FROM (SELECT DISTINCT * FROM process_logs WHERE log_level = 'ERROR') f
ASOF LEFT JOIN (FROM process_logs WHERE log_level = 'INFO' AND message = 'Data written successfully to Parquet.') s
    ON s.log_timestamp > f.log_timestamp
GROUP BY s.log_timestamp
"""
