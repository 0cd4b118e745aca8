"""Table maintenance jobs. Each is safe to rerun after an interruption at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from meterline.functions.times import (
    MINUTE,
    epoch_seconds,
    format_epoch,
    floor_to,
    parse_epoch,
)
from meterline.operators.readings import usable
from meterline.operators.records import flatten, parse
from meterline.operators.upkeep import with_slot_join_keys
from meterline.plans.reconcile import require_same_records
from meterline.schemas import READING_FIELDS, RECORD_ID, SERIES_KEYS
from meterline.sources.hourly import HourlyTable
from meterline.sources.raw import ARRIVAL_HOUR, RawTable
from meterline.sources.scratch import materialize
from meterline.sources.table import Table
from meterline.sources.topic import BROKER_COLUMNS
from meterline.sources.uploads import parse_uploaded_readings

READING_KEY = (*SERIES_KEYS, "t_measurement")


def compact_raw_table(spark: SparkSession, raw_dir: str) -> None:
    """Deduplicate the raw table and compact its batch files into a few files per ``arrival_hour``.

    ``copies`` preserves the delivery count. Compacted hours with no new records are not rewritten, and the new
    files are reconciled against the old ones before replacing them. Safe to run concurrently with ingestion.
    """
    raw = RawTable(spark, raw_dir)
    latest_batch = raw.last_batch
    last_compacted_batch = raw.last_compacted_batch
    if latest_batch > last_compacted_batch:
        new_records = raw.read(after_batch=last_compacted_batch, up_to=latest_batch)
        records = new_records.unionByName(raw.compact_hours_like(new_records))
        raw.add_compacted(
            _compacted(records),
            latest_batch,
            verify=lambda stored: require_same_records(records, stored),
        )
    raw.retire_superseded()


def _compacted(rows: DataFrame) -> DataFrame:
    """Deduplicate and rebalance records: one file for a small hour, files of the advisory size for a large one."""
    return (
        rows.groupBy(*BROKER_COLUMNS.values(), ARRIVAL_HOUR)
        .agg(F.sum("copies").alias("copies"))
        .hint("rebalance", ARRIVAL_HOUR)
        .sortWithinPartitions(ARRIVAL_HOUR, *RECORD_ID)
    )


def process_new_records(spark: SparkSession, raw_dir: str, flat_dir: str) -> None:
    """Parse the raw batches written since the last run and append the records missing from the flat table.

    The flat table uses the last processed raw batch ID as its own, so data and progress commit atomically. Rows
    keep their ``arrival_minute``, which is the same for all duplicates of a record.
    """
    raw = RawTable(spark, raw_dir)
    flat = HourlyTable(spark, flat_dir, "arrival_minute")
    latest_batch = raw.last_batch
    last_processed_batch = flat.last_batch
    if latest_batch > last_processed_batch:
        arrival_minute = floor_to(epoch_seconds("msg_timestamp"), MINUTE)
        new_records = raw.read(after_batch=last_processed_batch).withColumn(
            "arrival_minute", arrival_minute
        )
        flat.append_missing(
            flatten(new_records, *RECORD_ID, "arrival_minute"), RECORD_ID, latest_batch
        )


class ReadingStore:
    """Merge-on-read table of the latest value per series and time. ``old_value`` is the value from the initial load.

    Each load only appends its own readings. Rows keep their source record's timestamp and offset, and reads select
    the latest row per key, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = HourlyTable(spark, path, "t_measurement", _latest_per_reading)

    def load(self, readings: DataFrame) -> None:
        """Initialize the table from flat readings, keeping the maximum value per key. Later calls are no-ops."""
        initial_readings = (
            usable(readings)
            .groupBy(*SERIES_KEYS, col("t").alias("t_measurement"))
            .agg(F.max("value").alias("value"), F.max("value").alias("old_value"))
            .withColumns(
                {
                    "msg_timestamp": lit(None).cast("timestamp"),
                    "msg_offset": lit(None).cast("long"),
                }
            )
        )
        self.table.append(initial_readings, batch=0)

    def merge(self, records: DataFrame) -> None:
        """Upsert records, resolving conflicts by highest timestamp, then offset, then value."""
        updates = usable(parse(records)).select(
            *READING_KEY, "value", "msg_timestamp", "msg_offset"
        )
        self.table.accumulate(updates.withColumn("old_value", lit(None).cast("float")))

    def read(self) -> DataFrame:
        """Return every reading with its ``outcome``: inserted, updated or unchanged."""
        old_value = col("old_value")
        outcome = (
            when(old_value.isNull(), "inserted")
            .when(old_value != col("value"), "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            *READING_KEY, "value", "old_value", outcome.alias("outcome")
        )


def _latest_per_reading(rows: DataFrame) -> DataFrame:
    # Rows from the initial load have a null timestamp, which sorts first, so any merged record supersedes them.
    latest = F.max(struct("msg_timestamp", "msg_offset", "value"))
    latest_rows = rows.groupBy(*READING_KEY).agg(
        latest.alias("latest"), F.max("old_value").alias("old_value")
    )
    return latest_rows.select(*READING_KEY, "old_value", "latest.*")


def backfill(store: Table, uploads: DataFrame) -> None:
    """Append one uploaded reading for each series and slot that is missing from the store.

    The latest upload takes precedence. ``file_id`` identifies the source of backfilled rows and is null otherwise.
    """
    slot_keys = [*SERIES_KEYS, "slot"]
    priority = struct("received_at", "file_id", -col("t"), -col("value"), "t_report")
    candidates = materialize(
        with_slot_join_keys(parse_uploaded_readings(uploads))
        .groupBy(*slot_keys)
        .agg(
            max_by(struct("t", "t_report", "value", "file_id"), priority).alias(
                "chosen"
            )
        )
    )
    # For small uploads, Spark pushes this semi join below the aggregation, which avoids shuffling the store.
    existing_slots = (
        with_slot_join_keys(store.read())
        .select(*slot_keys)
        .distinct()
        .join(candidates.select(*slot_keys), slot_keys, "left_semi")
    )
    new_readings = candidates.join(existing_slots, slot_keys, "left_anti").select(
        *SERIES_KEYS, "chosen.*"
    )

    # Rounding to seven decimals could move a time into the next slot, so keep full precision if formatting is lossy.
    time = col("t")
    formatted_time = format_epoch("t")
    time_columns = {
        "t_measurement": when(
            parse_epoch(formatted_time) == time, formatted_time
        ).otherwise(time.cast("string")),
        "t_report": format_epoch("t_report"),
    }
    store.append(
        new_readings.withColumns(time_columns).select(*READING_FIELDS, "file_id")
    )


def read_backfilled_readings(store: Table) -> DataFrame:
    """Return the readings that ``backfill`` added to a store, with their slots."""
    backfilled = with_slot_join_keys(store.read().filter(col("file_id").isNotNull()))
    return backfilled.select(
        *SERIES_KEYS, "slot", col("t").alias("t_measurement"), "value", "file_id"
    )
