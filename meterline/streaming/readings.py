"""Streaming jobs that validate, deduplicate and aggregate meter readings.

Results are independent of micro-batch boundaries and ordering, and late readings are never dropped.
Jobs that compute sums append partial aggregates per batch, so each of their tables has a reader that merges them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.columns import alias_columns
from meterline.functions.times import CADENCE_SECONDS, MINUTE, epoch_seconds, floor_to
from meterline.operators.checks import CHECKED_FIELDS, check_by_rules
from meterline.operators.joins import join_null_safe
from meterline.operators.readings import usable
from meterline.operators.records import parse
from meterline.schemas import (
    EXPORT_SIGNAL,
    IMPORT_SIGNAL,
    READING_FIELDS,
    RECORD_ID,
    SERIES_KEYS,
)
from meterline.sources.hourly import HourlyTable
from meterline.sources.scratch import cached
from meterline.sources.table import Table
from meterline.streaming.deliveries import start_deduplicated_batches
from meterline.streaming.runner import start_batches

_SIGNALS = {"import": IMPORT_SIGNAL, "export": EXPORT_SIGNAL}


def start_checking(
    records: DataFrame,
    rules: DataFrame,
    passed_dir: str,
    failed_dir: str,
    checkpoint_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each row against the rules and append it to the passed or failed table, partitioned by arrival hour."""
    spark = records.sparkSession
    arrival_time = epoch_seconds("msg_timestamp")
    passed_table = HourlyTable(spark, passed_dir, arrival_time)
    failed_table = HourlyTable(spark, failed_dir, arrival_time)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            check_by_rules(batch_df, rules).select(
                *RECORD_ID, "msg_timestamp", *CHECKED_FIELDS
            )
        ) as checked_df:
            passed_table.append(checked_df.filter("all_tests_passed"), batch_id)
            failed_table.append(checked_df.filter(~col("all_tests_passed")), batch_id)

    parsed_df = parse(records).select(*RECORD_ID, "msg_timestamp", *READING_FIELDS)
    return start_batches(parsed_df, write_batch, failed_table, checkpoint_dir, every)


def start_distinct_readings(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each reading, dropping duplicates regardless of offset or lateness.

    The table itself is the deduplication state: each batch is compared with the stored readings for the same minutes.
    """
    table = HourlyTable(records.sparkSession, table_dir, "t_measurement")
    readings_df = usable(parse(records)).select(*SERIES_KEYS, "t_measurement", "value")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_missing(batch_df, batch_df.columns, batch_id)

    return start_batches(readings_df, write_batch, table, checkpoint_dir, every)


def read_distinct_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return HourlyTable(spark, table_dir, "t_measurement").read()


def start_latest_reading(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest reading per series; a later record with the same measurement time replaces it.

    This is a streaming aggregation. Both its state and the table hold one row per series.
    """
    table = Table(records.sparkSession, table_dir)
    latest_df = (
        usable(parse(records))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(
                struct("t_measurement", "msg_timestamp", "msg_offset", "value")
            ).alias("newest")
        )
        .select(
            *SERIES_KEYS, "newest.t_measurement", "newest.value", "newest.msg_timestamp"
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            unchanged_df = (
                join_null_safe(table.read(), updates_df, SERIES_KEYS, "left_anti")
                if table.exists()
                else updates_df.limit(0)
            )
            table.replace(unchanged_df.unionByName(updates_df), batch_id)

    return start_batches(latest_df, upsert_batch, table, checkpoint_dir, every)


def start_minute_totals(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    grace_seconds: int = 300,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain aggregates per series and event-time minute.

    A reading that reaches the broker more than ``grace_seconds`` after its minute ends is counted as late and
    excluded from the other aggregates.
    """
    table = _minute_totals_table(records.sparkSession, table_dir)
    minute_start = floor_to("t", MINUTE)
    is_late = epoch_seconds("msg_timestamp") > minute_start + MINUTE + grace_seconds
    on_time_value = when(~is_late, col("value"))
    partial_agg_columns = {
        "minute_start": minute_start,
        "readings": (~is_late).cast("long"),
        "late_readings": is_late.cast("long"),
        "value_sum": on_time_value.cast("double"),
        "value_min": on_time_value,
        "value_max": on_time_value,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            batch_df.select(*SERIES_KEYS, *alias_columns(partial_agg_columns)), batch_id
        )

    return start_deduplicated_batches(
        _parse_usable_records(records), write_batch, table, checkpoint_dir, every
    )


def read_minute_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return _minute_totals_table(spark, table_dir).read()


def _minute_totals_table(spark: SparkSession, table_dir: str) -> HourlyTable:
    def merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*SERIES_KEYS, "minute_start").agg(
            *[
                F.sum(name).alias(name)
                for name in ("readings", "late_readings", "value_sum")
            ],
            F.min("value_min").alias("value_min"),
            F.max("value_max").alias("value_max"),
        )

    return HourlyTable(spark, table_dir, "minute_start", merge_partial_aggregates)


def start_net_export(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the sum and count of the import and export signals per meter and slot.

    A single aggregation pairs the signals, so a slot with only one appears immediately and no readings are buffered.
    """
    table = _energy_flows_table(records.sparkSession, table_dir)
    partial_agg_columns = {"slot": floor_to("t", CADENCE_SECONDS)}
    for direction, signal in _SIGNALS.items():
        matches_signal = col("signal_name") == signal
        partial_agg_columns[f"{direction}_sum"] = when(
            matches_signal, col("value").cast("double")
        )
        partial_agg_columns[f"{direction}_count"] = matches_signal.cast("long")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            batch_df.select("device_id", *alias_columns(partial_agg_columns)), batch_id
        )

    is_energy_flow = col("device_id").isNotNull() & col("signal_name").isin(
        *_SIGNALS.values()
    )
    return start_deduplicated_batches(
        _parse_usable_records(records).filter(is_energy_flow),
        write_batch,
        table,
        checkpoint_dir,
        every,
    )


def read_net_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the mean ``import_value`` and ``export_value`` per meter and slot, and their difference ``net_export``."""
    mean_columns = {
        f"{direction}_value": try_divide(f"{direction}_sum", f"{direction}_count")
        for direction in _SIGNALS
    }
    slots_df = (
        _energy_flows_table(spark, table_dir)
        .read()
        .select("device_id", "slot", *alias_columns(mean_columns))
    )
    return slots_df.withColumn("net_export", col("export_value") - col("import_value"))


def _energy_flows_table(spark: SparkSession, table_dir: str) -> HourlyTable:
    column_names = [
        f"{direction}_{metric}" for direction in _SIGNALS for metric in ("sum", "count")
    ]
    sum_columns = [F.sum(name).alias(name) for name in column_names]
    return HourlyTable(
        spark,
        table_dir,
        "slot",
        lambda df: df.groupBy("device_id", "slot").agg(*sum_columns),
    )


def _parse_usable_records(records: DataFrame) -> DataFrame:
    return usable(parse(records)).select(
        *RECORD_ID, "msg_timestamp", *SERIES_KEYS, "t", "value"
    )
