"""Streaming monitors for the topic and its meters: throughput, failure alerts, silence alerts and online sessions.

Each job appends only the changes from each batch, and has a matching read function that merges them on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    octet_length,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.columns import is_true, coalesce_zero
from meterline.functions.times import MICROS_PER_SECOND, MINUTE, epoch_seconds, floor_to
from meterline.operators.checks import check_by_rules
from meterline.operators.readings import timed
from meterline.operators.records import parse
from meterline.schemas import READING_FIELDS, RECORD_ID, TOPIC_PARTITION
from meterline.sources.hourly import HourlyTable
from meterline.sources.scratch import cached
from meterline.sources.table import Table
from meterline.streaming.deliveries import start_deduplicated_batches
from meterline.streaming.runner import start_batches

WINDOW_MINUTES = 5
SESSION_GAP_SECONDS = 60


def start_topic_throughput(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Track rows and bytes delivered per topic partition and minute, to reveal skewed or stalled partitions.

    Payloads are not parsed, and every row is counted regardless of its timestamp or lateness.
    """
    table = _throughput_table(records.sparkSession, table_dir)
    deliveries = records.select(
        *TOPIC_PARTITION,
        _arrival_minute(),
        lit(1).alias("delivered"),
        coalesce_zero(octet_length("msg_value")).alias("payload_bytes"),
    )
    return start_batches(deliveries, table.accumulate, table, checkpoint_dir, every)


def read_topic_throughput(spark: SparkSession, table_dir: str) -> DataFrame:
    return _throughput_table(spark, table_dir).read()


def _throughput_table(spark: SparkSession, table_dir: str) -> HourlyTable:
    keys = [*TOPIC_PARTITION, "minute_start"]
    sums = _sums("delivered", "payload_bytes")
    return HourlyTable(
        spark,
        table_dir,
        "minute_start",
        lambda counts: counts.groupBy(*keys).agg(*sums),
    )


def _arrival_minute() -> Column:
    return floor_to(unix_seconds("msg_timestamp"), MINUTE).alias("minute_start")


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def start_failure_alerts(
    records: DataFrame,
    rules: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    min_records: int = 10,
    one_in: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Raise an alert for each meter and five-minute sliding window with a failure rate of at least 1 / ``one_in``.

    An alert is written as soon as the threshold is met, and retracted if later records bring the window's rate below it.
    Per-minute counts are stored alongside the checkpoint.
    """
    spark = records.sparkSession
    counts = HourlyTable(
        spark, f"{checkpoint_dir}/minute_counts", "minute_start", _sum_minute_counts
    )
    alerts = _failure_alerts_table(spark, table_dir)

    def meets_threshold(total_col: str, failures_col: str) -> Column:
        return is_true(
            (col(total_col) >= min_records)
            & (col(failures_col) * one_in >= col(total_col))
        )

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        failure_flag = (~col("all_tests_passed")).cast("int").alias("failures")
        checked = check_by_rules(batch_df, rules).select(
            "device_id", _arrival_minute(), lit(1).alias("records"), failure_flag
        )
        with cached(_sum_minute_counts(checked)) as new_counts:
            prev_counts = (
                counts.near(new_counts, reach_minutes=WINDOW_MINUTES - 1)
                if counts.exists()
                else new_counts.limit(0)
            )
            windows = _find_changed_windows(prev_counts, new_counts).withColumn(
                "raised", meets_threshold("records", "failures")
            )
            changes = windows.filter(
                col("raised") | meets_threshold("earlier_records", "earlier_failures")
            )
            alerts.append(changes.drop("earlier_records", "earlier_failures"), batch)
            counts.append(new_counts, batch)

    parsed = (
        parse(records)
        .select(*RECORD_ID, "msg_timestamp", *READING_FIELDS)
        .dropna(subset="device_id")
    )
    return start_deduplicated_batches(
        parsed, write_batch, counts, checkpoint_dir, every, outputs=[alerts]
    )


def read_failure_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the active alerts, with the ``records`` and ``failures`` counts of their windows."""
    return (
        _failure_alerts_table(spark, table_dir).read().filter("raised").drop("raised")
    )


def _failure_alerts_table(spark: SparkSession, table_dir: str) -> HourlyTable:
    def get_latest_per_window(alerts: DataFrame) -> DataFrame:
        """Return the latest row per meter and window. Record counts only grow, so the highest count is the latest."""
        state = F.max(struct("records", "failures", "raised")).alias("state")
        return (
            alerts.groupBy("device_id", "window_start")
            .agg(state)
            .select("device_id", "window_start", "state.*")
        )

    return HourlyTable(spark, table_dir, "window_start", get_latest_per_window)


def _sum_minute_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("device_id", "minute_start").agg(
        *_sums("records", "failures")
    )


def _find_changed_windows(prev_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the previous and updated counts of each sliding window that received new records."""
    prev_counts = prev_counts.withColumns(
        {"earlier_records": col("records"), "earlier_failures": col("failures")}
    )
    window_starts = array(
        *[
            col("minute_start") - minute_offset * MINUTE
            for minute_offset in range(WINDOW_MINUTES)
        ]
    )
    return (
        prev_counts.unionByName(new_counts, allowMissingColumns=True)
        .withColumn("window_start", explode(window_starts))
        .groupBy("device_id", "window_start")
        .agg(*_sums("records", "failures", "earlier_records", "earlier_failures"))
        .filter(col("records") > coalesce_zero("earlier_records"))
    )


def start_silence_alerts(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    limit_seconds: int = 120,
    every: str | None = None,
) -> StreamingQuery:
    """Open an alert when a meter sends nothing for more than ``limit_seconds``, and close it on its next record.

    Batches must arrive in ``msg_timestamp`` order; the maximum seen so far is the stream time. The state, stored
    alongside the checkpoint, is each meter's last-seen timestamp. Each batch is pre-aggregated to the first and last
    timestamp per meter and ``limit_seconds`` bucket, since a gap within one bucket cannot exceed the limit.
    """
    spark = records.sparkSession
    alerts = _silence_alerts_table(spark, table_dir)
    last_seen = Table(spark, f"{checkpoint_dir}/last_heard")

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        prev_stream_time = None
        if last_seen.exists():
            prev_stream_time = _latest_micros(last_seen.read(), "msg_timestamp")
            batch_df = batch_df.unionByName(last_seen.read())
        buckets = batch_df.groupBy(
            "device_id",
            floor_to(epoch_seconds("msg_timestamp"), limit_seconds).alias("period"),
        )
        with cached(
            buckets.agg(
                F.min("msg_timestamp").alias("first"),
                F.max("msg_timestamp").alias("last"),
            )
        ) as spans:
            changes = _find_changed_silence_alerts(
                spans, limit_seconds, prev_stream_time, _latest_micros(spans, "last")
            )
            alerts.append(changes, batch)
            # Keep one state row for records with a null device_id, because they also advance the stream time.
            last_seen.replace(
                spans.groupBy("device_id").agg(F.max("last").alias("msg_timestamp")),
                batch,
            )

    arrivals = parse(records).select("device_id", "msg_timestamp")
    return start_batches(
        arrivals, write_batch, last_seen, checkpoint_dir, every, outputs=[alerts]
    )


def read_silence_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all silence alerts. ``heard_again`` is null while an alert is open."""
    return _silence_alerts_table(spark, table_dir).read()


def _silence_alerts_table(spark: SparkSession, table_dir: str) -> HourlyTable:
    def merge_alert_updates(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy("device_id", "silent_since").agg(
            F.max("heard_again").alias("heard_again")
        )

    return HourlyTable(
        spark, table_dir, epoch_seconds("silent_since"), merge_alert_updates
    )


def _latest_micros(df: DataFrame, timestamp_col: str) -> int | None:
    return df.agg(unix_micros(F.max(timestamp_col))).first()[0]


def _find_changed_silence_alerts(
    spans: DataFrame,
    limit_seconds: int,
    prev_stream_time: int | None,
    stream_time: int | None,
) -> DataFrame:
    """Return the alerts opened or closed between the previous and current stream time, both in microseconds."""
    next_seen = lead("first").over(Window.partitionBy("device_id").orderBy("period"))
    deadline = unix_micros("silent_since") + limit_seconds * MICROS_PER_SECOND
    is_overdue = coalesce(unix_micros("heard_again"), lit(stream_time)) > deadline
    is_still_open = col("heard_again").isNull() & is_true(
        lit(prev_stream_time) > deadline
    )
    return (
        spans.dropna(subset="device_id")
        .select(
            "device_id",
            col("last").alias("silent_since"),
            next_seen.alias("heard_again"),
        )
        .filter(is_overdue & ~is_still_open)
    )


def start_online_sessions(
    records: DataFrame, table_dir: str, checkpoint_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Sessionize each meter's readings by event time to track periods of continuous measurement.

    Spark's session windows either drop late records or rewrite all sessions in every batch. Instead, each batch appends
    its own spans without reading existing ones. Adjacent spans are merged when their hour is compacted, and on read.
    """
    sessions = _sessions_table(records.sparkSession, table_dir)

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        # Buckets are as wide as the session gap, so all readings in a bucket belong to the same span.
        spans = batch_df.groupBy("device_id", floor_to("t", SESSION_GAP_SECONDS)).agg(
            F.min("t").alias("session_start"),
            F.max("t").alias("session_end"),
            count("*").alias("records"),
        )
        sessions.accumulate(spans, batch)

    readings = (
        timed(parse(records))
        .dropna(subset="device_id")
        .select(*RECORD_ID, "msg_timestamp", "device_id", "t")
    )
    return start_deduplicated_batches(
        readings, write_batch, sessions, checkpoint_dir, every
    )


def read_online_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read one row per session, merging sessions that cross hour boundaries."""
    return _merge_sessions(_sessions_table(spark, table_dir).parts.read())


def _sessions_table(spark: SparkSession, table_dir: str) -> HourlyTable:
    return HourlyTable(spark, table_dir, "session_start", _merge_sessions)


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each meter's spans that overlap or are less than ``SESSION_GAP_SECONDS`` apart."""
    device_window = Window.partitionBy("device_id").orderBy("session_start")
    start = col("session_start")
    prev_max_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", when(~is_true(start - prev_max_end < SESSION_GAP_SECONDS), start)
        )
        .withColumn("opened", F.max("opens").over(device_window))
        .groupBy("device_id", col("opened").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"), F.sum("records").alias("records")
        )
    )
