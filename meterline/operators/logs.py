"""Analysis of previous runs based on the run log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    rank,
    regexp_extract,
    unix_micros,
    when,
)

from meterline.functions.columns import is_true
from meterline.functions.times import MICROS_PER_SECOND
from meterline.operators.folds import following
from meterline.operators.windows import SplitWindow
from meterline.sources.run_log import (
    BATCH_STARTED,
    READ_FAILED,
    WRITE_FAILED,
    WRITE_SUCCEEDED,
)

_LOG_LEVEL_BY_KIND = {
    BATCH_STARTED: "INFO",
    WRITE_SUCCEEDED: "INFO",
    READ_FAILED: "ERROR",
    WRITE_FAILED: "ERROR",
}


def count_entries_by_kind(log_df: DataFrame) -> DataFrame:
    """Count each kind of log entry written by the pipeline stages, ranking the kinds by first occurrence."""
    message = col("message")
    level = col("log_level")
    kind = coalesce(
        *[
            when(message.startswith(prefix) & (level == expected), prefix)
            for prefix, expected in _LOG_LEVEL_BY_KIND.items()
        ]
    )
    kind_counts = (
        log_df.withColumn("message_start", kind)
        .dropna(subset="message_start")
        .groupBy("message_start", "log_level")
        .agg(F.min("log_timestamp").alias("first"), count("*").alias("entries"))
    )
    # An unpartitioned window is safe here because there is at most one row per kind.
    log_order = rank().over(Window.orderBy("first"))
    return kind_counts.select(
        "message_start", "log_level", log_order.alias("log_order"), "entries"
    )


def summarize_batch_history(log_df: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """Return the attempt count of each batch and the time until the next batch started."""
    batch_id_text = regexp_extract(
        "message", rf"\A{BATCH_STARTED} ([0-9]{{1,18}})\z", 1
    )
    batches = (
        log_df.filter(col("log_level") == "INFO")
        .select(batch_id_text.try_cast("bigint").alias("batch_id"), "log_timestamp")
        .dropna(subset="batch_id")
        .groupBy("batch_id")
        .agg(
            count_distinct("log_timestamp").alias("attempts"),
            F.min("log_timestamp").alias("first_logged"),
            F.max("log_timestamp").alias("last_logged"),
        )
    )
    next_batches = batches.select(
        (col("batch_id") - 1).alias("batch_id"),
        col("first_logged").alias("next_logged"),
    )
    return (
        batches.join(next_batches, "batch_id", "left")
        .withColumn(
            "wait_micros", unix_micros("next_logged") - unix_micros("first_logged")
        )
        .withColumn(
            "paused", is_true(col("wait_micros") > pause_seconds * MICROS_PER_SECOND)
        )
        .drop("next_logged")
    )


def find_failure_periods(log_df: DataFrame) -> DataFrame:
    """Return one row per failure period. A period ends at the first successful write strictly after its errors."""
    message = col("message")
    is_failure = col("log_level") == "ERROR"
    is_success = (col("log_level") == "INFO") & (message == WRITE_SUCCEEDED)
    failure_conditions = {
        "failures": is_failure,
        "read_failures": is_failure & message.startswith(READ_FAILED),
        "write_failures": is_failure & message.startswith(WRITE_FAILED),
    }
    outcomes = log_df.filter(is_failure | is_success)
    outcomes_by_timestamp = (
        outcomes.distinct()
        .groupBy("log_timestamp")
        .agg(
            F.max(when(is_success, col("log_timestamp"))).alias("succeeded_at"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
    )
    return (
        SplitWindow.plan(outcomes, [], ["log_timestamp"])
        .add(outcomes_by_timestamp, recovered_at=following("succeeded_at"))
        .filter(col("failures") > 0)
        .groupBy("recovered_at")
        .agg(
            F.min("log_timestamp").alias("first_failure"),
            *[F.sum(name).alias(name) for name in failure_conditions],
        )
        .select("first_failure", "recovered_at", *failure_conditions)
    )
