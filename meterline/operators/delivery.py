"""Topic delivery audits: control totals, missing offsets, malformed payloads, late arrivals and clock drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    floor,
    lit,
    map_keys,
    map_values,
    median,
    octet_length,
    regr_slope,
    reverse,
    transform,
    try_validate_utf8,
    unix_millis,
)

from meterline.functions import json_values as J
from meterline.functions.columns import coalesce_zero
from meterline.functions.numbers import is_finite
from meterline.functions.times import MINUTE, epoch_seconds, floor_to, is_valid_epoch
from meterline.operators.checks import with_in_range
from meterline.operators.folds import before, following
from meterline.operators.records import NUMBER_FIELDS, parse
from meterline.operators.rows import with_expensive_column
from meterline.operators.windows import SplitWindow
from meterline.schemas import RECORD_ID, SERIES_KEYS, TOPIC_PARTITION
from meterline.sources.scratch import materialize


def delay_ms() -> Column:
    """Return a parsed record's delay from measurement to broker arrival, in whole milliseconds."""
    return unix_millis("msg_timestamp") - floor(col("t_measurement") * 1000)


def compute_partition_totals(records: DataFrame) -> DataFrame:
    """Compute control totals per topic partition, for reconciling a stored table with its source."""
    return records.groupBy(*TOPIC_PARTITION).agg(
        count("*").alias("stored_rows"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(coalesce_zero(octet_length("msg_value"))).alias("payload_bytes"),
    )


def find_missing_offsets(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each partition, with the timestamps before and after each gap."""
    offsets = records.select(*RECORD_ID, "msg_timestamp")
    offset_window = SplitWindow.plan(offsets, TOPIC_PARTITION, ["msg_offset"])
    folds = {
        "next_offset": following("msg_offset"),
        "after_timestamp": following("msg_timestamp"),
    }
    last_missing = col("next_offset") - 1
    return (
        offset_window.add(offset_window.count_copies(offsets), **folds)
        .filter(last_missing > col("msg_offset"))
        .select(
            *TOPIC_PARTITION,
            (col("msg_offset") + 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - col("msg_offset")).alias("missing_records"),
            col("msg_timestamp").alias("before_timestamp"),
            "after_timestamp",
        )
    )


def ingest_funnel(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count delivered rows and distinct, fresh, complete and in-range records per arrival minute.

    Payloads are deduplicated by their bytes, so each is parsed once and counts as fresh only in the minute
    it first arrives. Records with a null payload always count as fresh.
    """
    arrivals = records.withColumn(
        "minute_start", floor_to(epoch_seconds("msg_timestamp"), MINUTE)
    )
    deliveries = (
        arrivals.groupBy(
            *RECORD_ID, "minute_start", col("msg_value").isNull().alias("fresh")
        )
        .agg(count("*").alias("delivered"))
        .select("minute_start", "delivered", "fresh")
    )
    payloads = (
        arrivals.dropna(subset="msg_value")
        .groupBy("msg_value")
        .agg(F.min("minute_start").alias("minute_start"))
    )
    is_complete = col("device_id").isNotNull() & col("signal_name").isNotNull()
    for name in NUMBER_FIELDS:
        is_complete &= is_finite(name)
    payload_flags = with_in_range(parse(payloads).drop("msg_value"), rules).select(
        "minute_start",
        lit(True).alias("fresh"),
        is_complete.alias("complete"),
        (is_complete & col("in_range")).alias("in_range"),
    )
    return (
        deliveries.unionByName(payload_flags, allowMissingColumns=True)
        .groupBy("minute_start")
        .agg(
            F.sum("delivered").alias("delivered"),
            count("delivered").alias("records"),
            *[count_if(name).alias(name) for name in ("fresh", "complete", "in_range")],
        )
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Profile each top-level field name and JSON type: record count, first and last seen, and whether it is declared.

    Each payload is reduced to its schema before the shuffle, and each distinct schema is exploded once.
    """
    payload_text = try_validate_utf8(col("msg_value").cast("string"))
    payload_schemas = (
        with_expensive_column(
            records, "fields", J.parse_tagged(payload_text, "map<string, string>")
        )
        .select(
            *RECORD_ID,
            "msg_timestamp",
            reverse(map_keys("fields")).alias("names"),
            reverse(transform(map_values("fields"), J.json_type)).alias("types"),
        )
        .distinct()
        .groupBy("names", "types")
        .agg(
            count("*").alias("records"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
    )
    name = col("field_name")
    dtype = col("json_type")
    is_declared = (name.isin(*NUMBER_FIELDS) & (dtype == "number")) | (
        name.isin(*SERIES_KEYS) & (dtype == "string")
    )
    # The field arrays are reversed, so the first match for a duplicate name is its last occurrence in the payload.
    field_pos = array_position("names", col("name")).cast("int")
    return (
        payload_schemas.withColumn("name", explode(array_distinct("names")))
        .groupBy(
            J.untag(col("name")).alias("field_name"),
            element_at("types", field_pos).alias("json_type"),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def clock_drift(records: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Estimate how far each meter's clock lags the broker's, and its drift rate.

    The minimum delay in each minute includes the least transport latency. Keeping only that value also leaves
    one row per meter and minute, regardless of how many records the meter sends.
    """
    return (
        parse(records)
        .filter(col("device_id").isNotNull() & is_valid_epoch("t_measurement"))
        .groupBy(
            "device_id", floor(epoch_seconds("msg_timestamp") / MINUTE).alias("minute")
        )
        .agg(F.min(delay_ms()).alias("lag"))
        .withColumn(
            "elapsed",
            col("minute") - F.min("minute").over(Window.partitionBy("device_id")),
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("minute_count"),
            median("lag").alias("offset_ms"),
            regr_slope("lag", "elapsed").alias("drift_ms_per_minute"),
        )
        .filter(col("minute_count") >= min_minutes)
    )


def find_out_of_order_arrivals(records: DataFrame) -> DataFrame:
    """Find records that arrived after a newer reading of the same series, and how far they lag behind it.

    Ties on arrival time are broken by measurement time, so tied records are never out of order with each other.
    """
    event_time = col("t_measurement")
    arrivals = parse(records).filter(is_valid_epoch(event_time))
    arrivals = materialize(
        arrivals.select(*RECORD_ID, *SERIES_KEYS, "msg_timestamp", event_time)
    )
    arrival_window = SplitWindow.plan(
        arrivals, SERIES_KEYS, ["msg_timestamp", "t_measurement", "msg_offset"]
    )
    return (
        arrival_window.add(
            arrival_window.count_copies(arrivals),
            newest_before=before(F.max, "t_measurement"),
        )
        .filter(event_time < col("newest_before"))
        .select(*RECORD_ID, *SERIES_KEYS, event_time, "newest_before")
        .distinct()
        .withColumn("behind_seconds", col("newest_before") - event_time)
    )
