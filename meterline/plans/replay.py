"""Convert stored readings back to topic records so that historical data can be reingested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)

from meterline.functions.columns import coalesce_zero
from meterline.functions.times import parse_epoch, parse_valid_epoch, to_micros
from meterline.operators.folds import before
from meterline.operators.records import NUMBER_FIELDS
from meterline.operators.rows import repeat
from meterline.operators.windows import COPIES_COLUMN, SplitWindow
from meterline.schemas import READING_FIELDS, SERIES_KEYS, TIME_FIELDS

TOPIC = "meter-values"
NUM_PARTITIONS = 64


def to_topic_records(
    readings: DataFrame, topic: str = TOPIC, partitions: int = NUM_PARTITIONS
) -> DataFrame:
    """Convert each flat reading to a topic record with the payload that a meter would send.

    Records are partitioned by series. Offsets start at 0 and follow measurement time, with nulls first and NaN last.
    The record timestamp is the measurement time, or the Unix epoch if that time is missing or invalid.
    """

    def prepare_rows(df: DataFrame) -> DataFrame:
        parsed = df.select(
            *[parse_epoch(name).alias(name) for name in TIME_FIELDS],
            *SERIES_KEYS,
            "value",
        )
        partition = pmod(xxhash64(*SERIES_KEYS), lit(partitions)).cast("int")
        return parsed.withColumns(
            {"msg_partition": partition, "tie": xxhash64(payload)}
        )

    payload = to_json(struct(*READING_FIELDS), {"ignoreNullFields": "false"})
    offset_window = SplitWindow.plan(
        readings, ["msg_partition"], ["t_measurement", "tie"], prepare_rows
    )
    if offset_window.merges_copies:
        # Grouping normalizes -0.0 to 0.0, so take numeric values from a row rather than from the grouping key.
        numeric_aggs = {
            name: first(name).alias(f"sent_{name}") for name in NUMBER_FIELDS
        }
        prepared = prepare_rows(readings)
        deduplicated = prepared.groupBy(prepared.columns).agg(
            count("*").alias(COPIES_COLUMN), *numeric_aggs.values()
        )
        with_counts = deduplicated.drop(*numeric_aggs).withColumnsRenamed(
            {f"sent_{name}": name for name in numeric_aggs}
        )
    else:
        with_counts = offset_window.count_copies(prepare_rows(readings))
    # Serialize after the shuffle and sort, because the JSON payload is about twice the size of its fields.
    with_offsets = offset_window.add(with_counts, ahead=before(F.sum, COPIES_COLUMN))
    rows = (
        repeat(with_offsets, COPIES_COLUMN, "copy")
        if offset_window.merges_copies
        else with_offsets.withColumn("copy", lit(0))
    )
    return rows.select(
        lit(None).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        lit(topic).alias("topic"),
        "msg_partition",
        (coalesce_zero("ahead") + col("copy")).alias("msg_offset"),
        timestamp_micros(
            coalesce_zero(to_micros(parse_valid_epoch("t_measurement")))
        ).alias("msg_timestamp"),
        lit(0).alias("msg_timestamp_type"),
    )


def replay(
    readings: DataFrame,
    records_dir: str,
    topic: str = TOPIC,
    partitions: int = NUM_PARTITIONS,
) -> None:
    """Overwrite ``records_dir`` with the ``to_topic_records`` output, which can be ingested in place of a broker."""
    to_topic_records(readings, topic, partitions).write.parquet(
        records_dir, mode="overwrite", compression="zstd"
    )
