"""Streaming deduplication of topic records, regardless of how often or how late they are redelivered.

``dropDuplicates`` would either keep every ID in executor state indefinitely or drop late records behind a
watermark. Instead, seen IDs are stored in a bitmap table alongside the checkpoint, one bit per offset. A duplicate has
the same ``msg_timestamp`` as the original, so each batch is only checked against IDs from the same arrival minutes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.columns import coalesce_zero
from meterline.functions.numbers import bit_mask
from meterline.functions.times import MINUTE, epoch_seconds, floor_to
from meterline.schemas import TOPIC_PARTITION
from meterline.sources.hourly import HourlyTable
from meterline.sources.scratch import cached
from meterline.streaming.runner import BatchTable, BatchWriter, start_batches

# A block is 2**6 consecutive offsets, tracked in a single bigint bitmap.
_BLOCK_BITS = 6
_BLOCK_KEYS = [*TOPIC_PARTITION, "offset_block", "arrival_minute"]


def start_deduplicated_batches(
    records: DataFrame,
    write_batch: BatchWriter,
    commit_table: BatchTable,
    checkpoint_dir: str,
    every: str | None = None,
    outputs: Sequence[BatchTable] = (),
) -> StreamingQuery:
    """Run ``start_batches`` with deduplication. ``records`` must have the record ID columns and ``msg_timestamp``."""
    seen_offsets = HourlyTable(
        records.sparkSession,
        f"{checkpoint_dir}/seen_records",
        "arrival_minute",
        _merge_bitmaps,
    )

    def write_deduplicated(batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            keyed_df = _with_block_keys(distinct_df)
            if batch > commit_table.last_batch:
                write_batch(
                    _filter_unseen(seen_offsets, keyed_df).select(batch_df.columns),
                    batch,
                )
            seen_offsets.accumulate(
                keyed_df.select(*_BLOCK_KEYS, _offset_bit().alias("seen_bits")), batch
            )

    return start_batches(
        records,
        write_deduplicated,
        seen_offsets,
        checkpoint_dir,
        every,
        [*outputs, commit_table],
    )


def _with_block_keys(records: DataFrame) -> DataFrame:
    minute = floor_to(epoch_seconds("msg_timestamp"), MINUTE)
    return records.withColumns(
        {
            "offset_block": shiftright("msg_offset", _BLOCK_BITS),
            "arrival_minute": minute,
        }
    )


def _offset_bit() -> Column:
    return bit_mask(pmod("msg_offset", lit(2**_BLOCK_BITS)))


def _filter_unseen(seen_offsets: HourlyTable, keyed_df: DataFrame) -> DataFrame:
    if not seen_offsets.exists():
        return keyed_df
    joined_df = keyed_df.join(seen_offsets.near(keyed_df), _BLOCK_KEYS, "left")
    return joined_df.filter(coalesce_zero("seen_bits").bitwiseAND(_offset_bit()) == 0)


def _merge_bitmaps(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*_BLOCK_KEYS).agg(bit_or("seen_bits").alias("seen_bits"))
