"""Near-real-time cleaning of meter readings.

First deliveries must arrive in ``msg_timestamp`` order; the maximum seen so far is the stream time. Duplicates may
arrive at any time and are dropped. A reading may arrive up to ``lateness_seconds`` after its event time, so the
*watermark* (``settled_until``) trails the stream time by that much, and readings before it are final.

* Measured rows are immutable and are appended immediately.
* Gap-fill rows are appended once the watermark passes the reading that ends the gap. A batch reads back only
  the measured rows between the previous and the new watermark.
* The state holds the latest finalized reading of each series, and the watermark.
* At the end of a run, ``finish`` also fills the remaining gaps. These provisional rows go to a separate *tail*
  table, because a later run may still receive readings inside those gaps.

If first deliveries arrive out of order, on-time readings are still written, but finalized rows are not updated.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from meterline.functions.columns import is_true
from meterline.functions.numbers import is_finite
from meterline.functions.times import (
    epoch_seconds,
    is_valid_epoch,
    parse_epoch,
    to_micros,
)
from meterline.operators.cleaning import estimated_rows
from meterline.operators.records import parse, with_text_times
from meterline.schemas import READING_FIELDS, RECORD_ID, SERIES_KEYS
from meterline.sources.hourly import HourlyTable
from meterline.sources.scratch import cached
from meterline.sources.table import Table
from meterline.streaming.deliveries import start_deduplicated_batches

# Keeps readings with the same microsecond timestamp on the same side of the watermark.
_MARGIN_SECONDS = 2


class StreamCleaner:
    """Maintains the ``cleaned``, ``tail`` and ``set_aside`` tables, plus state and checkpoint, under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str, lateness_seconds: int = 300):
        self.cleaned = HourlyTable(spark, f"{base_dir}/cleaned", "t")
        self.tail = Table(spark, f"{base_dir}/tail")
        self.set_aside = HourlyTable(
            spark, f"{base_dir}/set_aside", epoch_seconds("msg_timestamp")
        )
        self._state = Table(spark, f"{base_dir}/state")
        self._checkpoint_dir = f"{base_dir}/checkpoint"
        self._lateness = lateness_seconds

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start cleaning a stream of records, or resume from the checkpoint."""
        parsed = parse(records).select(*RECORD_ID, "msg_timestamp", *READING_FIELDS)
        return start_deduplicated_batches(
            parsed, self._store, self._state, self._checkpoint_dir, every
        )

    def finish(self) -> None:
        """Fill the gaps that are not yet finalized and write them to ``tail``. Call after the stream has stopped."""
        batch = self._state.last_batch
        if batch > self.tail.last_batch:
            self.tail.replace(
                _generate_gap_rows(
                    self._stored_readings(self._settled_until(), math.inf)
                ),
                batch,
            )

    def read(self) -> DataFrame:
        """Read the cleaned rows, including the tail unless later batches have made it stale."""
        df = self.cleaned.read().select(*READING_FIELDS)
        return (
            df.unionByName(self.tail.read())
            if self.tail.last_batch == self.cleaned.last_batch
            else df
        )

    def _store(self, parsed: DataFrame, batch: int) -> None:
        with cached(
            with_text_times(parsed.withColumn("reason", self._reason()))
        ) as batch_df:
            self.set_aside.append(batch_df.dropna(subset="reason"), batch)
            accepted = batch_df.filter(col("reason").isNull()).select(*READING_FIELDS)

            prev_watermark = self._settled_until()
            stream_time = batch_df.agg(
                ceil(epoch_seconds(F.max("msg_timestamp")))
            ).first()[0]
            watermark = (
                prev_watermark
                if stream_time is None
                else max(prev_watermark, stream_time - self._lateness - _MARGIN_SECONDS)
            )
            finalized = accepted.filter(parse_epoch("t_measurement") < watermark)
            if self._state.exists():
                finalized = finalized.filter(
                    parse_epoch("t_measurement") >= prev_watermark
                ).union(self._stored_readings(prev_watermark, watermark))
            with cached(finalized):
                output_df = _with_time_and_measured_flag(accepted, measured=True).union(
                    _with_time_and_measured_flag(
                        _generate_gap_rows(finalized), measured=False
                    )
                )
                self.cleaned.append(output_df, batch)
                watermark_df = batch_df.sparkSession.range(1).select(
                    lit(watermark).cast("long").alias("settled_until")
                )
                self._state.replace(
                    _get_latest_per_series(finalized).unionByName(
                        watermark_df, allowMissingColumns=True
                    ),
                    batch,
                )

    def _settled_until(self) -> int:
        return (
            self._state.read().agg(F.max("settled_until")).first()[0]
            if self._state.exists()
            else 0
        )

    def _stored_readings(self, start: int, end: float) -> DataFrame:
        """Read each series' latest finalized reading, plus the measured rows from the watermark ``start`` to ``end``."""
        latest_finalized = self._state.read().filter(col("settled_until").isNull())
        measured = (
            self.cleaned.between(start, end)
            .filter("measured")
            .withColumn("value", col("value").cast("float"))
        )
        return latest_finalized.select(*READING_FIELDS).union(
            measured.select(*READING_FIELDS)
        )

    def _reason(self) -> Column:
        """Return a record's rejection reason, or null if it is accepted."""
        event_time = col("t_measurement")
        reason = when(
            ~is_true(is_valid_epoch(event_time) & is_finite("value")), "unusable"
        )
        return reason.when(
            epoch_seconds("msg_timestamp") - event_time > self._lateness, "late"
        )


def _with_time_and_measured_flag(readings: DataFrame, measured: bool) -> DataFrame:
    return readings.withColumns(
        {"t": parse_epoch("t_measurement"), "measured": lit(measured)}
    )


def _generate_gap_rows(readings: DataFrame) -> DataFrame:
    return estimated_rows(readings).select(*READING_FIELDS)


def _get_latest_per_series(readings: DataFrame) -> DataFrame:
    sort_key = struct(to_micros(parse_epoch("t_measurement")), "value")
    return (
        readings.groupBy(*SERIES_KEYS)
        .agg(max_by(struct("*"), sort_key).alias("last"))
        .select("last.*")
    )
