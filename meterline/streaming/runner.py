"""Helpers for starting streaming queries with exactly-once output across restarts.

Every streaming job takes a trigger interval, ``every``: None processes the available data and stops, and an
interval such as ``"10 seconds"`` keeps the job running.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.sources.folders import Folder
from meterline.sources.raw import RawTable
from meterline.sources.table import Table

# Called with a micro-batch DataFrame and its batch ID.
BatchWriter = Callable[[DataFrame, int], None]


class BatchTable(Protocol):
    """A table whose writes are tracked by batch ID."""

    path: str
    last_batch: int

    def exists(self) -> bool: ...


def start_file_sink(
    stream_df: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to Parquet files using Spark's built-in exactly-once file sink."""
    spark = stream_df.sparkSession
    if (
        Table(spark, output_dir).exists()
        or RawTable(spark, output_dir).exists()
        or Folder(spark, output_dir).has("_SUCCESS")
    ):
        raise ValueError(
            f"{output_dir} holds a table of another kind, whose rows would be hidden"
        )
    if Folder(spark, output_dir).names("_spark_metadata/[0-9]*"):
        _require_same_checkpoint(spark, checkpoint_dir, output_dir)
    writer = (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
    )
    return _start_query(writer, checkpoint_dir, every)


def start_batches(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    last_committed_table: BatchTable,
    checkpoint_dir: str,
    every: str | None = None,
    outputs: Sequence[BatchTable] = (),
) -> StreamingQuery:
    """Call ``write_batch`` with the new or updated rows of each micro-batch.

    ``last_committed_table`` is the table that ``write_batch`` commits last. If a restart replays a batch already
    committed to this table, the batch goes to a no-op sink to rebuild the streaming state. Neither this table nor
    any of the other ``outputs`` may have been written with a different checkpoint.
    """
    for table in (*outputs, last_committed_table):
        if table.exists():
            _require_same_checkpoint(stream_df.sparkSession, checkpoint_dir, table.path)

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > last_committed_table.last_batch:
            write_batch(batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("append").save()

    return _start_query(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch_once),
        checkpoint_dir,
        every,
    )


def _require_same_checkpoint(
    spark: SparkSession, checkpoint_dir: str, output_dir: str
) -> None:
    """Reject a new checkpoint for an output that already has committed batches.

    Batch IDs would restart from 0, so new batches would be skipped as already committed.
    """
    if not Folder(spark, checkpoint_dir).names("offsets/[0-9]*"):
        raise ValueError(
            f"{output_dir} was written with another checkpoint than {checkpoint_dir}"
        )


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )
