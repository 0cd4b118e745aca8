"""Stage 1: ingest topic records into raw storage."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterline.operators.records import decode
from meterline.sources.raw import RawTable
from meterline.sources.run_log import BATCH_STARTED, RunLog
from meterline.streaming.runner import BatchWriter, start_batches, start_file_sink


def start_ingest(
    records: DataFrame,
    raw_dir: str,
    checkpoint_dir: str,
    log_dir: str,
    *,
    as_text: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Append every delivered row to the ``RawTable`` and record the start of each batch in the run log.

    Key and payload are stored as strings unless ``as_text`` is false. A restart from the same checkpoint replays
    at most the in-flight batch, which is written exactly once.
    """
    spark = records.sparkSession
    raw_table = RawTable(spark, raw_dir)
    raw_table.retire_superseded()
    write_batch = make_raw_writer(raw_table, RunLog(spark, log_dir))
    return start_batches(
        decode(records) if as_text else records,
        write_batch,
        raw_table,
        checkpoint_dir,
        every,
    )


def make_raw_writer(raw_table: RawTable, log: RunLog) -> BatchWriter:
    """Return a batch writer that logs each batch and appends it to the raw table."""

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        log.append("INFO", f"{BATCH_STARTED} {batch}")
        raw_table.append(batch_df, batch)

    return write_batch


def start_archive(
    records: DataFrame,
    archive_dir: str,
    checkpoint_dir: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Archive topic records byte for byte to a Parquet directory that any Spark job can read."""
    return start_file_sink(records, archive_dir, checkpoint_dir, every)
