"""Append-only Parquet run log shared by the ingest and processing stages."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas
from meterline.sources.folders import Folder

# Message prefixes for each type of log entry.
BATCH_STARTED = "Processing batch"
WRITE_SUCCEEDED = "Data written successfully to Parquet."
READ_FAILED = "Error processing data"
WRITE_FAILED = "Failed to write data"

_UNREADABLE_FILE = "[FAILED_READ_FILE"
_LOG_ENTRY_SQL = "SELECT current_timestamp() AS log_timestamp, :level AS log_level, :message AS message"

_logger = logging.getLogger(__name__)


class RunLog:
    """A run log stored in one directory. Each entry is immutable and has a timestamp, a level and a message."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def append(self, level: str, message: str) -> None:
        """Append an entry. Write errors are reported to the Python logger and never fail the stage."""
        try:
            self._store(
                self._spark.sql(
                    _LOG_ENTRY_SQL, args={"level": level, "message": message}
                )
            )
        except Exception:
            _logger.exception(
                "Could not add %r to the run log at %s", message, self._path
            )

    @contextmanager
    def failures_as(self, prefix: str) -> Iterator[None]:
        """Log any exception raised in the ``with`` block as an error with the given prefix, then re-raise it.

        Spark reads its input lazily during the write, so read failures are detected from the exception message.
        """
        try:
            yield
        except Exception as exc:
            self.append(
                "ERROR",
                f"{READ_FAILED if _UNREADABLE_FILE in str(exc) else prefix}: {exc}",
            )
            raise

    def read(self) -> DataFrame:
        return self._spark.read.schema(schemas.RUN_LOG_SCHEMA).parquet(self._path)

    def _store(self, entry: DataFrame) -> None:
        # Appends to the same path share a temporary directory, so concurrent jobs would lose entries. Write each
        # entry to its own hidden staging directory instead.
        log_folder = Folder(self._spark, self._path)
        staging_dir = f"_entry-{uuid.uuid4().hex}"
        entry.write.parquet(log_folder.make(staging_dir), mode="append")
        for name in log_folder.names(f"{staging_dir}/*.parquet"):
            log_folder.publish(f"{staging_dir}/{name}", name)
        log_folder.discard_if_own(staging_dir)
