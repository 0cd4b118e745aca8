"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterline.session import configured
from meterline.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(
        spark, Folder(spark, _get_scratch_root(spark)).make_temporary("meterline")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and giving the planner size statistics.

    Upstream shuffle files are cleaned up immediately, so a chain of steps only needs the disk space of one step.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession) / "rows")


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` for large tables. Deletes the scratch files on exit."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, f"{folder.make('table')}/rows")
    finally:
        folder.discard_if_own("table")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with configured(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a ``with`` block, preserving lineage. Unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
    return sc.getCheckpointDir()
