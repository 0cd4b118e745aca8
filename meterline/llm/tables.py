"""Corpus table readers, and helpers for joining results back to documents without column name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

from meterline.sources.dataset import table_path
from meterline.sources.splits import repartition_small_scan


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_documents``, but repartitioned across cores for jobs that process every text in Python."""
    return repartition_small_scan(read_documents(spark, data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's join key as ``document``, with its original columns nested in the ``row`` struct."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))
