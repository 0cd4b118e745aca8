"""Helpers for replicating rows, partitioning them deterministically and avoiding repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence, xxhash64

from meterline.functions.columns import as_column
from meterline.session import MIN_PIECE_ROWS_KEY, get_setting, get_shuffle_partitions


def with_expensive_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression (such as a parse) only once per row.

    Spark inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return df.withColumn(col_name, explode(array(expr)))


def stable_hash(df: DataFrame) -> Column:
    """Return a partitioning hash that stays deterministic when tasks are retried after an executor is lost.

    Double columns are excluded because the low-order bits of sums and means depend on row order, and a row
    assigned to a different partition on retry would be lost or duplicated.
    """
    return xxhash64(*[name for name, dtype in df.dtypes if "double" not in dtype])


def replicate_rows(df: DataFrame, count: Column | str, index_col: str) -> DataFrame:
    """Replicate each row ``count`` times with a zero-based ``index_col``. Counts must be positive and bounded."""
    return df.withColumn(
        index_col, explode(sequence(lit(0).cast("long"), as_column(count) - 1))
    )


def repeat(df: DataFrame, count: Column | str, index_col: str) -> DataFrame:
    """Replicate each row ``count`` times with a zero-based ``index_col``. Supports arbitrarily large counts.

    Counts are split into chunks that are repartitioned before being exploded, so a multi-year gap or a row
    with a billion copies creates neither a huge array nor a straggler task.
    """
    spark = df.sparkSession
    chunk_size = get_setting(spark, MIN_PIECE_ROWS_KEY)
    chunk_start = col("_first")
    total = col("_count")
    chunks = (
        df.withColumn("_count", as_column(count).cast("long"))
        .filter(total > 0)
        .withColumn("_first", explode(sequence(lit(0), total - 1, lit(chunk_size))))
    )
    return (
        chunks.repartition(get_shuffle_partitions(spark), stable_hash(chunks))
        .withColumn(
            index_col,
            explode(sequence(chunk_start, least(chunk_start + chunk_size, total) - 1)),
        )
        .drop("_count", "_first")
    )
