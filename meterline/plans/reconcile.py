"""Reconciliation checks to verify that a rewrite neither dropped nor added records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterline.schemas import RECORD_ID


class ReconciliationError(RuntimeError):
    """Raised when the stored records do not match their source."""


def delivery_count(records: DataFrame) -> Column:
    """Return the number of deliveries each row represents: ``copies`` in a compacted table, otherwise 1."""
    return coalesce("copies", lit(1)) if "copies" in records.columns else lit(1)


def require_same_records(source: DataFrame, target: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless every record ID has the same delivery count in both tables."""
    source_counts = source.select(*RECORD_ID, delivery_count(source).alias("balance"))
    negated_target_counts = target.select(
        *RECORD_ID, (-delivery_count(target)).alias("balance")
    )
    count_diffs = (
        source_counts.unionByName(negated_target_counts)
        .groupBy(*RECORD_ID)
        .agg(F.sum("balance").alias("missing_rows"))
    )
    mismatch = count_diffs.filter(col("missing_rows") != 0).first()
    if mismatch:
        raise ReconciliationError(
            f"The stored records differ from their source, for example in {mismatch}"
        )
