"""Shared classifier helpers for preparing training data and adding prediction columns."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode_outer,
    min_by,
    size,
    xxhash64,
)

from meterline.llm.incidence import shingle_sets
from meterline.llm.tasks import apply_text_udf
from meterline.sources.scratch import materialize

MAX_EXAMPLES = 1_000_000
DECISION_THRESHOLD = 0.3

_SHINGLE_WORDS, _SAMPLED_SHINGLES = 5, 7


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a boolean ``label`` for up to ``max_examples`` labelled ids, sampled by hash.

    Labels other than 0 and 1 and labels with a null id are ignored. Conflicting labels are resolved by majority
    vote, with ties going to 1. The limit allows the labels to be broadcast, which avoids shuffling the texts.
    """
    label_value = col(label_col).try_cast("double")
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg((avg(label_value) >= 0.5).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )


def deduplicate_labels(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` from ``sample_labelled_texts`` output, dropping near-duplicates per label.

    This stops duplicates from counting as independent examples. A few shingles with the smallest hashes are sampled
    from each text, and the text is kept if, within its label, it has the lowest id for a majority of them.
    """

    def sample_shingles(chunk: pa.Array) -> pa.Array:
        samples = [
            shingles[:_SAMPLED_SHINGLES]
            for shingles in shingle_sets(chunk, _SHINGLE_WORDS)
        ]
        return pa.array(samples, pa.list_(pa.int64()))

    sketches = texts.select(
        "doc_id",
        "label",
        apply_text_udf(sample_shingles, "array<long>").alias("shingles"),
    )
    return (
        sketches.select(
            "*",
            size("shingles").alias("size"),
            explode_outer("shingles").alias("shingle"),
        )
        .groupBy("label", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), min_by("size", "doc_id").alias("size"))
        .groupBy("doc_id", col("label").cast("int").alias("label"), "size")
        .count()
        .filter(2 * col("count") > col("size"))
        .select("doc_id", "label")
    )


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 if the score is at least the threshold, else 0."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
