"""Queries that run the corpus operators with production parameters, given a Spark session and a data directory."""

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length

from meterline.llm import (
    jaccard,
    language_model,
    lines,
    near_vectors,
    neighbours,
    packing,
    pieces,
    quality,
    sharding,
    tables,
    toxicity,
)
from meterline.llm.arrays import lengths_to_offsets

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 256
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

# (held-out fold, number of folds) for each model.
TOXICITY_HELD_OUT = (2, 4)
QUALITY_HELD_OUT = (0, 5)
LANGUAGE_HELD_OUT = (0, 10)

# ``worded``: each document split into ASCII-lowercased words.
_TOKENIZED_CTE = r"""
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
)"""

# ``classes``: ``n_links`` and ``component_id`` for each id with an edge. ``links`` must hold edges in both directions.
_COMPONENTS_CTE = """
reached(one, other) AS (FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one),
classes AS (
    SELECT one, (SELECT count(*) FROM links l WHERE l.one = r.one) AS n_links, min(other) AS component_id
    FROM reached r GROUP BY one
)"""


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels_df = tables.read_labels(spark, data_dir).filter(
        ~tables.in_fold(*TOXICITY_HELD_OUT)
    )
    return toxicity.fit_toxicity_model(
        tables.read_repartitioned_documents(spark, data_dir), labels_df
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    labels_df = tables.read_labels(spark, data_dir).filter(
        ~tables.in_fold(*QUALITY_HELD_OUT)
    )
    return quality.fit_quality_model(
        tables.read_repartitioned_documents(spark, data_dir), labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. The ``held_out`` fold (25%) is excluded from training."""
    scored_df = toxicity.score_toxicity(
        tables.read_repartitioned_documents(spark, data_dir),
        toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        tables.in_fold(*TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        "predicted",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality. The ``held_out`` fold (20%) is excluded from training."""
    scored_df = quality.score_quality(
        tables.read_repartitioned_documents(spark, data_dir),
        quality_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        tables.in_fold(*QUALITY_HELD_OUT).alias("held_out"),
        "score",
        "predicted",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the bytes its tokens span."""
    model = pieces.SentencePieceModel(
        tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded_df = pieces.encode_pieces(
        tables.read_repartitioned_documents(spark, data_dir), model
    )
    broadcast_model = spark.sparkContext.broadcast(model)

    # Spark chains this UDF with the encoder in one Python call, so the tokens are never serialised to the JVM.
    @arrow_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string, spanned_bytes long"
    )
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, begins, ends = batch.flatten()
            offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
            byte_offsets = lengths_to_offsets(
                ends.flatten().to_numpy() - begins.flatten().to_numpy()
            )[offsets]
            id_lists = np.split(ids.flatten().to_numpy().astype("<u4"), offsets[1:-1])
            decoded = broadcast_model.value.decode(ids).cast(pa.binary()).to_pylist()
            columns = {
                "n_tokens": np.diff(offsets),
                "ids_sha256": [
                    hashlib.sha256(content).hexdigest() for content in id_lists
                ],
                "decoded_sha256": [
                    hashlib.sha256(content).hexdigest() for content in decoded
                ],
                "spanned_bytes": np.diff(byte_offsets),
            }
            yield pa.record_batch(columns).to_struct_array()

    return encoded_df.select(
        "doc_id", compute_digests("pieces").alias("digests")
    ).select("doc_id", "digests.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its lookup table slot and assigned shard."""
    return sharding.assign_shards(
        tables.read_documents(spark, data_dir),
        "doc_id",
        sharding.shard_names(NUM_SHARDS),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in packed 4096-token sequences, with a checksum replacing its token ids."""
    tokenizer = packing.TextTokenizer(
        tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    chunks_df = packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(
        tables.read_repartitioned_documents(spark, data_dir), tokenizer_dir
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.cluster_by_jaccard(
        tables.read_repartitioned_documents(spark, data_dir)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_TOKENIZED_CTE},
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, sign(len(words))))]
    ) AS shingles FROM worded
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(n_links, 0) AS n_links
FROM sets LEFT JOIN classes ON doc_id = one
"""


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence, and count the lines removed per document."""
    deduplicated_df = lines.dedup_lines(tables.read_documents(spark, data_dir))
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of each one whose id is divisible by 20."""
    vectors_df = tables.read_embeddings(spark, data_dir)
    return neighbours.nearest_neighbours(
        vectors_df,
        vectors_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0),
        NUM_NEIGHBOURS,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return near_vectors.cluster_embeddings(
        tables.read_embeddings(spark, data_dir), within="label"
    )


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
       vec_id = coalesce(component_id, vec_id) AS kept
FROM embeddings LEFT JOIN classes ON vec_id = one
"""


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained without the ``held_out`` fold (10%)."""
    docs = tables.read_repartitioned_documents(spark, data_dir)
    is_held_out = tables.in_fold(*LANGUAGE_HELD_OUT)
    scored_df = language_model.score_texts(
        docs, language_model.fit_language_model(docs.filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


WORD_FREQUENCY_SCORES_SQL = f"""
WITH {_TOKENIZED_CTE},
folded AS MATERIALIZED (SELECT *, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out FROM worded),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM folded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
