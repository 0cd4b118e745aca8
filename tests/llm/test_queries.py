"""Test the corpus queries on the generated tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from meterline.llm import queries, tables
from meterline.sources.dataset import table_path
from tests.compare import assert_same_rows, collect_sorted_rows


def _run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_near_duplicates_match_reference_sql(spark, medium_dir, query, statement):
    assert_same_rows(query(spark, medium_dir), _run_sql(statement, medium_dir))


def test_language_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, medium_dir
):
    scores = queries.language_scores(spark, medium_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        _run_sql(queries.WORD_FREQUENCY_SCORES_SQL, medium_dir),
        1e-6,
    )
    held_out = scores.filter(scores["held_out"])
    assert (
        np.median(held_out["score"].to_numpy() - held_out["base_score"].to_numpy()) > 0
    )


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, large_dir, query, label, fold, folds
):
    scored = (
        query(spark, large_dir)
        .join(tables.read_labels(spark, large_dir), "doc_id")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored.doc_id
    ]
    is_correct = (scored.predicted == scored[label])[scored.held_out]
    assert (
        is_correct.mean() >= 0.97
        and is_correct.groupby(scored[label]).mean().min() >= 0.85
    )


def test_piece_digests_match_sentencepiece(spark, small_dir):
    reference = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = []
    for doc_id, text in collect_sorted_rows(
        tables.read_documents(spark, small_dir), "doc_id", "text"
    ):
        ids = reference.encode(text, add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(part).hexdigest()
            for part in (np.array(ids, "<u4"), reference.decode(ids).encode())
        ]
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert collect_sorted_rows(queries.piece_round_trip(spark, small_dir)) == expected


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, large_dir):
    vectors = pq.read_table(table_path(large_dir, "embeddings")).to_pandas()
    ids = vectors.vec_id.to_numpy()
    points = np.stack(vectors.embedding).astype(float)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (ids[row], neighbour_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[row])[:20]]
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, large_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.9 * len(ground_truth)


def test_documents_are_balanced_across_all_shards(spark, large_dir):
    sizes = [
        size
        for _, size in queries.document_shards(spark, large_dir)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(sizes) == queries.NUM_SHARDS and max(sizes) < 2 * np.mean(sizes)
