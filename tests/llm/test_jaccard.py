import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from meterline.llm import jaccard
from meterline.llm.incidence import Block
from meterline.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    compute_component_ids,
    create_documents_df,
    apply_random_edits,
    generate_text,
    track_tile_row_counts,
    tokenize,
)


def _brute_force_clusters(rows, ngram, threshold):
    shingles = [
        {
            tuple(words[start : start + ngram])
            for start in range(max(len(words) - ngram + 1, bool(words)))
        }
        for words in (tokenize(text) for _, text in rows)
    ]
    pairs = combinations([i for i in range(len(rows)) if shingles[i]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        >= threshold
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(i for edge in edges for i in edge)
    return Counter(
        zip(
            ids,
            map(len, shingles),
            compute_component_ids(ids, edges),
            [degrees[i] for i in range(len(rows))],
        )
    )


def _build_corpus():
    rng = random.Random(0)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 5_000)
    unique_words = [f"w{i}" for i in range(15)]
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(60)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 25))}" for _ in range(30)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        "Two WORDS",
        "two\twords ",
        "É",
        "é",
    ]
    # The sets of 8 and 10 shingles are exactly at the similarity threshold; those of 8 and 11 fall below it.
    texts += [" ".join(unique_words[:length]) for length in (12, 14, 15)]
    edited_text = generate_text(rng, 100)
    texts += [edited_text := apply_random_edits(rng, edited_text, 2) for _ in range(12)]
    return [
        *zip(rng.sample(range(1_000), len(texts)), texts),
        *EDGE_CASE_DOCUMENTS,
        (None, base_text),
        (9005, long_text),
    ]


def test_clusters_match_brute_force(spark):
    rows = _build_corpus()
    assert Counter(
        collect_sorted_rows(cluster_by_jaccard(create_documents_df(spark, rows)))
    ) == _brute_force_clusters(rows, 5, Fraction(4, 5))


def test_custom_parameters_with_many_tiles_and_no_broadcast(spark, as_if_large):
    rows = _build_corpus()
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, rows), ngram=3, threshold=0.9, block_rows=8
    )
    assert Counter(collect_sorted_rows(clusters_df)) == _brute_force_clusters(
        rows, 3, Fraction(9, 10)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(random.Random(0), 100)
    docs_df = create_documents_df(
        spark,
        [(7, text), (3, f"{text} more"), (None, text), (8, ""), *EDGE_CASE_DOCUMENTS],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        {(3, f"{text} more"), (8, ""), *EDGE_CASE_DOCUMENTS}
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(0)
    tile_row_counts = track_tile_row_counts(monkeypatch, jaccard)
    base_text = generate_text(rng, 200)
    rows = list(
        enumerate(
            [apply_random_edits(rng, base_text, rng.randint(0, 2)) for _ in range(100)]
            * 2
        )
    )
    clusters_df = cluster_by_jaccard(create_documents_df(spark, rows), block_rows=8)
    assert Counter(collect_sorted_rows(clusters_df)) == _brute_force_clusters(
        rows, 5, Fraction(4, 5)
    )
    assert tile_row_counts == [0]


def test_duplicates_linked_only_via_original_are_dropped_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    tile_row_counts = track_tile_row_counts(monkeypatch, jaccard)
    base_text = generate_text(rng, 200)
    close_variants, distant_variants = (
        [apply_random_edits(rng, base_text, num_edits) for _ in range(count)]
        for num_edits, count in ((4, 79), (6, 7))
    )
    rows = list(enumerate([*distant_variants, *close_variants, base_text]))
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), block_rows=8
    )
    expected = sorted(
        {
            (cluster_id,)
            for _, _, cluster_id, _ in _brute_force_clusters(rows, 5, Fraction(4, 5))
        }
    )
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id") == expected and len(expected) > 1
    )
    # The block of distant variants is compared with itself and the ten other blocks; no other pairs are compared.
    assert tile_row_counts[0] <= 11 + 10


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(create_documents_df(spark, []), threshold=0)


def test_block_overlaps_match_matrix_product_for_dense_and_sparse_columns():
    matrix = np.random.default_rng(0).random((300, 500)) < np.geomspace(0.003, 1, 500)

    def make_block(rows):
        row_ids = np.arange(len(rows))
        return Block.from_bytes(
            Block.of(
                row_ids, row_ids, rows.sum(axis=1), np.nonzero(rows)[1] - 250
            ).to_bytes()
        )

    left, right = matrix[:180], matrix[180:]
    assert (
        make_block(left).overlaps(make_block(right)) == left.astype(int) @ right.T
    ).all()
