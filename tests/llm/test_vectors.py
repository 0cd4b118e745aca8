"""Test nearest-neighbour search and near-duplicate embedding detection against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from meterline.llm import near_vectors, neighbours
from meterline.llm.forest import Forest
from meterline.llm.near_vectors import SignHash, cluster_embeddings
from meterline.llm.vectors import normalize_rows
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    compute_component_ids,
    track_tile_row_counts,
    with_clashing_columns,
)


def _create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def _to_embedding_rows(points):
    return [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]


def test_search_meets_recall_threshold_with_exact_scores(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(20, 16)).repeat(100, axis=0) + rng.normal(0, 0.5, (2_000, 16))
    ) * 1e3
    vectors_df = _create_embeddings_df(spark, _to_embedding_rows(points))
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    budget = neighbours.calibrate_search_budget(index, queries_df, 10, recall=0.95)
    actual = collect_sorted_rows(
        neighbours.search(index, queries_df, 10, budget, block_rows=40)
    )

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, 2_000, 5)
        for neighbour_id in np.argsort(-scores[query_id])[:10]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 2_000, 5) for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], rel=1e-12
    )
    assert len(ground_truth & {(row[0], row[2]) for row in actual}) >= 0.9 * len(
        ground_truth
    )
    assert index.leaf_sizes.sum() == 12 * len(points) and budget < len(points) / 2


def test_search_breaks_ties_by_lowest_id_and_skips_invalid_vectors(spark):
    duplicate_rows = [(vec_id, [0.1, 0.7], 0) for vec_id in range(100)]
    invalid_rows = [
        (-1 - i, vector, 0)
        for i, vector in enumerate([*INVALID_VECTORS, [9.0, 9.0, 9.0]])
    ]
    vectors_df = _create_embeddings_df(
        spark,
        [*duplicate_rows, duplicate_rows[1], *invalid_rows, (None, [9.0, 9.0], 0)],
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 2"), 3, block_rows=16
    )
    expected = [(0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 0), (1, 2, 2), (1, 3, 3)]
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == expected


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = _create_embeddings_df(
        spark, _to_embedding_rows(np.array([[1.0, 0], [-2, 0], [0, 3]]))
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 20
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 2, 0), (0, 2, 1, -2)]


@pytest.mark.parametrize(
    "rows, asking",
    [([], "true"), ([(1, [1.0], 0)], "true"), ([(1, [1.0], 0)], "false")],
)
def test_search_returns_no_rows_without_candidates_or_queries(spark, rows, asking):
    vectors_df = _create_embeddings_df(spark, rows)
    assert (
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.filter(asking), 5
        ).collect()
        == []
    )


def test_forest_search_yields_query_leaves_first_and_each_leaf_once():
    points = normalize_rows(np.random.default_rng(0).normal(size=(256, 8)))
    forest = Forest.fit(points, trees=3, depth=4, seed=0)
    leaf_order = list(forest.search(points[7]))
    assert leaf_order[:3] == forest.leaves_of(points[7:8])[0].tolist() and sorted(
        leaf_order
    ) == list(range(48))


def test_embedding_clusters_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))[[0] * 60 + list(range(30)) * 3]
    points = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.3], (150, 1)
    )
    ids = [*rng.permutation(147).tolist(), None, 5, 5]
    labels = rng.choice([0, 0, 0, 1, None], 150).tolist()
    similarities = normalize_rows(points) @ normalize_rows(points).T
    edges = [
        (a, b)
        for a, b in np.argwhere(np.triu(similarities >= 0.93, 1))
        if labels[a] == labels[b] is not None
    ]
    degrees = Counter(row for edge in edges for row in edge)
    expected = [
        (ids[row], degrees[row], component_id, ids[row] == component_id)
        for row, component_id in enumerate(compute_component_ids(ids, edges))
    ]

    singleton_vectors = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1e300, 1e300],
        [1e-300, 1e-300, 0.0],
    ]
    singleton_rows = [
        (1_000 + i, vector, 0) for i, vector in enumerate(singleton_vectors)
    ]
    result_df = cluster_embeddings(
        _create_embeddings_df(
            spark, [*zip(ids, points.tolist(), labels), *singleton_rows]
        ),
        "label",
        block_rows=12,
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows]
    )


def test_dense_clusters_are_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(0)
    tile_row_counts = track_tile_row_counts(monkeypatch, near_vectors)
    centroids = rng.normal(size=16) * np.repeat([[1], [-1]], 100, axis=0)
    points = (centroids + rng.normal(0, 0.05, centroids.shape)) * rng.choice(
        [1e-200, 1, 1e200], (200, 1)
    )
    result_df = cluster_embeddings(
        _create_embeddings_df(spark, _to_embedding_rows(points) * 2), block_rows=12
    )
    assert collect_sorted_rows(result_df) == sorted(
        [(vec_id, 199, vec_id // 100 * 100, vec_id % 100 == 0) for vec_id in range(200)]
        * 2
    )
    assert tile_row_counts == [0, 0]


def test_cluster_embeddings_handles_empty_input(spark):
    assert cluster_embeddings(_create_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [100, 10**6, 10**10])
def test_lsh_meets_target_miss_rate_at_threshold_for_any_table_size(rows):
    rng = np.random.default_rng(0)
    hasher = SignHash.plan(rows, 0.93, miss_rate=0.01, seed=0)
    left = normalize_rows(rng.normal(size=(2_000, 64)))
    noise = rng.normal(size=(2_000, 64))
    orthogonal = normalize_rows(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    right = 0.93 * left + np.sqrt(1 - 0.93**2) * orthogonal
    shares_bucket = (
        hasher.buckets(left, hasher.tables) == hasher.buckets(right, hasher.tables)
    ).any(axis=1)
    assert shares_bucket.mean() >= 0.98
