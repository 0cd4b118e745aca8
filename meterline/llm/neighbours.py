"""Approximate maximum inner product search using a forest of random-projection trees.

Each vector is assigned to one leaf per tree. A query probes leaves from a priority queue shared by all trees
until it reaches its candidate budget. It is then shuffled to those leaves and the candidates are reranked by exact
score. ``calibrate_search_budget`` tunes the budget against brute-force search on a sample of the queries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from meterline.llm.arrays import list_array
from meterline.llm.forest import Forest, choose_tree_depth
from meterline.llm.linking import apply_to_groups
from meterline.llm.tasks import ship_package
from meterline.llm.vectors import is_valid_embedding, to_embedding_matrix
from meterline.operators.rows import replicate_rows
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

BLOCK_ROWS = 2048

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PARTIAL_RESULT_SCHEMA = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class ForestIndex:
    """The broadcast forest, the vector count per leaf, and the indexed ``vectors`` with their ``leaves``."""

    forest: Broadcast
    leaf_sizes: np.ndarray
    dimensions: int
    vectors: DataFrame


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.97,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build an index, calibrate the budget for ``recall`` and run ``search``. Return no rows if no vector is valid."""
    index = build_index(vectors_df)
    if index is None:
        return vectors_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return search(
        index,
        queries_df,
        k,
        calibrate_search_budget(index, queries_df, k, recall),
        block_rows,
    )


def build_index(
    vectors_df: DataFrame,
    num_trees: int = 12,
    max_sample_values: int = 2**22,
    seed: int = 0,
) -> ForestIndex | None:
    """Index all valid vectors, or return None if there are none.

    Drops rows with a null id and vectors that are null, zero, contain a null or non-finite component, or do not have
    the most common dimension. Duplicate ids are resolved by keeping the lexicographically smallest vector.

    The trees are fitted on a hash-based sample of vectors totalling ``max_sample_values`` components. This also
    bounds the broadcast size: each tree is at most an eighth of that size.
    """
    spark = vectors_df.sparkSession
    by_dimension = vectors_df.filter(
        is_valid_embedding() & col("vec_id").isNotNull()
    ).groupBy(size("embedding").alias("length"))
    most_common = (
        by_dimension.agg(count("*").alias("rows"))
        .orderBy(desc("rows"), "length")
        .first()
    )
    if most_common is None:
        return None
    vectors_df = _deduplicate_vectors(vectors_df, most_common.length)
    sample = to_embedding_matrix(
        _sample_by_hash(vectors_df, max(1, max_sample_values // most_common.length))
    )
    ship_package(spark)
    forest = spark.sparkContext.broadcast(
        Forest.fit(
            sample, num_trees, choose_tree_depth(most_common.rows, len(sample)), seed
        )
    )

    @arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaves = forest.value.leaves_of(
            to_embedding_matrix(pa.table({"embedding": embeddings}))
        )
        return list_array(np.arange(len(leaves) + 1) * num_trees, leaves.ravel())

    indexed_df = materialize(
        vectors_df.withColumn("leaves", assign_leaves("embedding"))
    )
    return ForestIndex(
        forest,
        _count_rows_per_leaf(indexed_df, forest.value),
        most_common.length,
        indexed_df,
    )


def calibrate_search_budget(
    index: ForestIndex,
    queries_df: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 200,
) -> int:
    """Return the smallest candidate budget that reaches the target recall on a hash-based sample of the queries."""
    sample = _sample_by_hash(
        _deduplicate_vectors(queries_df, index.dimensions), sample_size
    )
    if not len(sample):
        return 0
    query_ids = sample["vec_id"].to_numpy()
    queries = to_embedding_matrix(sample)
    ground_truth = _brute_force_search(index.vectors, query_ids, queries, k)
    budgets = []
    for query_id, query in zip(query_ids, queries):
        probe_order = np.fromiter(index.forest.value.search(query), np.int64)
        candidates_before = np.zeros(len(probe_order), np.int64)
        candidates_before[probe_order] = (
            np.cumsum(index.leaf_sizes[probe_order]) - index.leaf_sizes[probe_order]
        )
        neighbour_leaves = ground_truth.filter(pc.field("query_id") == query_id)[
            "leaves"
        ].to_pylist()
        budgets += [candidates_before[leaves].min() + 1 for leaves in neighbour_leaves]
    return int(np.quantile(budgets, recall, method="higher")) if budgets else 0


def search(
    index: ForestIndex,
    queries_df: DataFrame,
    k: int,
    budget: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top k candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Queries have the same schema and validation as indexed vectors. Self-matches are excluded and ties go to the
    smaller id. Each query probes enough leaves to cover ``budget`` vectors, and gets k results if the index has
    at least k other vectors.

    Leaves with many vectors or many queries are split into tiles of about ``block_rows`` rows per side.
    """
    forest = index.forest
    leaf_sizes = index.leaf_sizes

    @arrow_udf("array<long>")
    def select_probe_leaves(embeddings: pa.Array) -> pa.Array:
        queries = to_embedding_matrix(pa.table({"embedding": embeddings}))
        return pa.array(
            [
                _probe_leaves(forest.value, leaf_sizes, query, k, budget)
                for query in queries
            ],
            pa.list_(pa.int64()),
        )

    def rerank(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_query"])
        candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
        if not len(queries) or not len(candidates):
            return _build_partial_result(
                np.zeros(0, np.int64), np.zeros((0, 0), np.int64), np.zeros((0, 0))
            )
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        indices, scores = _top_k(
            to_embedding_matrix(queries), to_embedding_matrix(candidates), k + 1
        )
        return _build_partial_result(query_ids, candidate_ids[indices], scores)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_k(batches, k)

    spark = queries_df.sparkSession
    valid_queries_df = _deduplicate_vectors(queries_df, index.dimensions).repartition(
        get_shuffle_partitions(spark), "vec_id"
    )
    probes_df = materialize(
        valid_queries_df.withColumn("leaves", select_probe_leaves("embedding"))
    )
    rows_per_leaf = {
        "vector": leaf_sizes,
        "query": _count_rows_per_leaf(probes_df, forest.value),
    }
    block_counts = {
        f"{side}_blocks": -(-row_counts // block_rows)
        for side, row_counts in rows_per_leaf.items()
    }
    tiles_df = spark.createDataFrame(
        pa.table({"leaf": np.arange(len(leaf_sizes)), **block_counts})
    ).filter("query_blocks > 0")
    replicated_df = _replicate_to_tiles(
        index.vectors, tiles_df, "vector", "query"
    ).unionByName(_replicate_to_tiles(probes_df, tiles_df, "query", "vector"))
    partial_results_df = apply_to_groups(
        replicated_df,
        ["leaf", "vector_block", "query_block"],
        rerank,
        _PARTIAL_RESULT_SCHEMA,
    )
    return partial_results_df.groupBy("query_id").applyInArrow(merge, _RESULT_SCHEMA)


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = df.filter(
        is_valid_embedding()
        & col("vec_id").isNotNull()
        & (size("embedding") == dimensions)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> pa.Table:
    """Return the rows with the smallest id hashes. Prefilter to about twice ``max_rows`` to keep the sort small."""
    fraction = 2 * (max_rows + 10) / max(df.count(), 1)
    id_hash = pmod(xxhash64("vec_id"), lit(2**52))
    return (
        df.filter(id_hash < fraction * 2**52)
        .orderBy(id_hash, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _count_rows_per_leaf(df: DataFrame, forest: Forest) -> np.ndarray:
    counts_table = (
        df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    counts = np.zeros(forest.medians.size, np.int64)
    counts[counts_table["leaf"].to_numpy()] = counts_table["count"].to_numpy()
    return counts


def _probe_leaves(
    forest: Forest, leaf_sizes: np.ndarray, query: np.ndarray, k: int, budget: int
) -> list[int]:
    """Select leaves until the budget is met and more than k candidates come from one tree, so they are distinct."""
    leaves = []
    candidates_per_tree = [0] * len(forest.medians)
    for leaf in forest.search(query):
        if leaf_sizes[leaf]:
            leaves.append(leaf)
            candidates_per_tree[leaf // forest.leaves_per_tree] += int(leaf_sizes[leaf])
            if sum(candidates_per_tree) >= budget and max(candidates_per_tree) > k:
                break
    return leaves


def _replicate_to_tiles(
    df: DataFrame, tiles_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row to a block in each of its leaves and replicate it for every block of the other side."""
    exploded_df = df.select(
        "vec_id", "embedding", explode("leaves").alias("leaf")
    ).join(broadcast(tiles_df), "leaf")
    block = pmod(xxhash64("vec_id"), f"{side}_blocks").alias(f"{side}_block")
    replicated_df = replicate_rows(
        exploded_df, f"{other_side}_blocks", f"{other_side}_block"
    )
    is_query = lit(side == "query").alias("is_query")
    return replicated_df.select(
        "leaf", block, f"{other_side}_block", is_query, "vec_id", "embedding"
    )


def _top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top k vectors, breaking ties by lower index.

    Unlike BLAS, ``einsum`` uses the same summation order for every pair, so equal vectors tie exactly in every tile.
    """
    scores = np.einsum("qd,vd->qv", queries, vectors)
    k = min(k, len(vectors))
    scores[np.isnan(scores)] = -np.inf
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_better = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_better.sum(axis=1, keepdims=True)
    indices = np.nonzero(
        is_better
        | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )[1].reshape(-1, k)
    return indices, np.take_along_axis(scores, indices, axis=1)


def _build_partial_result(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    offsets = np.arange(len(ids) + 1) * ids.shape[1]
    list_columns = {
        "ids": list_array(offsets, ids.ravel()),
        "scores": list_array(offsets, scores.ravel()),
    }
    return pa.table({"query_id": query_ids, **list_columns})


def _merge_top_k(batches: Iterable[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge one query's partial results into its top k, one batch at a time."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        query_id = batch["query_id"][0].as_py()
        ids, first_indices = np.unique(
            np.append(ids, batch["ids"].flatten()), return_index=True
        )
        scores = np.append(scores, batch["scores"].flatten())[first_indices]
        order = np.argsort(-scores, kind="stable")
        order = order[ids[order] != query_id][:k]
        ids, scores = ids[order], scores[order]
    ranks = np.arange(1, len(ids) + 1, dtype=np.int32)
    return pa.record_batch(
        {
            "query_id": np.full(len(ids), query_id),
            "rank": ranks,
            "vec_id": ids,
            "score": scores,
        }
    )


def _brute_force_search(
    vectors_df: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> pa.Table:
    """Return ``query_id`` and the ``leaves`` of each exact neighbour for a small query set, in one full scan."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            indices, scores = _top_k(queries, to_embedding_matrix(batch), k + 1)
            candidates = (
                batch.select(["vec_id", "leaves"])
                .take(indices.ravel())
                .append_column("score", scores.ravel())
            )
            yield candidates.append_column(
                "query_id", np.repeat(query_ids, indices.shape[1])
            )

    candidates_df = vectors_df.mapInArrow(
        search_partition, "vec_id long, leaves array<long>, score double, query_id long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.filter(col("vec_id") != col("query_id")).withColumn(
        "rank", rank
    )
    return ranked_df.filter(col("rank") <= k).select("query_id", "leaves").toArrow()
