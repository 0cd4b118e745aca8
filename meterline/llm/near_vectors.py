"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, STOC 2002).

Each hash table buckets a vector by the signs of its random projections. Vectors that share a bucket are compared by
exact cosine similarity, and the connected components of the resulting links are the duplicate clusters.

Most vectors have no duplicate, and replicating each one to every table would multiply the data. Buckets are
therefore prefiltered with a compact sketch of additional sign bits, and a full vector is shuffled only to the
buckets where its sketch has a candidate match.

A large set of near-duplicates creates an oversized bucket in every table. Vectors within half the threshold angle
of its centroid are all pairwise linked, so one exact comparison with the centroid replaces their pairwise checks.
"""

import math
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from meterline.llm.arrays import list_array
from meterline.llm.linking import (
    Tile,
    assign_components,
    summarize_clique_links,
    compare_tiles,
    component_members,
    distinct_nodes,
    assign_blocks,
    empty_cliques,
)
from meterline.llm.tasks import ship_package
from meterline.llm.vectors import (
    dot,
    is_valid_embedding,
    to_embedding_matrix,
    normalize_rows,
    normalize_vector,
)
from meterline.operators.joins import fits_broadcast, look_up
from meterline.sources.scratch import materialize

THRESHOLD = 0.93
BLOCK_ROWS = 1024

_BUCKET_ROWS = 64
_MIN_BITS = 4
_ROUNDING_MARGIN = 1e-9
_SKETCH_WORDS, _SKETCH_WORD_BITS = 4, 63
_BUCKET = ("scope", "dimensions", "table", "bucket")


class SignHash(NamedTuple):
    """LSH with ``tables`` hash tables of ``bits`` hyperplanes each. Every task derives the same planes from ``seed``."""

    tables: int
    bits: int
    seed: int

    @classmethod
    def plan(
        cls, row_count: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignHash":
        """Choose enough bits to keep buckets small, and enough tables to meet ``miss_rate`` at the threshold."""
        bits = max(_MIN_BITS, round(math.log2(max(row_count, 1) / _BUCKET_ROWS)))
        table_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate, table_miss_prob)) if table_miss_prob else 1,
            bits,
            seed,
        )

    def buckets(self, vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return each vector's bucket in each of the first ``num_tables`` tables.

        Vectors and planes are quantized to small integers. This makes their dot products exact, so all tasks
        compute the same signs regardless of summation order.
        """
        planes = _generate_hyperplanes(self, vectors.shape[1])[: num_tables * self.bits]
        sign_bits = np.rint(vectors * 2**20) @ planes.T > 0
        return sign_bits.reshape(len(vectors), num_tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def cluster_embeddings(
    vectors: DataFrame,
    within: str | None = None,
    threshold: float = THRESHOLD,
    *,
    miss_rate: float = 1e-4,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity is at least ``threshold``, their vectors have the same dimension,
    and they share a non-null value in the ``within`` column, if given. Pairs below the threshold are never linked.
    A pair exactly at the threshold is missed with probability ``miss_rate``, closer pairs far less often, and
    identical vectors never. Null vectors, zero vectors and vectors with a null or non-finite element have no links.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the smallest
    ID in the connected component, and is null only if all of its IDs are. ``kept`` is true if that is the row's ID.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    df = vectors.select(
        "vec_id", "embedding", (col(within) if within else lit(0)).alias("scope")
    )
    is_eligible = is_valid_embedding() & col("scope").isNotNull()
    fingerprint_hashes = [
        xxhash64(lit(salt), "scope", "embedding") for salt in range(2)
    ]
    df = df.withColumn("fingerprint", when(is_eligible, struct(*fingerprint_hashes)))
    nodes = distinct_nodes(df.filter(is_eligible), "vec_id", "scope", "embedding")

    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    hashing = SignHash.plan(max_scope_size, threshold, miss_rate / 2, seed)
    signatures = _compute_signatures(nodes, hashing)
    max_distance = _max_hamming_distance(threshold, miss_rate / 2)
    cliques = _find_cliques(nodes, signatures, max_distance, threshold, block_rows)
    candidates = _find_candidates(
        signatures.join(cliques.drop("copies"), "node", "left"),
        max_distance,
        block_rows,
    )
    members = assign_blocks(candidates, _BUCKET, lit(1 / block_rows))
    members = members.join(nodes.select("node", "copies", "embedding"), "node")
    link_summaries = compare_tiles(
        members, _BUCKET, partial(_verify_pairs, hashing, threshold)
    ).union(summarize_clique_links(cliques))

    component_id = coalesce("component_id", "vec_id")
    return look_up(
        df.select("vec_id", "fingerprint"),
        assign_components(nodes, link_summaries),
        ["fingerprint"],
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


@lru_cache(maxsize=8)
def _generate_hyperplanes(hashing: SignHash, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng([hashing.seed, dimensions])
    return np.rint(rng.normal(size=(hashing.tables * hashing.bits, dimensions)) * 2**10)


def _max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
    num_bits = _SKETCH_WORDS * _SKETCH_WORD_BITS
    flip_prob = math.acos(threshold) / math.pi
    binomial_pmf = (
        math.comb(num_bits, k) * flip_prob**k * (1 - flip_prob) ** (num_bits - k)
        for k in range(num_bits)
    )
    return sum(cdf < 1 - miss_rate for cdf in accumulate(binomial_pmf))


def _lsh_buckets(hashing: SignHash) -> Column:
    """Return an array column with the bucket of ``embedding`` in each hash table."""

    @arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        buckets = np.zeros((len(embeddings), hashing.tables), np.int64)
        for length in np.unique(lengths):
            batch = pa.table({"embedding": embeddings.filter(lengths == length)})
            buckets[lengths == length] = hashing.buckets(
                normalize_rows(to_embedding_matrix(batch)), hashing.tables
            )
        return list_array(np.arange(len(buckets) + 1) * hashing.tables, buckets.ravel())

    return compute_buckets("embedding")


def _compute_signatures(nodes: DataFrame, hashing: SignHash) -> DataFrame:
    """Return each ``node`` with its ``sketch`` and LSH ``buckets`` in place of its embedding."""
    ship_package(nodes.sparkSession)
    sketch = _lsh_buckets(
        SignHash(_SKETCH_WORDS, _SKETCH_WORD_BITS, hashing.seed + 1)
    ).alias("sketch")
    dimensions = size("embedding").alias("dimensions")
    return materialize(
        nodes.select(
            "node",
            "copies",
            "scope",
            dimensions,
            sketch,
            _lsh_buckets(hashing).alias("buckets"),
        )
    )


def _explode_buckets(signatures: DataFrame) -> DataFrame:
    return signatures.select("*", posexplode("buckets").alias("table", "bucket")).drop(
        "buckets"
    )


def _find_cliques(
    nodes: DataFrame,
    signatures: DataFrame,
    max_distance: int,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for vectors within half the threshold angle of a dense group's centroid.

    In buckets larger than one block, each node is connected to the leader (the smallest node ID) if their sketches
    are close. The connected components of these edges, across all tables, are the dense groups.
    """
    bucket_sizes = (
        _explode_buckets(signatures)
        .groupBy(*_BUCKET)
        .agg(count("*").alias("members"), F.min("node").alias("leader"))
    )
    sketch_words = {
        f"leader_word_{index}": col("sketch")[index] for index in range(_SKETCH_WORDS)
    }
    leaders = signatures.withColumns(sketch_words).select(
        col("node").alias("leader"), *sketch_words
    )
    large_buckets = materialize(
        bucket_sizes.filter(col("members") > block_rows).join(leaders, "leader")
    )
    if large_buckets.isEmpty():
        return empty_cliques(nodes)
    leader_pairs = look_up(
        _explode_buckets(signatures),
        large_buckets,
        _BUCKET,
        broadcast=fits_broadcast(large_buckets),
        how="inner",
    )
    hamming_distance = sum(
        bit_count(word.bitwiseXOR(col(name))) for name, word in sketch_words.items()
    )
    dense_groups = component_members(
        leader_pairs.filter(hamming_distance <= max_distance).select("node", "leader")
    ).join(nodes, "node")
    members = materialize(
        dense_groups.select(
            "node", "copies", "group", normalize_vector(col("embedding")).alias("unit")
        )
    )

    elements = members.select("group", posexplode("unit").alias("place", "value"))
    sums = elements.groupBy("group", "place").agg(F.sum("value").alias("value"))
    centroid = array_sort(collect_list(struct("place", "value")))["value"].alias(
        "centre"
    )
    with_centroids = look_up(
        members,
        materialize(sums.groupBy("group").agg(centroid)),
        ["group"],
        spread_by=xxhash64("node"),
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    is_close = dot(col("unit"), col("centre")) > min_cosine * sqrt(
        dot(col("centre"), col("centre"))
    )
    return materialize(
        with_centroids.filter(is_close).select(
            "node", "copies", col("group").alias("clique")
        )
    )


def _find_candidates(
    signatures: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each ``node`` and its ``clique`` for every bucket where it has a sketch match outside that clique."""
    members = assign_blocks(_explode_buckets(signatures), _BUCKET, lit(1 / block_rows))
    matches = compare_tiles(
        members, _BUCKET, partial(_compare_sketches, max_distance), *_BUCKET
    )
    cliques = signatures.select("node", "clique").dropna()
    return materialize(
        matches.select("node", *_BUCKET).distinct().join(cliques, "node", "left")
    )


def _compare_sketches(limit: int, left: pa.Table, right: pa.Table) -> Tile:
    left_words, right_words = (
        pc.list_flatten(side["sketch"]).to_numpy().reshape(-1, _SKETCH_WORDS).T
        for side in (left, right)
    )
    hamming_distances = sum(
        np.bitwise_count(np.bitwise_xor.outer(*words))
        for words in zip(left_words, right_words)
    )
    return _build_tile(hamming_distances <= limit, left, right)


def _build_tile(linked: np.ndarray, left: pa.Table, right: pa.Table) -> Tile:
    """Build a tile that excludes pairs within the same clique, since those are counted separately."""
    left_cliques = left["clique"].fill_null(-1).to_numpy()
    right_cliques = right["clique"].fill_null(-2).to_numpy()
    linked = linked & (left_cliques[:, None] != right_cliques)
    return Tile(
        linked,
        *[
            side[name].to_numpy()
            for side in (left, right)
            for name in ("node", "copies")
        ],
    )


def _verify_pairs(
    hashing: SignHash, threshold: float, left: pa.Table, right: pa.Table
) -> Tile:
    """Link pairs that meet the threshold, skipping those that collide in an earlier table to avoid double counting."""
    left_vectors = normalize_rows(to_embedding_matrix(left))
    right_vectors = (
        left_vectors if right is left else normalize_rows(to_embedding_matrix(right))
    )
    linked = left_vectors @ right_vectors.T >= threshold
    table_index = left["table"][0].as_py()
    for left_buckets, right_buckets in zip(
        hashing.buckets(left_vectors, table_index).T,
        hashing.buckets(right_vectors, table_index).T,
    ):
        linked &= left_buckets[:, None] != right_buckets
        if not linked.any():
            break
    return _build_tile(linked, left, right)
