"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse product of the incidence matrix with itself.

At threshold t, a set of n shingles must share at least ceil(t * n) of them with any matching set. This bound is
applied in three stages, so that only the blocks of the product that can contain a match are computed:

1. Pruning: documents with too many shingles that occur in no other document are excluded.
2. Prefix filtering: with shingles ordered from rare to frequent, two matching sets share a shingle before their
   last ceil(t * n) - 1 (Chaudhuri et al., ICDE 2006). Sets connected this way form a candidate group, and no match
   spans two groups. Boilerplate shared by many documents sorts last, so it does not merge groups.
3. Verification: row blocks are multiplied within each group, and pairs with too little overlap are dropped.

Set sizes also give a lower bound on the overlap: two sets that each contain most of a third must overlap within
it. In a multi-block group, this resolves all pairs of texts close to the group's core without multiplying them.
Runtime is linear in corpus size, plus each group's distinct texts times its unresolved ones, with one task per tile.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log2,
    when,
    xxhash64,
)

from meterline.llm.arrays import list_array, lengths_to_offsets
from meterline.llm.incidence import Block, shingle_sets
from meterline.llm.linking import (
    Tile,
    apply_to_groups,
    assign_components,
    summarize_clique_links,
    compare_tiles,
    component_members,
    distinct_nodes,
    assign_blocks,
    empty_cliques,
)
from meterline.llm.tables import document_key, with_document_key
from meterline.llm.tasks import apply_text_udf
from meterline.operators.joins import fits_broadcast, look_up
from meterline.sources.scratch import materialize

NGRAM = 5
THRESHOLD = 0.8
BLOCK_ROWS = 1024

_SHINGLES_PER_ROW = 2_000
# Pruning samples a hash range sized to hold this multiple of the number of shingles a set may leave unmatched.
_SCREENING_MARGIN = Fraction(8, 5)


def cluster_by_jaccard(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least the threshold.
    ``n_links`` counts the other directly linked rows, including duplicate texts and rows. ``component_id`` is the
    minimum id in the connected component, and is null only if all its ids are. Texts without words have no links.
    """
    clusters = _cluster_documents(docs, ngram, threshold, block_rows, count_links=True)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep one row with the minimum id from each ``cluster_by_jaccard`` cluster, preserving all columns.

    Texts without words are all kept, but rows with the same id and text are always deduplicated.
    """
    clusters = _cluster_documents(docs, ngram, threshold, block_rows, count_links=False)
    singleton_key = when(col("root").isNull(), col("document"))
    representatives = (
        clusters.groupBy("root", singleton_key)
        .agg(F.min("document").alias("document"))
        .select("document")
    )
    return (
        with_document_key(docs)
        .dropDuplicates(["document"])
        .join(representatives, "document", "left_semi")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, ngram: int, threshold: float, block_rows: int, count_links: bool
) -> DataFrame:
    """Assign each ``document`` to a cluster. ``n_links`` is null unless ``count_links`` is set."""
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(document_key().alias("document"), "doc_id", "text")
    summary = apply_text_udf(
        lambda chunk: _summarize_shingles(chunk, ngram), "size long, fingerprint binary"
    )
    summaries = materialize(
        texts.select("document", summary.alias("set")).select("document", "set.*")
    )
    doc_summaries = summaries.withColumn("doc_id", col("document.doc_id"))
    nodes = distinct_nodes(doc_summaries.filter(col("size") > 0), "doc_id", "size")

    sets = _build_shingle_sets(
        _prune_isolated_nodes(nodes, doc_summaries, texts, ngram, similarity),
        texts,
        ngram,
    )
    weight = greatest(lit(1.0), col("size") / _SHINGLES_PER_ROW) / block_rows
    members = materialize(
        _find_candidate_groups(sets, similarity).join(
            sets.select("node", "size"), "node"
        )
    )
    cliques = _find_cliques(members, sets, weight, similarity, count_links)
    assignments = assign_blocks(
        members.join(cliques.drop("copies"), "node", "left"), ["group"], weight
    )
    blocks = apply_to_groups(
        assignments.join(sets.drop("size"), "node"),
        ["group", "block"],
        _build_block,
        "group long, block long, blocks long, matrix binary",
    )
    matches = compare_tiles(
        blocks, ["group"], lambda left, right: _compare_blocks(left, right, similarity)
    )

    return look_up(
        doc_summaries,
        assign_components(nodes, matches.union(summarize_clique_links(cliques))),
        ["fingerprint"],
    ).select(
        "document",
        "root",
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        when(lit(count_links), coalesce("n_links", lit(0))).alias("n_links"),
    )


def _min_overlap(similarity: Fraction) -> Column:
    """Return the minimum number of shingles a set of this ``size`` must share with any matching set."""
    numerator, denominator = similarity.as_integer_ratio()
    return call_function(
        "div", col("size") * numerator + denominator - 1, lit(denominator)
    )


def _prune_isolated_nodes(
    nodes: DataFrame,
    summaries: DataFrame,
    texts: DataFrame,
    ngram: int,
    similarity: Fraction,
) -> DataFrame:
    """Drop nodes that provably have no links.

    A lower bound on the number of shingles unique to a document is enough, so only one hash range is checked.
    """
    max_hash = -(2**63) + int(
        min(1, _SCREENING_MARGIN * (1 - similarity)) * (2**64 - 1)
    )
    sample = apply_text_udf(
        lambda chunk: _lists([s[s <= max_hash] for s in shingle_sets(chunk, ngram)]),
        "array<long>",
    )
    unshared_counts = (
        texts.select("doc_id", explode_outer(sample).alias("shingle"))
        .groupBy("shingle")
        .agg(count("shingle").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    sizes = summaries.groupBy("doc_id").agg(
        F.max("size").alias("size"), count("*").alias("rows")
    )
    is_isolated = (col("rows") == 1) & (
        col("size") - col("unshared") < _min_overlap(similarity)
    )
    isolated_ids = (
        sizes.join(unshared_counts, "doc_id")
        .filter(is_isolated)
        .select(col("doc_id").alias("first_id"))
    )
    return materialize(nodes.join(isolated_ids, "first_id", "left_anti"))


def _build_shingle_sets(nodes: DataFrame, texts: DataFrame, ngram: int) -> DataFrame:
    """Return ``node``, ``copies``, ``size`` and ``shingles`` for each node.

    Recomputing shingles for the few remaining nodes is cheaper than storing every set.
    """
    id_hashes = nodes.select(xxhash64("first_id").alias("id_hash"))
    texts = texts.select(xxhash64("doc_id").alias("id_hash"), "text")
    texts = look_up(
        texts,
        id_hashes,
        ["id_hash"],
        broadcast=fits_broadcast(id_hashes),
        how="left_semi",
    )
    set_col = apply_text_udf(
        lambda chunk: _compute_fingerprinted_shingles(chunk, ngram),
        "fingerprint binary, shingles array<long>",
    )
    sets = (
        texts.select(set_col.alias("set"))
        .select("set.*")
        .dropDuplicates(["fingerprint"])
    )
    # Use an outer join so Spark does not recompute the sets just to null-check the join key.
    return materialize(
        sets.join(nodes, "fingerprint", "left").select(
            "node", "copies", "size", "shingles"
        )
    ).dropna()


def _find_candidate_groups(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Use prefix filtering to return each ``node`` that may have a link, with its ``group``.

    Shingles are ordered by log2 frequency bucket, then by the minimum node containing them. Each set is
    connected to the minimum node of every shingle in its prefix.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(floor(log2(count("*"))).alias("magnitude"), F.min("node").alias("holder"))
        .filter(col("magnitude") > 0)
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("magnitude"), "holder")
    edges = (
        look_up(postings, shared_shingles, ["shingle"], how="inner")
        .groupBy("node", "size", "magnitude", "holder")
        .count()
        .withColumn("passed", F.sum("count").over(suffix_window))
        .filter(col("passed") >= _min_overlap(similarity))
    )
    return component_members(edges.select("node", "holder"))


def _find_cliques(
    members: DataFrame,
    sets: DataFrame,
    weight: Column,
    similarity: Fraction,
    count_links: bool,
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for the sets close to the core of a multi-block group.

    The core is the k shingles found in a majority of members. Two sets with a and b core shingles share at least
    a + b - k, so their margin over the threshold is the sum of their ``slack`` values, and they are linked if that
    sum is non-negative. When links are not counted, a guaranteed link to the member with the most slack is enough.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), F.sum(weight).alias("share")
    )
    large_groups = materialize(group_sizes.filter(col("share") > 1).drop("share"))
    if large_groups.isEmpty():
        return empty_cliques(sets)
    can_broadcast = fits_broadcast(large_groups)
    member_sets = look_up(
        members, large_groups, ["group"], broadcast=can_broadcast, how="inner"
    ).join(sets.drop("size"), "node")
    postings = member_sets.withColumn("shingle", explode("shingles")).drop("shingles")
    shingle_counts = postings.groupBy("group", "members", "shingle").count()
    core = materialize(
        shingle_counts.filter(2 * col("count") > col("members")).select(
            "group", "shingle"
        )
    )
    core_postings = look_up(
        postings, core, core.columns, broadcast=fits_broadcast(core), how="left_semi"
    )
    overlaps = core_postings.groupBy("group", "node", "copies", "size").agg(
        count("*").alias("common")
    )
    overlap_stats = look_up(
        overlaps,
        core.groupBy("group").agg(count("*").alias("core")),
        ["group"],
        broadcast=can_broadcast,
    )

    numerator, denominator = similarity.as_integer_ratio()
    slack = (2 * col("common") - col("core")) * (numerator + denominator) - 2 * col(
        "size"
    ) * numerator
    node_slack = materialize(
        overlap_stats.select(
            "node", "copies", col("group").alias("clique"), slack.alias("slack")
        )
    )
    partner_slack = node_slack.groupBy("clique").agg(
        F.max(lit(0) if count_links else "slack").alias("partner_slack")
    )
    candidates = look_up(node_slack, partner_slack, ["clique"], broadcast=can_broadcast)
    return materialize(
        candidates.filter(col("slack") + col("partner_slack") >= 0).select(
            "node", "copies", "clique"
        )
    )


def _lists(sets: list[np.ndarray]) -> pa.Array:
    return list_array(
        lengths_to_offsets(np.array([len(shingles) for shingles in sets])),
        np.concatenate(sets),
    )


def _summarize_shingles(texts: pa.Array, ngram: int) -> pa.Array:
    fingerprints, shingles = _compute_fingerprinted_shingles(texts, ngram).flatten()
    sizes = shingles.value_lengths().cast(pa.int64())
    return pa.StructArray.from_arrays([sizes, fingerprints], ["size", "fingerprint"])


def _compute_fingerprinted_shingles(texts: pa.Array, ngram: int) -> pa.Array:
    sets = shingle_sets(texts, ngram)
    fingerprints = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
    return pa.StructArray.from_arrays(
        [fingerprints, _lists(sets)], ["fingerprint", "shingles"]
    )


def _build_block(rows: pa.Table) -> pa.Table:
    nodes, copies, sizes = (
        rows[name].to_numpy() for name in ("node", "copies", "size")
    )
    block = Block.of(nodes, copies, sizes, pc.list_flatten(rows["shingles"]).to_numpy())
    return rows.select(["group", "block", "blocks"])[:1].append_column(
        "matrix", pa.array([block.to_bytes()])
    )


def _compare_blocks(
    left_row: pa.Table, right_row: pa.Table, similarity: Fraction
) -> Tile:
    left = Block.from_bytes(left_row["matrix"][0].as_py())
    right = (
        left
        if right_row is left_row
        else Block.from_bytes(right_row["matrix"][0].as_py())
    )
    numerator, denominator = similarity.as_integer_ratio()
    is_linked = (
        left.overlaps(right) * (numerator + denominator)
        >= np.add.outer(left.sizes, right.sizes) * numerator
    )
    return Tile(is_linked, left.nodes, left.copies, right.nodes, right.copies)
