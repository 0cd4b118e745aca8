"""Shared helpers for the near-duplicate operators: tiled pairwise comparison and component labelling.

Rows with identical content collapse into one *node*. A group of candidate nodes is split into *blocks* of bounded
size, and each pair of blocks is a *tile* processed by one task. A tile emits one row per node rather than per pair,
with the node's link count in that tile and the smallest node ID it is connected to.

A large set of near-duplicates would still take quadratic time. To avoid this, an operator can prove that some nodes
are all pairwise linked and label them a *clique*. Links within a clique are counted from its size, and its blocks
are never compared with each other.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterline.llm.tasks import ship_package
from meterline.operators.components import connected_components
from meterline.operators.joins import fits_broadcast, look_up
from meterline.operators.rows import replicate_rows
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

_LINK_SUMMARY_SCHEMA = "node long, root long, links long"
_EMPTY_LINK_SUMMARY = pa.table(
    {name: pa.array([], pa.int64()) for name in ("node", "root", "links")}
)


class Tile(NamedTuple):
    """The result of comparing two blocks, with the ID and row count (copies) of each node.

    ``linked[i, j]`` is true if the i-th left node is linked to the j-th right node.
    """

    linked: np.ndarray
    left_nodes: np.ndarray
    left_copies: np.ndarray
    right_nodes: np.ndarray
    right_copies: np.ndarray


def distinct_nodes(df: DataFrame, id_column: str, *content_columns: str) -> DataFrame:
    """Deduplicate rows into one ``node`` per ``fingerprint`` and content, with its ``copies`` and ``first_id``."""
    grouped = df.groupBy("fingerprint", *content_columns)
    nodes = grouped.agg(count("*").alias("copies"), F.min(id_column).alias("first_id"))
    # Materialize the generated IDs before use so that a task retry cannot change them.
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def assign_blocks(
    members: DataFrame, group_keys: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Add each member's ``block`` and the number of ``blocks`` in its group that it must be compared with.

    ``block_fraction`` is the fraction of a block that a member occupies. A group's largest ``clique`` fills the last
    blocks, which are compared only with the blocks before them. Its members are dropped if the group has no others.
    """
    clique_sizes = members.groupBy(*group_keys, "clique").agg(
        F.sum(block_fraction).alias("share")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("share", "clique")))
    group_sizes = clique_sizes.groupBy(*group_keys).agg(
        F.sum("share").alias("total"), largest_clique.alias("largest")
    )
    largest_clique_size = coalesce("largest.share", lit(0.0))
    block_counts = materialize(
        group_sizes.filter((col("total") > 1) | (largest_clique_size > 0)).select(
            *group_keys,
            col("largest.clique").alias("inner_clique"),
            ceil(largest_clique_size).alias("inner_blocks"),
            ceil(col("total") - largest_clique_size).alias("outer_blocks"),
        )
    )
    node_hash = xxhash64("node")
    joined = look_up(
        members,
        block_counts,
        group_keys,
        broadcast=fits_broadcast(block_counts),
        spread_by=node_hash,
    )
    inner_blocks = coalesce("inner_blocks", lit(0))
    outer_blocks = coalesce("outer_blocks", lit(1))
    in_largest_clique = col("clique") == col("inner_clique")
    block = when(
        in_largest_clique, outer_blocks + pmod(node_hash, inner_blocks)
    ).otherwise(pmod(node_hash, outer_blocks))
    blocks_to_compare = when(in_largest_clique, outer_blocks).otherwise(
        outer_blocks + inner_blocks
    )
    return joined.select(
        *members.columns, block.alias("block"), blocks_to_compare.alias("blocks")
    ).filter(col("blocks") > 0)


def component_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list, with the smallest node ID in its component as ``group``."""
    roots = connected_components(edges)
    return roots.union(roots.select("root", "root").distinct()).toDF("node", "group")


def empty_cliques(nodes: DataFrame) -> DataFrame:
    """Return an empty DataFrame of ``node``, ``copies`` and ``clique``, which the optimizer prunes from any join."""
    return nodes.select("node", "copies", col("node").alias("clique")).limit(0)


def summarize_clique_links(cliques: DataFrame) -> DataFrame:
    """Return link summaries for the pairs within each ``clique``, in the same format as ``compare_tiles``."""
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return look_up(cliques, totals, ["clique"]).select(
        "node", "root", (col("rows") - col("copies")).alias("links")
    )


def apply_to_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` on bounded, compute-heavy groups, fixing the partition count to prevent coalescing."""
    ship_package(df.sparkSession)
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(func, schema)
    )


def compare_tiles(
    df: DataFrame,
    group_keys: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], Tile],
    *passthrough_columns: str,
) -> DataFrame:
    """Run ``compare`` on each pair of blocks in a group, including each block with itself, and summarize the links.

    The group's ``passthrough_columns`` are copied to the output.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        left = tile["left"][0].as_py()
        right = tile["right"][0].as_py()
        blocks = [
            tile if left == right else tile.filter(tile["block"].to_numpy() == block)
            for block in (left, right)
        ]
        summary = (
            _summarize_tile_links(compare(*blocks), is_diagonal=left == right)
            if all(blocks)
            else _EMPTY_LINK_SUMMARY
        )
        for name in passthrough_columns:
            summary = summary.append_column(
                name, pa.repeat(tile[name][0], len(summary))
            )
        return summary

    tile_keys = {"left": least("block", "other"), "right": greatest("block", "other")}
    tiles = (
        replicate_rows(df, "blocks", "other")
        .withColumns(tile_keys)
        .drop("blocks", "other")
    )
    schema = ", ".join(
        [_LINK_SUMMARY_SCHEMA, *map(" ".join, df.select(*passthrough_columns).dtypes)]
    )
    return apply_to_groups(tiles, [*group_keys, *tile_keys], process_tile, schema)


def assign_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its per-row ``n_links`` and its component's ``root`` and ``component_id``."""
    link_summaries = materialize(
        link_summaries.groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    node_roots = materialize(
        nodes.join(
            connected_components(link_summaries.select("node", "root")), "node", "left"
        )
        .join(link_counts, "node", "left")
        .select(
            "fingerprint",
            "first_id",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return materialize(look_up(node_roots.drop("first_id"), component_ids, ["root"]))


def find_local_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _summarize_tile_links(tile: Tile, is_diagonal: bool) -> pa.Table:
    left_idx, right_idx = np.nonzero(
        np.triu(tile.linked, 1) if is_diagonal else tile.linked
    )
    if not len(left_idx):
        return _EMPTY_LINK_SUMMARY
    nodes = (
        tile.left_nodes
        if is_diagonal
        else np.concatenate([tile.left_nodes, tile.right_nodes])
    )
    shifted_right_idx = right_idx + len(nodes) - len(tile.right_nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left_idx, tile.right_copies[right_idx])
    np.add.at(link_counts, shifted_right_idx, tile.left_copies[left_idx])
    components = find_local_roots(len(nodes), left_idx, shifted_right_idx)
    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, components, nodes)
    return pa.table(
        {"node": nodes, "root": min_node_ids[components], "links": link_counts}
    ).filter(link_counts > 0)
