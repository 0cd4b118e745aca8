"""Approximate nearest-neighbour search for series from other meters with similar load shapes.

Several random-projection trees each sort the profiles of a signal by which side of the tree's hyperplanes they
fall on. Each ordering is split into leaves of bounded size, whose members are compared by matrix multiplication.
The matches of each series are then compared with each other, since a neighbour's neighbour is often a better match
(NN-Descent, Dong et al., WWW 2011). The number of comparisons per series is independent of the fleet size.

The search is approximate, but does not depend on the session configuration. Reported similarities are exact.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    posexplode_outer,
    row_number,
    struct,
    when,
    xxhash64,
)

from meterline.functions.columns import coalesce_zero
from meterline.models.shapes import build_quarter_hour_profiles
from meterline.operators.folds import before, overall
from meterline.operators.windows import SplitWindow
from meterline.schemas import SERIES_KEYS
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TREES = 12
LEAF_SIZE = 256
NUM_REFINEMENTS = 2

_TREE_DEPTH = 60
# Keep more matches than requested between iterations to give the refinement more candidates.
_CANDIDATE_FACTOR = 3
_PROFILE_BATCH_SIZE = 64
_MATCHES_SCHEMA = (
    "signal_name string, device_id string, similar_device_id string, similarity double"
)


def find_similar_series(readings: DataFrame, count: int = 5) -> DataFrame:
    """Find each series' ``count`` most similar series of the same signal, ranked from 1 by ``similarity``."""
    return find_nearest_profiles(
        build_quarter_hour_profiles(readings.dropna(subset=SERIES_KEYS)), count
    )


def find_nearest_profiles(
    profiles: DataFrame,
    count: int,
    num_trees: int = NUM_TREES,
    leaf_size: int = LEAF_SIZE,
    num_refinements: int = NUM_REFINEMENTS,
) -> DataFrame:
    """Like ``find_similar_series``, for materialized ``build_load_profiles`` output. Similarity is the dot product."""
    num_candidates = _CANDIDATE_FACTOR * count
    leaf_size = max(leaf_size, 2 * count + 2)
    profiles = profiles.select(*SERIES_KEYS, "starts", "profile")

    @arrow_udf("array<long>")
    def tree_paths_udf(starts: pa.Array, entries: pa.Array) -> pa.Array:
        batches = [
            slice(offset, offset + _PROFILE_BATCH_SIZE)
            for offset in range(0, len(starts), _PROFILE_BATCH_SIZE)
        ]
        return pa.array(
            [
                row
                for batch in batches
                for row in compute_tree_paths(starts[batch], entries[batch], num_trees)
            ]
        )

    tree_positions = profiles.select(
        *SERIES_KEYS,
        posexplode_outer(tree_paths_udf("starts", "profile")).alias("group", "position")
    )
    matches = _select_top_matches(
        _find_leaf_matches(
            tree_positions,
            profiles.withColumn("to_beat", lit(-2.0)),
            leaf_size,
            num_candidates,
        ),
        num_candidates,
    )
    for _ in range(num_refinements):
        threshold = (
            when(F.count("*") == num_candidates, F.min("similarity"))
            .otherwise(-2.0)
            .alias("to_beat")
        )
        query_profiles = profiles.join(
            matches.groupBy(*SERIES_KEYS).agg(threshold), list(SERIES_KEYS)
        )
        new_matches = _find_leaf_matches(
            _build_neighbourhoods(matches), query_profiles, leaf_size, num_candidates
        )
        matches = _select_top_matches(
            new_matches.unionByName(matches.drop("similar_rank")), num_candidates
        )
    return matches.filter(col("similar_rank") <= count)


def compute_tree_paths(
    starts: pa.ListArray, entries: pa.ListArray, num_trees: int
) -> np.ndarray:
    """Return each profile's bit-encoded path in each tree. Hyperplane coefficients are seeded by interval start."""
    intervals, matrix = _to_dense_matrix(starts, entries)
    hyperplanes = np.array(
        [
            np.random.default_rng(start).standard_normal(num_trees * _TREE_DEPTH)
            for start in intervals.tolist()
        ]
    )
    return (matrix @ hyperplanes > 0).reshape(len(matrix), num_trees, _TREE_DEPTH) @ (
        1 << np.arange(_TREE_DEPTH)[::-1]
    )


def _to_dense_matrix(
    starts: pa.ListArray, entries: pa.ListArray, shared_by: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intervals present in at least ``shared_by`` profiles, and a dense profile matrix over them."""
    intervals, col_indices, profile_counts = np.unique(
        starts.flatten(), return_inverse=True, return_counts=True
    )
    row_indices = np.repeat(np.arange(len(starts)), starts.value_lengths())
    interval_mask = profile_counts >= shared_by
    matrix = np.zeros((len(starts), interval_mask.sum()))
    entry_mask = interval_mask[col_indices]
    matrix[
        row_indices[entry_mask], np.cumsum(interval_mask)[col_indices[entry_mask]] - 1
    ] = entries.flatten().to_numpy()[entry_mask]
    return intervals[interval_mask], matrix


def _build_neighbourhoods(matches: DataFrame) -> DataFrame:
    """Build a ``group`` of forward and reverse neighbours per series, with the most similar first by ``position``."""
    device = col("device_id")
    neighbour = col("similar_device_id")
    edges = [
        struct(src.alias("group"), dst.alias("device_id"))
        for src, dst in ((device, neighbour), (neighbour, device))
    ]
    members = matches.select("signal_name", "similarity", inline(array(*edges)))
    return members.groupBy(*SERIES_KEYS, "group").agg(
        F.round(-F.max("similarity"), 6).alias("position")
    )


def _assign_leaves(
    members: DataFrame, keys: Sequence[str], leaf_size: int
) -> DataFrame:
    """Add ``leaf``: split each group evenly, ordered by ``position``, into the fewest leaves within ``leaf_size``."""
    members = materialize(
        members.withColumn("tie", xxhash64("group", "device_id"))
    ).withColumn("one", lit(1))
    window = SplitWindow.plan(members, keys, ["position", "tie"])
    ranked = window.add(members, ahead=before(F.sum, "one"), size=overall(F.sum, "one"))
    leaf = floor(coalesce_zero("ahead") * ceil(col("size") / leaf_size) / col("size"))
    return ranked.select(*SERIES_KEYS, "group", leaf.alias("leaf"))


def _find_leaf_matches(
    members: DataFrame, profiles: DataFrame, leaf_size: int, count: int
) -> DataFrame:
    """Find each member's top ``count`` matches within each leaf that exceed its ``to_beat`` similarity threshold."""

    def search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_matches = [
                _top_matches_in_leaf(signal, leaf.values, count)
                for signal, leaf in zip(*batch.columns)
            ]
            yield pa.concat_batches(leaf_matches)

    keys = ["signal_name", "group"]
    return (
        _assign_leaves(members, keys, leaf_size)
        .join(profiles, list(SERIES_KEYS))
        .repartition(get_shuffle_partitions(profiles.sparkSession), *keys, "leaf")
        .groupBy(*keys, "leaf")
        .agg(
            collect_list(struct("device_id", "starts", "profile", "to_beat")).alias(
                "members"
            )
        )
        .select("signal_name", "members")
        .mapInArrow(search_leaves, _MATCHES_SCHEMA)
    )


def _top_matches_in_leaf(
    signal_name: pa.Scalar, members: pa.StructArray, count: int
) -> pa.RecordBatch:
    device_ids, starts, entries, thresholds = members.sort(by="device_id").flatten()
    _, matrix = _to_dense_matrix(starts, entries, shared_by=2)
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, -np.inf)
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(
        np.take_along_axis(similarity, top_indices, axis=1)
        > thresholds.to_numpy()[:, None]
    )
    columns = [
        pa.repeat(signal_name, len(rows)),
        device_ids.take(rows),
        device_ids.take(top_indices[rows, ranks]),
    ]
    names = ["signal_name", "device_id", "similar_device_id", "similarity"]
    return pa.record_batch(
        [*columns, pa.array(similarity[rows, top_indices[rows, ranks]])], names
    )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        desc("similarity"), "similar_device_id"
    )
    return materialize(
        matches.repartition(*SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "similar_device_id")
        .agg(F.max("similarity").alias("similarity"))
        .select(
            *SERIES_KEYS,
            row_number().over(rank_window).alias("similar_rank"),
            "similar_device_id",
            "similarity"
        )
        .filter(col("similar_rank") <= count)
    )
