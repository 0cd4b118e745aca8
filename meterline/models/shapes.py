"""Build and cluster normalized load profiles, which capture each series' shape independently of its magnitude.

Profiles are sparse: a series stores entries only for its own intervals, so a meter with a faulty clock adds no
overhead to the others.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_values,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterline.functions.columns import coalesce_zero
from meterline.functions.times import QUARTER_HOUR
from meterline.operators.joins import fits_broadcast, look_up
from meterline.operators.medians import compute_median_levels
from meterline.operators.windows import with_global_row_number
from meterline.schemas import SERIES_KEYS
from meterline.sources.scratch import materialize

MIN_LEVELS = 4
CLUSTERS = 8
ATTEMPTS = 5
MAX_ITERATIONS = 200
MAX_MISPLACED_SHARE = 0.005

_FIGURES = (*SERIES_KEYS, "levels", "mean", "deviation")


class ClusteringError(RuntimeError):
    """Raised when no k-means attempt produces stable, non-empty clusters."""


def build_load_profiles(levels: DataFrame) -> DataFrame:
    """Build a profile from ``compute_median_levels`` output for each non-constant series with enough levels.

    ``profile`` has unit L2 norm and holds the mean-centered level for each of the ascending ``starts``; it is 0 in
    all other intervals. ``levels`` is the entry count and ``deviation`` is the standard deviation of the levels.
    """
    series = levels.groupBy(*SERIES_KEYS).agg(
        count("*").alias("levels"),
        avg("level").alias("mean"),
        stddev_pop("level").alias("deviation"),
        (F.min("level") < F.max("level")).alias("varies"),
        sort_array(collect_list(struct("interval_start", "level"))).alias("entries"),
    )
    norm = col("deviation") * sqrt("levels")
    profile = transform(
        "entries.level", lambda level: (level - col("mean")) / norm
    ).alias("profile")
    valid_series = series.filter((col("levels") >= MIN_LEVELS) & col("varies"))
    return materialize(
        valid_series.select(
            *_FIGURES, col("entries.interval_start").alias("starts"), profile
        )
    )


def build_quarter_hour_profiles(readings: DataFrame) -> DataFrame:
    """Build load profiles from each series' quarter-hour medians."""
    return build_load_profiles(compute_median_levels(readings, QUARTER_HOUR))


def assign_clusters(
    profiles: DataFrame,
    num_clusters: int = CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each profile's ``cluster_id`` using k-means.

    Retries with a new seed if a cluster is empty, or if the iteration limit is reached while too many profiles are
    still closer to another centroid. Raises ``ClusteringError`` if every attempt fails.
    """
    effective_k = (
        profiles.select(xxhash64("starts", "profile"))
        .distinct()
        .limit(num_clusters)
        .count()
    )
    if effective_k < 2:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = _with_sparse_vectors(profiles)
    k_means = KMeans(
        k=effective_k, maxIter=max_iterations, tol=1e-5, predictionCol="cluster_id"
    )
    for attempt in range(ATTEMPTS):
        model = k_means.setSeed(attempt).setInitSteps(2 + 2 * attempt).fit(vectors)
        summary, clustered = model.summary, model.transform(vectors).drop("features")
        # Allow empty clusters at near-zero cost: profiles that differ only by rounding cannot fill more clusters.
        has_enough_clusters = (
            sum(size > 0 for size in summary.clusterSizes) == effective_k
            or summary.trainingCost < 1e-9
        )
        if has_enough_clusters and (
            summary.numIter < max_iterations
            or _misassigned_fraction(clustered) <= MAX_MISPLACED_SHARE
        ):
            return materialize(clustered)
    raise ClusteringError(
        f"{ATTEMPTS} runs of k-means gave no {effective_k} stable clusters"
    )


def cluster_load_shapes(readings: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster quarter-hour profiles and return each series' cluster and squared ``distance`` to its centroid."""
    distances = _with_distances(
        assign_clusters(build_quarter_hour_profiles(readings), num_clusters)
    )
    return distances.select(
        *SERIES_KEYS, col("levels").alias("quarters"), "cluster_id", "distance"
    )


def _entries(profiles: DataFrame, *kept: str) -> DataFrame:
    return profiles.select(
        *kept, inline(arrays_zip("starts", "profile")).alias("start", "entry")
    )


def _with_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Add ``features``: each profile as a sparse vector with one dimension per interval found in any profile."""
    entries = _entries(profiles, *_FIGURES)
    intervals = materialize(
        with_global_row_number(
            materialize(entries.select("start").distinct()), ["start"], "place"
        )
    )
    indexed = look_up(
        entries, intervals, ["start"], broadcast=fits_broadcast(intervals)
    )
    index = (col("place") - 1).cast("int").alias("index")
    series = indexed.groupBy(*_FIGURES).agg(
        sort_array(collect_list(struct(index, "start", "entry"))).alias("all")
    )
    fields = {
        "type": lit(0),
        "size": lit(intervals.count()),
        "indices": col("all.index"),
        "values": col("all.entry"),
    }
    # Parsing the serialized form is the only way to build a sparse vector without a Python UDF.
    vector_json = to_json(
        struct(
            struct(*[field.alias(name) for name, field in fields.items()]).alias(
                "vector"
            )
        )
    )
    features = from_json(vector_json, StructType().add("vector", VectorUDT()))[
        "vector"
    ].alias("features")
    array_cols = col("all.start").alias("starts"), col("all.entry").alias("profile")
    return materialize(series.select(*_FIGURES, *array_cols, features))


def _with_distances(clustered: DataFrame) -> DataFrame:
    """Compute each series' squared ``distance`` to its assigned centroid and to the ``nearest`` centroid."""
    sizes = dict(clustered.groupBy("cluster_id").count().collect()) or {0: 1}
    entries = _entries(clustered, *SERIES_KEYS, "levels", "cluster_id")
    assigned_cluster = col("cluster_id")
    sums = {
        cluster: coalesce_zero(F.sum(when(assigned_cluster == cluster, col("entry"))))
        for cluster in sizes
    }
    centroids = materialize(
        entries.groupBy("start").agg(
            *[(sums[k] / sizes[k]).alias(f"mean_{k}") for k in sizes]
        )
    )
    squared_norms = centroids.agg(
        *[coalesce_zero(F.sum(col(f"mean_{cluster}") ** 2)) for cluster in sizes]
    ).first()
    distances = [
        greatest(
            1 + squared_norm - 2 * F.sum(col("entry") * col(f"mean_{cluster}")),
            lit(0.0),
        )
        for cluster, squared_norm in zip(sizes, squared_norms)
    ]
    return (
        look_up(entries, centroids, ["start"], broadcast=fits_broadcast(centroids))
        .groupBy(*SERIES_KEYS, "levels", "cluster_id")
        .agg(map_from_arrays(lit(list(sizes)), array(*distances)).alias("distances"))
        .withColumns(
            {
                "distance": col("distances")[assigned_cluster],
                "nearest": array_min(map_values("distances")),
            }
        )
    )


def _misassigned_fraction(clustered: DataFrame) -> float:
    return (
        _with_distances(clustered)
        .agg(avg((col("distance") > col("nearest") + 1e-9).cast("int")))
        .first()[0]
    )
