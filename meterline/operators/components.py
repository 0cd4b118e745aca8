"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from meterline.operators.joins import look_up
from meterline.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves get no row. The number of iterations is logarithmic in the longest path length. A node's
    neighbours are only used in aggregations and salted joins, never collected, so nodes can have any degree.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.filter(col(src_col) != col(dst_col))
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "name")
    degrees = endpoints.groupBy("name").agg(
        count("*").alias("edges"), bool_or(col("role") == "node").alias("points")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return (
        look_up(edges, min_neighbours, ["root"])
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node that has several smaller neighbours, and those neighbours, to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("least"), count("*").alias("neighbours")
    )
    joined = look_up(edges, min_neighbours.filter(col("neighbours") > 1), ["node"])
    new_src = when(col("root") > col("least"), col("root")).otherwise(col("node"))
    return joined.select(new_src.alias("node"), coalesce("least", "root").alias("root"))
