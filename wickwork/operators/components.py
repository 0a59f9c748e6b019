"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, other)`` edge list to the minimum node of its component.

    Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): a chain of n nodes converges in O(log n)
    iterations. Each iteration is materialized, so losing an executor costs only one iteration.
    Returns ``(node, component)`` for every node except the minimum of each component.
    """
    edges = materialize(_canonicalize_edges(edges), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", F.coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _get_min_neighbours(edges)
    neighbours = edges.join(min_neighbours, "node").select(
        F.col("other").alias("node"), "least"
    )
    return _canonicalize_edges(
        neighbours.unionByName(min_neighbours).withColumnRenamed("least", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges, in or out."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), F.count("*").alias("ends")
    )
    return degrees.filter((F.col("points") > 0) & (F.col("ends") > 1)).isEmpty()
