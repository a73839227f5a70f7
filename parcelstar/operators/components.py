"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration shortens every path by a constant factor and never increases the edge count. A node's
minimum neighbour is aggregated and joined back, so no task has to hold the adjacency list of a
high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join
from parcelstar.sources.tables import CheckpointChain


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges ``(a, b)`` with the minimum node ID in their component.

    Returns ``node`` and ``component``. Component roots and isolated nodes are omitted, so callers
    should fall back to the node's own ID.
    """
    directed_edges_df = edges_df.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    checkpoints = CheckpointChain("links")
    directed_edges_df = checkpoints.store(directed_edges_df.distinct())
    while not _is_star_forest(directed_edges_df):
        directed_edges_df = checkpoints.store(
            _small_star(_large_star(directed_edges_df))
        )
    return directed_edges_df.withColumnRenamed("other", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.unionByName(edges_df.selectExpr("other AS node", "node AS other"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("links"),
            F.count_if(F.expr("other < node")).alias("downward"),
        )
    )
    return degrees_df.where("downward > 0 AND links > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    rewired_df = lookup_join(edges_df, min_neighbours_df, "other").selectExpr(
        "node", "coalesce(least, other) AS other"
    )
    return rewired_df.distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("other").alias("least"))
    rewired_df = lookup_join(edges_df, min_neighbours_df, "node", "inner").selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    )
    return rewired_df.distinct()
