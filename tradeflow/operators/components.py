"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It uses only min aggregations and joins, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import stage_as_parquet


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its minimum node."""
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = stage_as_parquet(edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges):
        edges = stage_as_parquet(_small_star(_large_star(edges)))
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrise_edges(edges).groupBy("node").agg(is_unconverged.alias("is_loose"))
    )
    return nodes.filter("is_loose").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.least(F.min("other"), "node").alias("lowest"))
    ).withColumnRenamed("node", "other")
    return (
        edges.join(min_nodes, "other")
        .select("node", F.col("lowest").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    neighbour_edges = edges.join(min_nodes, "node").select("other", "lowest")
    new_edges = min_nodes.union(neighbour_edges).withColumnRenamed("lowest", "other")
    return new_edges.filter(F.col("node") != F.col("other")).distinct()
