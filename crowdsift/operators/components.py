"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014). No step increases the edge count, and a path of length n converges in about log n steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, when

from crowdsift.operators.skew import lookup_join
from crowdsift.runtime import materialize


def _join_min_parent(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    min_parents = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_parents, join_key, how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reparent each child to its parent's minimum parent, if there is one."""
    with_min_grandparent = _join_min_parent(edges, "parent", "left")
    return with_min_grandparent.select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    with_min_parent = _join_min_parent(edges, "node", "inner")
    return with_min_parent.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        expr("stack(2, node, true, parent, false) AS (node, is_child)")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_child").alias("child")
    )
    return degrees.filter("child AND edges > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its connected component.

    Input and output edges point from a ``node`` to a smaller ``parent``. Root nodes have no row.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges).distinct()).distinct())
    return edges


def find_components_by_shared_value(
    memberships: DataFrame, node_column: str, value_column: str
) -> DataFrame:
    """Group nodes that are linked by shared values, directly or transitively.

    Returns ``node_column`` and ``component`` (the minimum node) for components of two or more
    nodes. Nodes that share a value are linked to the smallest among them to avoid pairwise edges.
    """
    memberships = memberships.select(
        col(node_column).alias("node"), value_column
    ).distinct()
    min_nodes = memberships.groupBy(value_column).agg(F.min("node").alias("parent"))
    edges = lookup_join(memberships, min_nodes, value_column).filter("node != parent")
    members = find_connected_components(edges).select(
        explode(array("node", "parent")).alias(node_column),
        col("parent").alias("component"),
    )
    return members.distinct()
