"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
needs O(log² n) iterations even for long chains, and never increases the number of edges.
Neighbours are aggregated rather than collected, so node degree is not limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import join_lookup_tables
from starloom.operators.staging import stage, iterate_until_converged


def connected_components(
    graph: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, identified by its root (smallest node).

    ``graph`` is an undirected edge list. Self-loops and edges with a null endpoint are ignored.
    """
    edges = graph.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("parent"),
    )
    star_forest = iterate_until_converged(
        edges.filter("node > parent").distinct(),
        step=lambda current_edges: _small_star(stage(_large_star(current_edges))),
        is_done=_is_star_forest,
    )
    return star_forest.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = join_lookup_tables(edges, {"parent": grandparents}, "left")
    return joined_df.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    node_to_relink = F.when(
        F.col("parent") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("parent"))
    joined_df = join_lookup_tables(edges, {"node": _get_min_parents(edges)})
    return joined_df.select(
        node_to_relink.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_children)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("has_children")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
