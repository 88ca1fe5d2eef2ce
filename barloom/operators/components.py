"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and
long chains collapse in a logarithmic number of iterations. Adjacency lists are never collected: each step is a
per-node minimum and a join, which Spark can split across tasks even for high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from barloom.session import prepare_lookup, materialize


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_lookup(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = edges.join(_find_min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS is_open"))
        .where("is_open")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must contain distinct (``node``, ``parent``) pairs with ``parent < node``.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
