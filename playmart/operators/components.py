"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of iterations
grows logarithmically with path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's smallest node.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = materialize(directed_edges.where("node != root").distinct())
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    neighbour_edges = (
        lookup_join(edges, min_neighbours, ["node"])
        .where("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr("node", "1 AS n_roots").union(
        edges.selectExpr("root", "0")
    )
    counts = endpoints.groupBy("node").agg(
        F.sum("n_roots").alias("n_roots"), count("*").alias("n")
    )
    return counts.where("n_roots > 0 AND n > 1").isEmpty()
