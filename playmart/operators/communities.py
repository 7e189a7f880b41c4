"""Community detection using label propagation that maximises modularity.

Barber and Clark, "Detecting network communities by propagating labels under constraints", 2009.
A node joins the community where its edge weight most exceeds the weight expected from that
community's size, which prevents hubs from collapsing the whole graph into one community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from playmart.operators.joins import lookup_join, plan_lookup_join
from playmart.sources.scratch import materialize

# Updating all nodes at once can make neighbours swap labels indefinitely, so each iteration updates
# only a fraction of them. The fraction decays after every PATIENCE iterations without convergence.
MOVE_FRACTION = 0.75
PATIENCE = 20


def detect_communities(
    edges: DataFrame, tolerance: float = 0.005, max_sweeps: int = 500
) -> DataFrame:
    """Return each node's ``community``, weighted ``degree`` and intra-community weight ``inside``.

    Args:
        edges: Materialized rows of ``node``, ``other`` and ``weight``, with each edge in both
            directions and a zero-weight self-loop for every node.
        tolerance: Stop when the total modularity gain of all proposed moves is below this value.
        max_sweeps: Maximum number of iterations. Raises ``RuntimeError`` if not converged by then.
    """
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    labels = materialize(degrees.withColumn("community", col("node")))
    total_degree = labels.agg(F.sum("degree")).first()[0] or 1
    join_edges = plan_lookup_join(edges, labels, ["other"])

    for iteration in range(max_sweeps):
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        neighbours = lookup_join(labels, volumes, ["community"]).withColumnRenamed(
            "node", "other"
        )
        candidates = join_edges(neighbours).groupBy("node", "community", "volume")
        candidates = candidates.agg(F.sum("weight").alias("tie")).withColumnRenamed(
            "community", "candidate"
        )
        moves = materialize(
            _find_best_communities(
                lookup_join(candidates, labels, ["node"], sample_from=edges),
                total_degree,
            )
        )
        if 2 * (moves.agg(F.sum("gain")).first()[0] or 0) / total_degree < tolerance:
            return moves.select("node", "community", "degree", "inside")
        move_fraction = MOVE_FRACTION / (1 + iteration // PATIENCE)
        should_move = (
            pmod(xxhash64("node", lit(iteration)), lit(100)) < 100 * move_fraction
        )
        new_label = when(should_move, col("best")).otherwise(col("community"))
        labels = moves.select("node", "degree", new_label.alias("community"))
    raise RuntimeError(f"the communities have not settled after {max_sweeps} sweeps")


def _find_best_communities(candidates: DataFrame, total_degree: int) -> DataFrame:
    """Find each node's ``best`` community and the ``gain`` in excess edge weight from moving."""
    is_current = col("candidate") == col("community")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    excess_weight = col("tie") - col("degree") * (volume_without_node / total_degree)
    best = F.max(struct(excess_weight.alias("excess"), is_current, "candidate"))
    return candidates.groupBy("node", "community", "degree").agg(
        best["candidate"].alias("best"),
        (best["excess"] - F.max(when(is_current, excess_weight))).alias("gain"),
        F.max(when(is_current, col("tie"))).alias("inside"),
    )
