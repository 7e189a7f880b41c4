"""PageRank with a guaranteed relative error bound for every node.

Uses Anderson acceleration: every few iterations, recent iterates are mixed to minimize their
combined residual (Anderson, "Iterative procedures for nonlinear integral equations", 1965). On
listening data this takes about a third as many steps as plain fixed-point iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.operators.joins import plan_lookup_join, resident_lookup
from playmart.operators.sizing import (
    TASK_BYTES,
    estimated_bytes,
    repartition_for_write,
    is_broadcastable,
)
from playmart.sources.scratch import materialize

STEPS_PER_CHECK = 4
MIXING_HISTORY_SIZE = 6

# Anderson mixing may not converge, so fall back to plain iteration after this many checks.
MAX_MIXING_CHECKS = 20


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute each node's ``score``: its stationary probability in a random walk with teleports.

    The scores are proportional to the solution of ``x = 1 + M x``, where M is the damped transition
    matrix; dangling nodes need no special case in this form. If one iteration changes no entry
    of x by more than e, every entry is within a relative error e of its limit.

    Args:
        nodes: Materialized DataFrame with one row per ``node``.
        edges: Materialized DataFrame of ``source``, ``target`` and a positive ``weight``.
    """
    transitions = _build_transitions(nodes, edges, damping)
    if estimated_bytes(edges) <= TASK_BYTES and is_broadcastable(nodes):
        # Partitioning a small graph by target lets almost all aggregation happen map-side.
        join_transitions = plan_lookup_join(
            materialize(repartition_for_write(transitions, "target")), nodes, ["source"]
        )
        return _iterate_until_converged(nodes, join_transitions, relative_error)
    with resident_lookup(materialize(transitions), ["source"]) as join_transitions:
        return _iterate_until_converged(nodes, join_transitions, relative_error)


def _iterate_until_converged(
    nodes: DataFrame,
    join_transitions: Callable[[DataFrame], DataFrame],
    relative_error: float,
) -> DataFrame:
    """Propagate scores along the edges until they converge to within ``relative_error``."""
    history = nodes.selectExpr("node", "array(1D) AS results", "array() AS changes")
    weights = [1.0]
    for n_checks in count(1):
        weighted_sum = " + ".join(
            f"{weight:.17e} * results[{lag}]" for lag, weight in enumerate(weights)
        )
        scores = history.selectExpr("node", f"{weighted_sum} AS x")
        for _ in range(STEPS_PER_CHECK):
            scores = _sum_contributions(
                join_transitions(scores.selectExpr("node AS source", "x"))
            )
        history = materialize(
            scores.join(history, "node").selectExpr(
                "node",
                f"slice(array(x) || results, 1, {MIXING_HISTORY_SIZE}) AS results",
                f"slice(array(x - before) || changes, 1, {MIXING_HISTORY_SIZE}) AS changes",
            )
        )

        lags = range(
            min(n_checks, MIXING_HISTORY_SIZE) if n_checks <= MAX_MIXING_CHECKS else 1
        )
        sums = ", ".join(
            f"sum(changes[{i}] * changes[{j}])" for i, j in product(lags, lags)
        )
        total, max_residual, inner_products = history.selectExpr(
            "nvl(sum(results[0]), 1)", "nvl(max(abs(changes[0])), 0)", f"array({sums})"
        ).first()
        # Normalizing by the total can double the error.
        if max_residual <= relative_error / (2 + relative_error):
            return history.select("node", (expr("results[0]") / total).alias("score"))
        weights = _solve_mixing_weights(
            np.reshape(inner_products, (len(lags), len(lags)))
        )


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    Self-loops with a share of 0 keep every node present in every iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = plan_lookup_join(edges, nodes, ["source"])(out_weights).select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("share")
    )
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    return transitions.unionByName(self_loops)


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    """Compute each node's next ``x``; ``before`` is its previous value, read from its self-loop."""
    return contributions.groupBy(expr("target AS node")).agg(
        expr("1 + sum(share * x) AS x"), expr("sum(IF(share = 0, x, 0)) AS before")
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> Sequence[float]:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return weights / weights.sum()
