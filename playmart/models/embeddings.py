"""Song embeddings based on co-occurrence within sessions.

Songs in the same context window share an edge, weighted by co-occurrence frequency times positive
pointwise mutual information (PPMI), which is what skip-gram training learns (Levy and Goldberg,
NIPS 2014). Vectors are randomly initialised and repeatedly multiplied by the adjacency matrix
(Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", CIKM 2019).
Each iteration is a join and a sum, so unlike Word2Vec no machine has to hold all the vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    expr,
    lit,
    log1p,
    zip_with,
)

from playmart.graphs.neighbours import neighbour_links
from playmart.operators.joins import lookup_join
from playmart.operators.link_sums import plan_link_sums
from playmart.operators.numbering import encode_keys
from playmart.plans.fact import Fact
from playmart.plans.plays import SESSION_KEY
from playmart.sources.scratch import materialize

DIMENSIONS = 32
CONTEXT_WINDOW = 3
NUM_ITERATIONS = 4

# Self-loop weight in each iteration, per unit of the song's weighted degree.
SELF_WEIGHT = 0.1

# Boost to a song's recommendation score per unit of ln(1 + n_neighbours).
POPULARITY_WEIGHT = 0.1


def build_song_embeddings(fact: Fact, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return a unit-length ``embedding`` and ``n_neighbours`` for each song played in a session."""
    plays = fact.where("session_id IS NOT NULL").rows([*SESSION_KEY, "ts"], ["song_id"])
    plays, songs = encode_keys(materialize(plays.drop("n")), ["song_id"], "node")
    # Edges are symmetric, so keep only one direction until the weights are computed.
    edges = materialize(
        neighbour_links(plays, "node", CONTEXT_WINDOW).where("node <= other")
    )
    endpoints = edges.selectExpr(
        "stack(2, node, other) AS node", "weight", "node != other AS is_pair"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("weight").alias("degree"), count_if("is_pair").alias("n_neighbours")
    )
    songs = materialize(songs.join(degrees, "node"))
    propagate = plan_link_sums(
        _compute_association_weights(edges, songs),
        songs.count(),
        2 * edges.count(),
        dimensions,
    )

    init_exprs = (
        f"float(hash(song_id, 'x{dim}') / 2147483648D)" for dim in range(dimensions)
    )
    vectors = songs.selectExpr("node", f"array({', '.join(init_exprs)}) AS vector")
    elements = [f"vector[{dim}]" for dim in range(dimensions)]
    l2_norm = expr(f"sqrt({' + '.join(f'{x} * {x}' for x in elements)})")
    unit_vector = (
        f"array({', '.join(f'float({x} / length)' for x in elements)}) AS vector"
    )
    # Keep all iterations in one query plan so they reuse a single shuffle of the edges.
    for _ in range(NUM_ITERATIONS):
        vectors = (
            propagate(vectors)
            .withColumn("length", l2_norm)
            .selectExpr("node", unit_vector)
        )
    return songs.join(vectors, "node").selectExpr(
        "song_id", "vector AS embedding", "n_neighbours"
    )


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two unit-length embeddings, from -1 to 1."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def recommend_next_songs(
    embeddings: DataFrame, queue: Sequence[str], size: int = 10
) -> DataFrame:
    """Return the songs not in ``queue`` that are most likely to play next, ranked by ``score``.

    Embeddings are normalised for popularity, so the score adds a popularity term to the mean
    similarity to the queued songs.
    """
    is_queued = col("song_id").isin(list(queue))
    queue_embeddings = [row.embedding for row in embeddings.where(is_queued).collect()]
    if not queue_embeddings:
        raise ValueError("no song of the queue has a vector")
    centroid = lit(
        [sum(values) / len(queue_embeddings) for values in zip(*queue_embeddings)]
    )
    candidates = embeddings.where(~is_queued)
    score = cosine_similarity("embedding", centroid) + POPULARITY_WEIGHT * log1p(
        "n_neighbours"
    )
    scored = candidates.select("song_id", score.alias("score"))
    return scored.orderBy(desc("score"), "song_id").limit(size)


def _compute_association_weights(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return edges in both directions, weighted by frequency times PPMI, plus self-loops."""
    total_degree = degrees.agg(F.sum("degree")).first()[0] or 1
    with_degree = lookup_join(
        edges.where("node != other"), degrees.select("node", "degree"), ["node"]
    )
    other_degrees = degrees.selectExpr("node AS other", "degree AS other_degree")
    weight = expr(f"weight * ln(weight / degree * {total_degree} / other_degree)")
    weighted_edges = lookup_join(
        with_degree, other_degrees, ["other"], sample_from=edges
    ).withColumn("weight", weight)
    symmetric_edges = weighted_edges.where("weight > 0").selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "weight"
    )
    self_loops = degrees.selectExpr(
        "node", "node AS other", f"{SELF_WEIGHT}D * (degree + 1) AS weight"
    )
    return symmetric_edges.union(self_loops)
