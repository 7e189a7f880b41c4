"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from playmart.llm import jobs
from playmart.llm.multi_index import build_index, cells_by_distance
from playmart.llm.neighbours import calibrate_budget, find_nearest_neighbours
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import assert_rows, rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return mean recall@k, asserting that each query has k ranked results with exact scores."""
    recalls = []
    for query_id in query_ids:
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and scores == pytest.approx(
            exact_scores[list(ids)], 1e-12
        )
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        recalls.append(
            np.isin(np.argsort(-exact_scores, kind="stable")[:k], ids).mean()
        )
    return np.mean(recalls)


def test_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(1)
    left = rng.normal(size=(9, 3))
    right = rng.normal(size=(9, 2))
    query = rng.random(5)
    similarities = np.add.outer(left @ query[:3], right @ query[3:]).ravel()
    assert (
        list(cells_by_distance(query, (left, right)))
        == np.argsort(-similarities).tolist()
    )


def test_sample_recall_meets_threshold(spark, samples):
    rows = sorted(
        read_sample_rows(samples / "sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = rows_of(jobs.similar_vectors(spark, str(samples / "sf0.1")))
    assert recall(neighbours, vectors, range(0, len(rows), 20), 20) >= 0.9


def test_clustered_vectors_need_small_search_budget_and_duplicates_are_capped(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 9)) * rng.uniform(0.7, 1.3, (40, 1))
    vectors = centroids[rng.integers(40, size=3000)] + rng.normal(0, 0.1, (3000, 9))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = create_arrow_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, sample_size=1500)
    queries = df.where("vec_id % 10 = 0")

    assert index.cell_sizes.sum() == 3000
    assert index.with_first_copies(6).cell_sizes.sum() == 2006
    assert (
        calibrate_budget(index, queries.where("vec_id % 3 > 0").toArrow(), 5, 0.8) < 600
    )
    neighbours = find_nearest_neighbours(
        index, queries, k=5, calibration_queries=100, shard_rows=64, block_queries=32
    )
    assert recall(rows_of(neighbours), vectors, range(0, 3000, 10), 5) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, 1]),
        (2, [2, 1]),
        (4, [-1, 0]),
        (None, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    df = with_clashing_columns(
        create_arrow_dataframe(
            spark, [*rows, *enumerate(invalid_vectors, 5)], VECTOR_SCHEMA
        )
    )
    neighbours = find_nearest_neighbours(
        build_index(df), df.where("vec_id = 1 OR vec_id > 4")
    )
    assert_rows(neighbours, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]], ids=["none", "one"])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = create_arrow_dataframe(spark, rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(df), df).collect() == []
