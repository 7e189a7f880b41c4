"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) for inner-product search.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the
vector's cell. The distance from a query to a cell is the sum of the negated inner products of its
halves with the two centroids, so cells can be traversed nearest first using a heap.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.sources.scratch import materialize

Codebooks = tuple[np.ndarray, np.ndarray]

# Maximum centroids per codebook. Caps the cell size table, which every task receives, at 8 MB.
MAX_CENTROIDS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Materialized ``entries`` (``vec_id``, ``embedding``, ``cell``), codebooks and cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def with_first_copies(self, n: int) -> MultiIndex:
        """Return an index that keeps only the ``n`` lowest ids per group of duplicate vectors."""
        limited = _limit_per_key(self.entries, "embedding", col("vec_id"), n)
        return (
            self
            if limited is self.entries
            else _materialize_index(limited, self.codebooks)
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and ``embedding`` of rows valid for search, deduplicated by id.

    Drops rows with a null id and vectors that are null, all zero or contain a null or non-finite
    component. For duplicate ids, keeps the lexicographically greatest vector.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    valid_df = vectors.where(is_valid).select(col("vec_id").cast("long"), "embedding")
    return _limit_per_key(valid_df, "vec_id", desc("embedding"), 1)


def build_index(
    vectors: DataFrame, sample_size: int = 20_000, target_cell_size: int = 16
) -> MultiIndex:
    """Index the vectors that pass ``filter_valid_vectors`` and have the most common dimension.

    Args:
        sample_size: Maximum number of vectors used to fit the codebooks.
        target_cell_size: Target mean number of entries per cell.
    """
    valid_df = materialize(filter_valid_vectors(vectors))
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, n_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        0,
        0,
    )
    valid_df = valid_df.where(F.size("embedding") == dimension)
    if not n_rows:
        empty = np.zeros((1, 0))
        return MultiIndex(
            valid_df.withColumn("cell", lit(0)), (empty, empty), np.zeros(1, int)
        )

    sample = as_matrix(sample_vectors(valid_df, sample_size).column("embedding"))
    n_centroids = min(
        math.ceil(math.sqrt(n_rows / target_cell_size)), MAX_CENTROIDS, len(sample)
    )
    left, right = (_fit_kmeans(half, n_centroids) for half in _split_subvectors(sample))

    @arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        first, second = _split_subvectors(as_matrix(embeddings))
        return pa.array(
            _assign_centroids(first, left) * len(right)
            + _assign_centroids(second, right),
            pa.int32(),
        )

    return _materialize_index(
        valid_df.withColumn("cell", assign_cell("embedding")), (left, right)
    )


def cells_by_distance(query: np.ndarray, codebooks: Codebooks) -> Iterator[int]:
    """Yield all cells, nearest first. The heap holds only the frontier of the sorted cell grid."""
    distances = [
        -(codebook @ half)
        for codebook, half in zip(codebooks, _split_subvectors(query), strict=True)
    ]
    row_order, col_order = (
        np.argsort(dists, kind="stable").tolist() for dists in distances
    )
    row_dists, col_dists = (np.sort(dists).tolist() for dists in distances)
    frontier = [(row_dists[0] + col_dists[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield row_order[i] * len(col_order) + col_order[j]
        if j + 1 < len(col_order):
            heapq.heappush(frontier, (row_dists[i] + col_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_order):
            heapq.heappush(frontier, (row_dists[i + 1] + col_dists[0], i + 1, 0))


def sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Collect a deterministic sample of at most ``size`` rows, selected by id hash."""
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(size).toArrow()


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix, one vector per row."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _limit_per_key(df: DataFrame, key: str, order_by: Column, limit: int) -> DataFrame:
    """Keep at most ``limit`` rows per ``key``. Only hashes and oversized groups are shuffled."""
    hashed = df.withColumn("hash", xxhash64(key))
    hot_keys = materialize(hashed.groupBy("hash").count().where(col("count") > limit))
    if hot_keys.isEmpty():
        return df
    within_limit, over_limit = (
        lookup_join(hashed, hot_keys, ["hash"], how)
        for how in ("left_anti", "left_semi")
    )
    top_rows = top_n_per_group(over_limit, [key], [order_by], limit)
    return within_limit.select(*df.columns).union(top_rows.select(*df.columns))


def _materialize_index(entries: DataFrame, codebooks: Codebooks) -> MultiIndex:
    materialized = materialize(entries)
    counts = materialized.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(materialized, codebooks, cell_sizes)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, math.ceil(len(points) / 2048))
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(
    points: np.ndarray, n_centroids: int, n_iterations: int = 15
) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with distinct points to avoid duplicate centroids."""
    unique_points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = unique_points[np.arange(n_centroids) % len(unique_points)]
    for _ in range(n_iterations):
        assignments = _assign_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
