"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each query probes cells until it reaches a candidate budget, and the candidates are reranked using
their original vectors. The budget is calibrated against brute-force search so that recall does not
depend on how clustered the vectors are. Entries are sharded by cell range, with oversized cells
split across shards. Each task reranks one shard for a bounded block of the queries that probe it.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, desc, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.multi_index import (
    MultiIndex,
    as_matrix,
    cells_by_distance,
    sample_vectors,
    filter_valid_vectors,
)
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.sources.scratch import materialize

_ID, _CELL = pa.int64(), pa.int32()
_HIT_SCHEMA = pa.schema(
    [("query_id", _ID), ("vec_id", _ID), ("cell", _CELL), ("score", pa.float64())]
)
_PROBE_SCHEMA = pa.schema(
    [
        ("shard", _ID),
        ("query_id", _ID),
        ("query", pa.list_(pa.float64())),
        ("cells", pa.list_(_CELL)),
    ]
)

_QUERY_BATCH_SIZE = 256

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    calibration_queries: int = 200,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
) -> DataFrame:
    """Find the approximate top ``k`` entries by inner product for each query.

    Returns ``query_id``, ``rank`` (1-based, ties broken by lowest id), ``vec_id`` and the exact
    ``score`` in double precision. The entry with the query's own ``vec_id`` is excluded; if fewer
    than ``k`` remain, all are returned. Queries that fail ``filter_valid_vectors`` or do not match
    the index dimension produce no rows. Other columns are ignored.

    Args:
        target_recall: Fraction of true neighbours to find for the ``calibration_queries`` sample.
        shard_rows: Number of entries a task holds at once, scored against ``block_queries`` queries.
    """
    # Duplicate vectors tie, so only the first k + 1 are needed (one may be the query itself).
    index = index.with_first_copies(k + 1)
    queries = materialize(
        filter_valid_vectors(queries).where(F.size("embedding") == index.dimension)
    )
    sample = sample_vectors(queries, calibration_queries)
    budget = max(calibrate_budget(index, sample, k, target_recall), k + 1)
    probes = materialize(_build_probes(index, queries, budget, shard_rows))

    n_blocks = ceil(count("*") / block_queries).alias("n_blocks")
    block_counts = materialize(probes.groupBy("shard").agg(n_blocks))
    salted_probes = lookup_join(probes, block_counts, ["shard"]).selectExpr(
        *probes.columns, "pmod(xxhash64(query_id), n_blocks) AS block"
    )
    replicated_entries = lookup_join(
        _assign_shards(index, shard_rows), block_counts, ["shard"]
    ).selectExpr(
        *index.entries.columns, "shard", "explode(sequence(0L, n_blocks - 1)) AS block"
    )

    def rerank_block(block_probes: pa.Table, entries: pa.Table) -> pa.Table:
        sorted_entries = entries.sort_by("cell")
        starts = range(0, len(block_probes), _QUERY_BATCH_SIZE) if len(entries) else ()
        hits = (
            _rerank(block_probes.slice(start, _QUERY_BATCH_SIZE), sorted_entries, k)
            for start in starts
        )
        return pa.concat_tables([_HIT_SCHEMA.empty_table(), *hits])

    cogrouped = salted_probes.groupBy("shard", "block").cogroup(
        replicated_entries.groupBy("shard", "block")
    )
    top_hits = _top_k_per_query(
        cogrouped.applyInArrow(rerank_block, from_arrow_schema(_HIT_SCHEMA)), k
    )
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def calibrate_budget(
    index: MultiIndex, sample: pa.Table, k: int, target_recall: float
) -> int:
    """Return the number of candidates per query needed to reach ``target_recall`` on ``sample``.

    The ground-truth neighbours come from a single brute-force scan of all entries.
    """
    if not len(sample):
        return 0
    query_ids = sample["vec_id"].to_numpy()
    vectors = as_matrix(sample["embedding"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = pa.table(batch)
            approx_scores = vectors @ as_matrix(entries["embedding"]).T
            yield from _select_top_hits(
                query_ids, vectors, entries, approx_scores, k
            ).to_batches()

    remaining_hits: dict[int, Counter[int]] = defaultdict(Counter)
    for hit in _top_k_per_query(
        index.entries.mapInArrow(scan_partition, from_arrow_schema(_HIT_SCHEMA)), k
    ).collect():
        remaining_hits[hit.query_id][hit.cell] += 1

    required_budgets = []
    sizes = index.cell_sizes.tolist()
    for query_id, vector in zip(query_ids.tolist(), vectors, strict=True):
        cells = cells_by_distance(vector, index.codebooks)
        n_candidates = 0
        while remaining_hits[query_id]:
            cell = next(cells)
            required_budgets += [n_candidates + 1] * remaining_hits[query_id].pop(
                cell, 0
            )
            n_candidates += sizes[cell]
    budget = int(np.quantile(required_budgets or [0], target_recall, method="higher"))
    _log.info(
        "recall %.2f takes %d of %d entries per query",
        target_recall,
        budget,
        sum(sizes),
    )
    return budget


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)


def _assign_shards(index: MultiIndex, shard_rows: int) -> DataFrame:
    """Assign each entry a ``shard`` from its cell's start offset plus a hashed slot in the cell."""
    sizes_broadcast = index.entries.sparkSession.sparkContext.broadcast(
        index.cell_sizes
    )

    @arrow_udf("long")
    def compute_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        sizes = sizes_broadcast.value
        cells = cells.to_numpy()
        slots = (sizes.cumsum() - sizes)[cells] + hashes.to_numpy() % sizes[cells]
        return pa.array(slots // shard_rows)

    shard = compute_shard.asNondeterministic()("cell", xxhash64("vec_id"))
    return index.entries.withColumn("shard", shard)


def _build_probes(
    index: MultiIndex, queries: DataFrame, budget: int, shard_rows: int
) -> DataFrame:
    """Return the ``cells`` to probe for each query and shard."""
    index_broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.codebooks, index.cell_sizes)
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, sizes = index_broadcast.value
        first_shards = ((sizes.cumsum() - sizes) // shard_rows).tolist()
        last_shards = ((sizes.cumsum() - 1) // shard_rows).tolist()
        sizes = sizes.tolist()
        for query in (row for batch in batches for row in batch.to_pylist()):
            vector, shard_cells, n_candidates = (
                np.array(query["embedding"], float),
                defaultdict(list),
                0,
            )
            for cell in filter(sizes.__getitem__, cells_by_distance(vector, codebooks)):
                for shard in range(first_shards[cell], last_shards[cell] + 1):
                    shard_cells[shard].append(cell)
                n_candidates += sizes[cell]
                if n_candidates >= budget:
                    break
            query_cols = [
                [value] * len(shard_cells) for value in (query["vec_id"], vector)
            ]
            yield pa.record_batch(
                [list(shard_cells), *query_cols, list(shard_cells.values())],
                schema=_PROBE_SCHEMA,
            )

    # Query rows are small but expensive to process, so file size is a poor guide to parallelism.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return queries.repartition(n_partitions).mapInArrow(
        generate_probes, from_arrow_schema(_PROBE_SCHEMA)
    )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score a shard's cells against the queries probing them. Entries must be sorted by cell."""
    queries = as_matrix(probes["query"])
    vectors = as_matrix(entries["embedding"])
    cell_lists = probes["cells"].combine_chunks()
    probed_cells = cell_lists.flatten().to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    query_idx = cell_lists.value_parent_indices().to_numpy()[order]

    approx_scores = np.full((len(queries), len(vectors)), -np.inf)
    cell_ranges = np.unique(
        entries["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for cell, start, size in zip(*cell_ranges, strict=True):
        rows = query_idx[
            probed_cells.searchsorted(cell) : probed_cells.searchsorted(cell, "right")
        ]
        approx_scores[rows, start : start + size] = (
            queries[rows] @ vectors[start : start + size].T
        )
    return _select_top_hits(
        probes["query_id"].to_numpy(), queries, entries, approx_scores, k
    )


def _select_top_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    entries: pa.Table,
    approx_scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Select each query's top ``k`` entries among those with a finite value in ``approx_scores``.

    Rounding in a matrix product depends on its shape. Entries within rounding error of the top
    ``k`` are therefore rescored in a fixed order, so identical vectors tie exactly in every task.
    """
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = as_matrix(entries["embedding"])
    tolerances = 1e-9 * np.abs(vectors).max() * np.abs(queries).sum(axis=1)
    kth = -min(k, len(ids))
    hits = []
    for query_id, query, row, tol in zip(
        query_ids, queries, approx_scores, tolerances, strict=True
    ):
        row[ids == query_id] = -np.inf
        candidates = np.flatnonzero(
            (row >= np.partition(row, kth)[kth] - tol) & (row > -np.inf)
        )
        scores = (vectors[candidates] * query).cumsum(axis=1)[:, -1]
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        hit_idx = candidates[top_k]
        hits.append(
            (np.full(len(top_k), query_id), ids[hit_idx], cells[hit_idx], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)],
        schema=_HIT_SCHEMA,
    )
