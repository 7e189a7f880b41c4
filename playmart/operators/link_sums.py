"""Weighted sums of neighbour vectors over the links of a graph, for iterative jobs.

Nodes are partitioned into *blocks*, each summed by a single task, and into much smaller *chunks*,
whose vectors are shuffled together. The links from a chunk to a block are packed into one row, a
*tile*. A vector is sent once to each block that needs it, regardless of how many links use it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.sources.scratch import materialize

# Memory budget for an average block, applied separately to its links and to its sums.
BLOCK_BYTES = 256 * 2**20
MIN_BLOCKS = 4
NODES_PER_CHUNK = 2**13

_LINKS_PER_PACKING_TASK = 2**21
_ROWS_PER_BATCH = 2**13
_LINK_DTYPE = np.dtype([("row", "<i4"), ("slot", "<u2"), ("weight", "<f8")])


def plan_link_sums(
    links: DataFrame, n_nodes: int, n_links: int, dimensions: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that computes each linked ``node``'s weighted sum of neighbour vectors.

    The function takes every ``node`` with a ``vector`` of floats, and returns vectors of doubles.

    Args:
        links: ``node``, ``other`` and ``weight``, with consecutive node IDs starting at 0.
    """
    n_bytes = max(n_links * _LINK_DTYPE.itemsize, n_nodes * dimensions * 8)
    n_blocks = max(MIN_BLOCKS, math.ceil(n_bytes / BLOCK_BYTES))
    n_chunks = max(1, math.ceil(n_nodes / NODES_PER_CHUNK))
    tiles = materialize(_build_tiles(links, n_links, n_blocks, n_chunks))
    tiles_per_block = dict(tiles.groupBy("block").count().collect())
    partitioned_tiles = (
        tiles.drop("wanted").repartitionById(n_blocks, "block").hint("shuffle_hash")
    )

    def pack_vectors(vectors, requests):
        values = vectors.sort_by("node")["vector"].combine_chunks().flatten().to_numpy()
        values = values.reshape(-1, dimensions)
        index_arrays = (
            np.frombuffer(request, "<u2") for request in requests["wanted"].to_pylist()
        )
        payloads = pa.array(
            [values[indices].tobytes() for indices in index_arrays], pa.binary()
        )
        return requests.select(["block", "chunk"]).append_column("sent", payloads)

    def sum_blocks(batches):
        n_rows = math.ceil(n_nodes / n_blocks)
        tiles_seen = Counter()
        blocks = defaultdict(
            lambda: (np.zeros((n_rows, dimensions)), np.zeros(n_rows, bool))
        )
        for batch in batches:
            for block, tile, payload in zip(
                batch["block"].to_pylist(), batch["links"], batch["sent"]
            ):
                tiles_seen[block] += 1
                sums, is_linked = blocks[block]
                values = np.frombuffer(payload.as_buffer(), "<f4").reshape(
                    -1, dimensions
                )
                packed = np.frombuffer(tile.as_buffer(), _LINK_DTYPE)
                for start in range(0, len(packed), _ROWS_PER_BATCH):
                    link_batch = packed[start : start + _ROWS_PER_BATCH]
                    row_starts = np.flatnonzero(np.diff(link_batch["row"], prepend=-1))
                    terms = values[link_batch["slot"]] * link_batch["weight"][:, None]
                    sums[link_batch["row"][row_starts]] += np.add.reduceat(
                        terms, row_starts
                    )
                    is_linked[link_batch["row"]] = True
        for block, (sums, is_linked) in blocks.items():
            if tiles_seen[block] != tiles_per_block[block]:
                raise RuntimeError(
                    f"the links of block {block} were split over several tasks"
                )
            for start in range(0, n_rows, _ROWS_PER_BATCH):
                rows = start + np.flatnonzero(
                    is_linked[start : start + _ROWS_PER_BATCH]
                )
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * dimensions
                vectors = pa.ListArray.from_arrays(offsets, sums[rows].ravel())
                yield pa.record_batch(
                    {"node": rows * n_blocks + block, "vector": vectors}
                )

    def compute_link_sums(vectors: DataFrame) -> DataFrame:
        chunks = vectors.selectExpr(f"node % {n_chunks} AS chunk", "node", "vector")
        requests = tiles.select("block", "chunk", "wanted").toDF(
            "block", "chunk", "wanted"
        )
        cogrouped = chunks.groupBy("chunk").cogroup(requests.groupBy("chunk"))
        payloads = cogrouped.applyInArrow(
            pack_vectors, "block int, chunk bigint, sent binary"
        )
        joined = payloads.repartitionById(n_blocks, "block").join(
            partitioned_tiles, ["block", "chunk"]
        )
        return joined.mapInArrow(sum_blocks, "node bigint, vector array<double>")

    return compute_link_sums


def _build_tiles(
    links: DataFrame, n_links: int, n_blocks: int, n_chunks: int
) -> DataFrame:
    """Build a tile per block and chunk: ``wanted`` vector indices and ``links`` sorted by row."""

    def pack_tile(key, rows):
        rows = rows.sort_by([("row", "ascending"), ("place", "ascending")])
        packed = np.empty(len(rows), _LINK_DTYPE)
        vector_indices, packed["slot"] = np.unique(
            rows["place"].to_numpy(), return_inverse=True
        )
        packed["row"], packed["weight"] = (
            rows["row"].to_numpy(),
            rows["weight"].to_numpy(),
        )
        chunk, block = divmod(key[0].as_py(), n_blocks)
        contents = {
            "wanted": [vector_indices.astype("<u2").tobytes()],
            "links": [packed.tobytes()],
        }
        return pa.table(
            {"block": pa.array([block], pa.int32()), "chunk": [chunk], **contents}
        )

    indexed_links = links.selectExpr(
        f"other % {n_chunks} * {n_blocks} + node % {n_blocks} AS tile",
        f"int(node div {n_blocks}) AS row",
        f"int(other div {n_chunks}) AS place",
        "weight",
    )
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, n_links // _LINKS_PER_PACKING_TASK)
    tiles = indexed_links.repartition(n_tasks, "tile").groupBy("tile")
    return tiles.applyInArrow(
        pack_tile, "block int, chunk bigint, wanted binary, links binary"
    )
