"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Based on Pagh, "Locality-sensitive Hashing without False Negatives", SODA 2016. Each bit gets a
non-zero label of ``radius + 1`` bits, and each non-zero vector of that size defines a mask of the
bits whose labels have an odd dot product with it. For any ``radius`` labels, some vector is
orthogonal to all of them, so two fingerprints within the radius match under at least one mask.

Fingerprints are deduplicated first. Members of an oversized bucket differ only in the bits outside
its mask, so buckets are split recursively on those bits until all fit the size limit. This
introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from playmart.llm.texts import document_key, map_texts
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.sources.scratch import materialize

SEED = 42

_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_COLUMNS = ["mask", "key"]


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash: the bitwise majority of its XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and duplicate shingles all
    count. A text with fewer than ``shingle_size`` words is one shingle; blank text hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_size, len(words)))), strict=False
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes all of them.
    """
    free_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not base_mask & bit
    ]
    # Assign unit vectors first so every mask gains a bit as long as more than radius bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    labelled_bits = list(zip(free_bits, cycle(vectors)))
    return [
        base_mask
        | sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and are
    matched like any other. Rows with null or duplicate ids are grouped by their own text; a group
    with only null ids has a null ``component_id``. Other columns are ignored.

    Args:
        max_bucket: Maximum bucket size for pairwise comparison. Does not affect the result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    roots = _find_component_roots(_build_nodes(fingerprints), radius, max_bucket)
    groups = roots.select(
        "node.fingerprint", col("root.document.doc_id").alias("component_id")
    )
    members = lookup_join(
        fingerprints.select("document.doc_id", "fingerprint"), groups, ["fingerprint"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    Keeps the row with the lowest ``doc_id`` (nulls last), choosing arbitrarily among its duplicates.
    """
    roots = _find_component_roots(
        _build_nodes(_compute_fingerprints(docs, shingle_size)), radius, max_bucket
    )
    canonical_keys = roots.where("node = root").select("node.document")
    # Match the key types exactly so the window and the join share one shuffle.
    join_key = document_key().cast(canonical_keys.schema["document"].dataType)
    keyed_docs = docs.select(join_key.alias("document"), struct("*").alias("row"))
    deduplicated = top_n_per_group(keyed_docs, ["document"], ["document"], 1)
    return deduplicated.join(canonical_keys, "document", "left_semi").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    simhash = map_texts(partial(fingerprint, shingle_size=shingle_size), "long")
    return materialize(
        docs.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )


def _build_nodes(fingerprints: DataFrame) -> DataFrame:
    """Build one ``node`` per fingerprint, sortable by its lowest document key (null ids last)."""
    node = struct(
        isnull("document.doc_id").alias("has_no_id"), "document", "fingerprint"
    )
    return materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(node).alias("node"))
        .select("node")
    )


def _find_component_roots(nodes: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component."""
    if radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "the radius must not be negative, nor a bucket smaller than 2 ** radius"
        )
    buckets = _build_candidate_buckets(nodes, radius, max_bucket)
    edge_schema = nodes.select("node", col("node").alias("other")).schema
    edges = buckets.mapInArrow(
        partial(_iter_spanning_edges, radius=radius), edge_schema
    )
    joined = lookup_join(nodes, connected_components(edges), ["node"], "left")
    return joined.select("node", coalesce("root", "node").alias("root"))


def _build_candidate_buckets(
    nodes: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build buckets of 2 to ``max_bucket`` nodes; every pair within ``radius`` shares a bucket."""

    @arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        covering_masks = [
            build_covering_masks(radius, mask)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(covering_masks, pa.list_(pa.int64())).take(encoded.indices)

    masks = array(*(lit(mask).cast("long") for mask in build_covering_masks(radius)))
    entries = nodes.select("node", explode(masks).alias("mask"))
    final_entries = []
    while True:
        entries = entries.withColumn("key", expr("node.fingerprint & mask"))
        oversized = materialize(
            entries.groupBy(*_BUCKET_COLUMNS).count().where(col("count") > max_bucket)
        )
        if oversized.isEmpty():
            final_entries.append(entries)
            break
        final_entries.append(
            lookup_join(entries, oversized, _BUCKET_COLUMNS, "left_anti")
        )
        pending = lookup_join(entries, oversized, _BUCKET_COLUMNS, "left_semi")
        refined = pending.select("node", explode(refine_masks("mask")).alias("mask"))
        entries = materialize(refined.distinct())
    buckets = (
        reduce(DataFrame.unionByName, final_entries)
        .repartition(*_BUCKET_COLUMNS)
        .groupBy(*_BUCKET_COLUMNS)
    )
    return buckets.agg(sort_array(collect_set("node")).alias("nodes")).where(
        "size(nodes) > 1"
    )


def _iter_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the minimum node it reaches within its bucket.

    This emits fewer edges than the bucket has nodes.
    """
    for batch in batches:
        buckets = batch.column("nodes")
        nodes = buckets.flatten()
        fingerprints = nodes.field("fingerprint").to_numpy().view(np.uint64)
        roots = np.arange(len(nodes))
        start = 0
        for size in buckets.value_lengths().to_pylist():
            members = slice(start, start + size)
            adjacency = (
                np.bitwise_count(fingerprints[members, None] ^ fingerprints[members])
                <= radius
            )
            while True:
                new_roots = roots[
                    np.where(adjacency, roots[members], len(nodes)).min(axis=1)
                ]
                if np.array_equal(new_roots, roots[members]):
                    break
                roots[members] = new_roots
            start += size
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], ["node", "other"]
        )
