"""Read WARC archives in parallel splits, verifying record boundaries by chaining offsets.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore lists every candidate in its split with its successor's offset, and only candidates
reachable from the start of the file count as records. Pointer jumping resolves the chain, first
within each split and then across splits in a logarithmic number of joins. Only offsets are
shuffled; payloads are read afterwards, starting at each split's verified entry offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.warc_records import open_archive
from playmart.llm.warc_writer import PAGE_ID_FIELD, sha1_to_base32
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

_LOCATION_FIELDS = [("file", pa.string()), ("offset", pa.int64())]
_CANDIDATE_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, ("successor", pa.int64()), ("exit", pa.int64())]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = 2**24,
    allow_damage: bool = False,
) -> DataFrame:
    """Read the uncompressed or per-record gzipped archives under ``input_dir``, one row per record.

    Returns ``file``, ``offset``, ``fields`` (headers keyed by lowercase name) and ``payload``.
    A record may be empty or span many splits; empty files yield no rows. Tasks read byte ranges
    through ``pyarrow.fs``, which must have access to the directory.

    Args:
        allow_damage: For a corrupt file, return the records before the first invalid one instead
            of failing.
    """
    listing = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True).where(
        "length > 0"
    )
    n_splits = ceil(col("length") / split_bytes).alias("n_splits")
    files = listing.select(col("_metadata.file_path").alias("file"), n_splits)
    total_splits, max_splits = (
        n or 1 for n in files.agg(F.sum("n_splits"), F.max("n_splits")).first()
    )
    n_partitions = min(
        total_splits, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    splits = files.select(
        "file", explode(expr("sequence(0, n_splits - 1)")).alias("split")
    )
    scan = partial(_scan_candidates, split_bytes=split_bytes)
    candidates = splits.repartition(n_partitions).mapInArrow(
        scan, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    file_starts = files.select("file", lit(0).cast("long").alias("offset"))
    entry_offsets = _find_split_entry_offsets(
        file_starts, materialize(candidates), max_splits
    )
    read = partial(_read_records, split_bytes=split_bytes, allow_damage=allow_damage)
    return entry_offsets.repartition(n_partitions).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Index response and revisit records, resolving each revisit to its response's payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to`` (the ``page_id`` of a revisit's response) and ``is_intact`` (whether the computed
    digest matches the declared one). Payload columns are null if a revisit's response is missing.
    """
    get_field = col("fields").getItem
    captures = records.where(get_field("warc-type").isin("response", "revisit")).select(
        get_field(PAGE_ID_FIELD.lower()).try_cast("long").alias("page_id"),
        get_field("warc-type").alias("record_type"),
        coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
            "response_id"
        ),
        get_field("warc-payload-digest").alias("declared"),
        octet_length("payload").cast("long").alias("n_bytes"),
        sha1("payload").alias("sha1"),
    )
    captures = materialize(captures)
    payload_metadata = struct("page_id", "n_bytes", "sha1")
    responses = captures.where("record_type = 'response'").withColumn(
        "source", payload_metadata
    )
    revisits = captures.where("record_type = 'revisit'")
    sources = responses.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    )
    sources = materialize(
        sources.groupBy("response_id").agg(F.max("source").alias("source"))
    )
    digest = sha1_to_base32(col("source.sha1"))
    return responses.unionByName(
        lookup_join(revisits, sources, ["response_id"], "left")
    ).select(
        "page_id",
        col("source.n_bytes").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("source.page_id")).alias("refers_to"),
        concat(lit("sha1:"), digest).eqNullSafe(col("declared")).alias("is_intact"),
    )


def _scan_candidates(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield every well-formed candidate record with the offset where its chain exits the split."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        start = split["split"] * split_bytes
        with open_archive(split["file"]) as archive:
            edges = [
                (offset, record.successor)
                for offset in archive.magic_offsets(start, start + split_bytes)
                if (record := archive.record_at(offset, with_block=False))
            ]
        if edges:
            offsets, successors = np.array(edges, np.int64).T
            exit_offsets = successors[_find_chain_ends(offsets, successors)]
            columns = [[split["file"]] * len(edges), offsets, successors, exit_offsets]
            yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate, return the index of the last candidate in its chain within ``offsets``."""
    successor_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return pointers


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Find where each file's record chain enters each split, doubling the hop length every pass."""
    join_keys = ["file", "offset"]
    targets = file_starts.union(candidates.select("file", "exit")).distinct()
    hops = candidates.join(targets, join_keys, "left_semi").select(*join_keys, "exit")
    reachable = file_starts
    for _ in range((max_splits - 1).bit_length()):
        hops = materialize(hops)
        next_offsets = hops.join(reachable, join_keys, "left_semi").select(
            "file", "exit"
        )
        reachable = materialize(reachable.union(next_offsets))
        doubled_hops = hops.toDF(*join_keys, "via").join(
            hops.toDF("file", "via", "exit"), ["file", "via"]
        )
        hops = doubled_hops.select(*join_keys, "exit")
    return reachable


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int, allow_damage: bool
) -> Iterator[pa.RecordBatch]:
    """Read records from each verified entry offset to the end of its split."""
    for entry in (row for batch in batches for row in batch.to_pylist()):
        file = entry["file"]
        offset = entry["offset"]
        rows = []
        with open_archive(file) as archive:
            end = min((offset // split_bytes + 1) * split_bytes, archive.size)
            while offset < end and (record := archive.record_at(offset)):
                rows.append(
                    (file, offset, list(record.fields.items()), record.payload())
                )
                offset = record.successor
        if offset < end and not allow_damage:
            raise ValueError(f"no WARC record at offset {offset} of {file}")
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=_RECORD_SCHEMA
            )
