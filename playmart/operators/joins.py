"""Skew-resistant joins for data where a few keys account for many of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playmart.operators.bags import union_all
from playmart.operators.sizing import (
    MAX_EXPANSION,
    get_broadcast_threshold,
    find_hot_keys,
    is_broadcastable,
    is_estimated_broadcastable,
    estimate_task_count,
    estimate_memory_bytes,
)
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import materialize

# Sample fraction used to find frequent keys, and the broadcast bytes budgeted for each key.
COMMON_SAMPLE_FRACTION = 0.25
BYTES_PER_COMMON_KEY = 24

# Target file bytes per task for rows that stay cached across iterations.
RESIDENT_BYTES = 64 * 2**20

# Target in-memory size of each chunk in a chunked broadcast join.
SLICE_BYTES = 128 * 2**20


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: dict[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join by salting the hot keys in ``rows`` and replicating the matching ``table`` rows.

    The salt is a hash of the row, so it is deterministic across task retries. Identical rows
    get the same salt; adaptive query execution splits the partition if there are too many.
    """
    if not hot_keys:
        return rows.join(table, list(keys), how)
    salted, replicate = _add_salt(rows, keys, hot_keys)
    return salted.join(replicate(table).hint("merge"), [*keys, "_part"], how).drop(
        "_part"
    )


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``rows`` with a ``_part`` salt, and a function that replicates a table per salt."""
    salt_counts = broadcast(
        create_arrow_dataframe(
            rows.sparkSession, hot_keys.items(), "_key bigint, _parts int"
        )
    )
    n_salts = coalesce("_parts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", xxhash64(*keys)).join(salt_counts, "_key", "left")

    row_salt = pmod(xxhash64(*rows.columns), n_salts).cast("int")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted = with_salt_count(rows).select(*rows.columns, row_salt.alias("_part"))
    return salted, lambda table: with_salt_count(table).select(
        *table.columns, all_salts.alias("_part")
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``table``, broadcasting it if small and salting otherwise.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        sample_from: A DataFrame with the same hot keys that is cheaper to compute than ``rows``.
    """
    return plan_lookup_join(rows, table, keys, how, sample_from)(table)


def plan_lookup_join(
    rows: DataFrame,
    like: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Plan a reusable ``lookup_join`` of ``rows`` to tables of the same size as ``like``."""
    if is_broadcastable(like):
        return lambda table: rows.join(broadcast(table), list(keys), how)
    sample_source = rows if sample_from is None else sample_from
    hot_keys = (
        {}
        if is_estimated_broadcastable(sample_source.select(*keys))
        else find_hot_keys(sample_source, keys)
    )
    if is_estimated_broadcastable(like):
        # Spark underestimates the table's size and would broadcast it, so force a sort-merge join.
        return lambda table: salted_join(rows, table.hint("merge"), keys, hot_keys, how)
    return lambda table: salted_join(rows, table, keys, hot_keys, how)


@contextmanager
def resident_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``lookup_join`` that shuffles materialized ``rows`` only once.

    The rows stay cached until the context exits, and each table is co-partitioned with them.
    """
    n_tasks = estimate_task_count(rows, RESIDENT_BYTES)
    hot_keys = (
        {} if is_estimated_broadcastable(rows) else find_hot_keys(rows, keys, n_tasks)
    )
    salted, replicate = (
        _add_salt(rows, keys, hot_keys) if hot_keys else (rows, lambda table: table)
    )
    join_keys = [*keys, "_part"] if hot_keys else list(keys)
    cached = (
        salted.repartition(n_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_table(table: DataFrame) -> DataFrame:
        return cached.join(
            replicate(table).repartition(n_tasks, *join_keys).hint("merge"), join_keys
        ).drop("_part")

    try:
        # Spark only knows the partitioning of cached data once the cache is populated.
        cached.count()
        yield join_table
    finally:
        cached.unpersist()


def long_tail_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` for ``rows`` that are cheap to rescan and mostly have frequent keys.

    If ``table`` is too large to broadcast, only its entries for the most frequent keys are
    broadcast, up to the threshold. Only rows with the remaining keys, none hot, are shuffled.

    Args:
        like: A DataFrame at least as large as ``table`` whose size is cheap to estimate.
    """
    like = table if like is None else like
    threshold = get_broadcast_threshold(rows.sparkSession)
    if (
        threshold > 0
        and not is_broadcastable(like)
        and not is_estimated_broadcastable(rows)
    ):
        frequent_keys = _find_frequent_keys(
            rows, keys, threshold // BYTES_PER_COMMON_KEY
        )

        def filter_keys(df: DataFrame, join_type: str) -> DataFrame:
            return df.join(
                broadcast(frequent_keys), xxhash64(*keys) == col("_common"), join_type
            )

        head = materialize(filter_keys(table, "left_semi"))
        if estimate_memory_bytes(head) <= MAX_EXPANSION * threshold:
            head_joined = filter_keys(rows, "left_semi").join(
                broadcast(head), list(keys), how
            )
            tail = filter_keys(table, "left_anti").hint("merge")
            return head_joined.union(
                filter_keys(rows, "left_anti").join(tail, list(keys), how)
            )
    return plan_lookup_join(rows, like, keys, how)(table)


def _find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], key_budget: int
) -> DataFrame:
    """Return hashes of the most frequent keys. These affect the join strategy, never the result."""
    hashes = rows.select(xxhash64(*keys).alias("_common")).sample(
        COMMON_SAMPLE_FRACTION, seed=1
    )
    key_counts = hashes.groupBy("_common").agg(count("*").alias("n"))
    repeated_keys = materialize(key_counts.where("n > 1"))
    for frequency, n_keys in sorted(
        repeated_keys.groupBy("n").count().collect(), reverse=True
    ):
        if n_keys > key_budget:
            within_budget = f"n > {frequency} OR n = {frequency} AND pmod(_common, {n_keys}) < {key_budget}"
            return repeated_keys.where(within_budget).drop("n")
        key_budget -= n_keys
    return repeated_keys.drop("n")


def chunked_broadcast_join(
    rows: DataFrame, table: DataFrame, key: str, like: DataFrame
) -> DataFrame:
    """Left-join a ``table`` of any size, with one row per ``key``, using only broadcast joins.

    A table too large for a single broadcast is broadcast in chunks. ``rows`` is then first
    written partitioned by chunk, which also needs no shuffle, so each row is still read only once.

    Args:
        like: A DataFrame at least as large as ``table`` whose size is cheap to estimate.
    """
    n_chunks = math.ceil(estimate_memory_bytes(like) / SLICE_BYTES)
    if n_chunks <= 1:
        return rows.join(broadcast(table), key, "left")
    chunk_expr = pmod(xxhash64(key), lit(n_chunks))
    sides = [
        materialize(side.withColumn("_slice", chunk_expr), "_slice")
        for side in (rows, table)
    ]

    def join_chunk(chunk_id: int) -> DataFrame:
        left, right = (
            side.where(col("_slice") == chunk_id).drop("_slice") for side in sides
        )
        return materialize(left.join(broadcast(right), key, "left"))

    return union_all(map(join_chunk, range(n_chunks)))


def prefilter_by_keys(existing: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Return a superset of the ``existing`` rows whose ``keys`` occur in ``rows`` (null-safe).

    This keeps the other rows out of downstream shuffles. If there are too many keys to broadcast,
    a Bloom filter sized to the broadcast threshold is used, which allows some false positives.
    """
    return _split_by_keys(existing, rows, *keys)[0]


def _split_by_keys(
    existing: DataFrame, rows: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows ``prefilter_by_keys`` keeps and the rest. Equal ``keys`` stay together."""

    def split(key_filter: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
        join_types = ("left_semi", "left_anti")
        return tuple(
            existing.join(broadcast(key_filter), condition, how) for how in join_types
        )

    key = f"xxhash64({', '.join(keys)})"
    hashes = rows.selectExpr(f"{key} AS _key")
    if is_broadcastable(hashes):
        return split(hashes.distinct(), expr(f"{key} = _key"))
    n_words = get_broadcast_threshold(rows.sparkSession) // 16
    if n_words < 1:
        return existing, existing.limit(0)
    word = f"pmod(shiftright({key}, 12), {n_words})"
    mask = f"(shiftleft(1L, int({key} & 63)) | shiftleft(1L, int(shiftright({key}, 6) & 63)))"
    bloom_filter = rows.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return split(bloom_filter, expr(f"{word} = _word AND (_bits & {mask}) = {mask}"))


def split_off_unique(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Find ``rows`` whose ``keys`` are unique across both inputs, shuffling only key hashes.

    Returns the unique rows, the possible duplicates, and all existing rows that may match a
    possible duplicate. Hashes can collide, so the caller must still compare the last two. Both
    inputs are scanned several times, and their key columns must have the same types.
    """
    new_hashed, existing_hashed = (
        df.withColumn("_hash", xxhash64(*keys)) for df in (rows, existing)
    )
    known_hashes = prefilter_by_keys(existing_hashed, new_hashed, "_hash").selectExpr(
        "_hash", "false"
    )
    hashes = new_hashed.selectExpr("_hash", "true AS _is_ours").union(known_hashes)
    flagged = hashes.groupBy("_hash").agg(
        expr("max(_is_ours) AND count(*) > 1 AS _is_shared")
    )
    duplicate_hashes = materialize(flagged.where("_is_shared").select("_hash"))
    possible_duplicates, unique = _split_by_keys(new_hashed, duplicate_hashes, "_hash")
    existing_candidates = prefilter_by_keys(existing_hashed, duplicate_hashes, "_hash")
    return (
        unique.drop("_hash"),
        possible_duplicates.drop("_hash"),
        existing_candidates.drop("_hash"),
    )


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in ``existing`` on ``columns``, treating nulls as equal."""
    join_key = struct(*columns).alias("_identity")
    existing_keys = existing.select(join_key).distinct()
    return (
        rows.select("*", join_key)
        .join(existing_keys, "_identity", "left_anti")
        .drop("_identity")
    )
