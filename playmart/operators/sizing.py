"""Size-based tuning of joins and partitioning. These choices never affect query results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Spark would scan input up to this size with only one or two tasks.
SPREAD_BYTES = 16 * 2**20

# Maximum in-memory size of a broadcast, as a multiple of the threshold (which targets file sizes).
MAX_EXPANSION = 8

# Target file bytes per task when rows are held in memory, where they are much larger than on disk.
TASK_BYTES = 4 * 2**20
MAX_TASKS = 2**15

SAMPLE_FRACTION = 0.01

# Spark's estimate exceeds this value when it has no size statistics.
_UNKNOWN_BYTES = 2**50
_UNITS = ["", "k", "m", "g", "t", "p"]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the ``explain('cost')`` size estimate: close for scans, far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's estimate, based on compressed file sizes, allows a broadcast."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast, measuring its size if the estimate is small enough.

    Measurements are cached by plan hash and estimate, since loops and streams repeat the same check.
    """
    estimate = estimated_bytes(rows)
    threshold = get_broadcast_threshold(rows.sparkSession)
    if estimate > threshold:
        return False
    return (
        _measure_bytes(_SizeCacheKey(rows.semanticHash(), estimate, rows))
        <= MAX_EXPANSION * threshold
    )


@dataclass(frozen=True)
class _SizeCacheKey:
    plan_hash: int
    estimate: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=32)
def _measure_bytes(measurable: _SizeCacheKey) -> int:
    return estimate_memory_bytes(measurable.rows.coalesce(1))


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size as eight bytes per row and per value, plus variable-length data."""
    size_exprs = ["8L"]
    for i, column in enumerate(rows.schema):
        size_exprs.append("8L")
        if isinstance(column.dataType, StringType | BinaryType):
            size_exprs.append(f"nvl(octet_length(c{i}), 0)")
        elif isinstance(column.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"nvl(octet_length(CAST(c{i} AS STRING)), 0)")
    renamed = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    return renamed.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0] or 0


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> dict[int, int]:
    """Detect skewed keys and map each key's hash to the number of splits it needs.

    A hot key fills over half an average partition, so there are fewer than ``2 * n_partitions``.
    Detection uses a sample, which affects only how rows are partitioned, never the join result.
    """
    n_partitions = n_tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashes = rows.select(xxhash64(*keys).alias("key")).sample(SAMPLE_FRACTION, seed=1)
    top_keys = (
        hashes.rollup("key").count().orderBy(desc("count")).limit(2 * n_partitions)
    )
    counts = dict(top_keys.collect())
    total = counts.pop(None, 0)
    load_factors = {
        key: n_partitions * count / total for key, count in counts.items() if count > 1
    }
    return {
        key: math.ceil(4 * load) for key, load in load_factors.items() if load > 0.5
    }


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Return a task count that uses all cores and caps each task at about ``bytes_per_task``."""
    spark = rows.sparkSession
    n_bytes = estimated_bytes(rows)
    if n_bytes > _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(math.ceil(n_bytes / bytes_per_task), MAX_TASKS)
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def apply_per_key(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that only combines rows within small groups sharing the same ``keys``.

    By default, Spark would partially aggregate each scan task in memory for little benefit, then
    shuffle again at each later step. This repartitions once into tasks of bounded size instead.
    Hot keys use Spark's default plan, which distributes them across tasks.
    """
    if estimated_bytes(rows) <= TASK_BYTES:
        return transform(rows)
    n_tasks = estimate_task_count(rows, TASK_BYTES)
    if not (hot_keys := find_hot_keys(rows, keys, n_tasks)):
        return transform(rows.repartition(n_tasks, *keys))
    is_hot = expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hot_keys))})")
    non_skewed = rows.where(~is_hot).repartition(n_tasks, *keys)
    return transform(non_skewed).union(transform(rows.where(is_hot)))


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small input across all cores ahead of an expensive operation.

    Larger input already gets enough scan tasks and is not shuffled.
    """
    return (
        _repartition_across_cores(rows, keys)
        if estimated_bytes(rows) <= SPREAD_BYTES
        else rows
    )


def repartition_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows with the same ``keys`` before writing.

    Large input is rebalanced rather than repartitioned, so that a heavily skewed key is
    split across several tasks.
    """
    if estimated_bytes(rows) <= SPREAD_BYTES:
        return _repartition_across_cores(rows, keys)
    return rows.hint("rebalance", *keys)


def _repartition_across_cores(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
