"""Consecutive row numbers without moving all rows to a single partition.

A row's number is its index in its Parquet file plus the row count of all preceding files. Files
are immutable, so a task retried after an executor loss produces the same numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract, shiftright, struct

from playmart.operators.joins import long_tail_join
from playmart.operators.sequences import with_running_total
from playmart.sources.scratch import materialize

# At about 128 bytes per file, the offsets of this many files take 128 MiB.
MAX_BROADCAST_FILES = 2**20

# Captures the task and file numbers in a name such as part-00012-<job>-c000.snappy.parquet.
_FILE_NAME_PATTERN = r"part-(\d+)-.*[-.]c(\d+)\."


def number_rows(
    materialized: DataFrame,
    output_col: str,
    first: int = 0,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, int]:
    """Add row numbers starting at ``first``, and return the result and the next unused number.

    ``materialized`` must scan whole files from one write, as the result of ``materialize`` does.

    Args:
        repartition: Redistributes the rows across tasks without affecting their numbers.
    """
    # Include the parent directory, because a partitioned write reuses file names in each one.
    relative_path = "substring_index(_metadata.file_path, '/', -2)"
    indexed = materialized.selectExpr(
        "*", f"{relative_path} _file", "_metadata.row_index _index"
    )
    n_rows, n_files = indexed.selectExpr("count(*)", "count_if(_index = 0)").collect()[
        0
    ]

    task_id, file_id = (
        regexp_extract("_file", _FILE_NAME_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    counts = (
        indexed.groupBy("_file")
        .count()
        .withColumn("_order", struct(task_id, file_id, "_file"))
    )
    end_offsets = with_running_total(
        counts, [], shiftright(task_id, 10), "_order", col("count"), "_end"
    )
    start_offsets = end_offsets.selectExpr("_file", f"{first} + _end - count AS _start")
    start_offsets = start_offsets.hint(
        "broadcast" if n_files <= MAX_BROADCAST_FILES else "merge"
    )
    row_number = expr("_start + _index").alias(output_col)
    return (
        repartition(indexed)
        .join(start_offsets, "_file")
        .select(row_number, *materialized.columns),
        first + n_rows,
    )


def number_in_order(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> DataFrame:
    """Add row numbers following ``order_by``; tied rows get consecutive numbers.

    The input is materialized first so that the sort's sampling pass does not recompute it. Each
    row's file position also breaks ties, which lets many equal rows span several tasks.
    """
    materialized = materialize(df)
    tie_breaker = F.hash("_metadata.file_name", "_metadata.row_index")
    ordered = (
        materialized.withColumn("_tie", tie_breaker)
        .orderBy(*order_by, "_tie")
        .drop("_tie")
    )
    return number_rows(materialize(ordered), output_col, first)[0]


def encode_keys(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Replace ``keys`` with order-preserving integer IDs.

    ``df`` must be materialized and have no null keys. Returns the encoded rows, which are much
    cheaper to shuffle, and the mapping from ID to key.
    """
    key_mapping = materialize(
        number_in_order(df.select(*keys).distinct(), keys, output_col)
    )
    return long_tail_join(df, key_mapping, keys).drop(*keys), key_mapping
