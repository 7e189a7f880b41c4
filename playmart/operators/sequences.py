"""Skew-resistant window operations that avoid shuffling all of a key's rows to one task.

Each operator takes a ``block``: an expression that is monotonic in the sort order, such as the
hour of a timestamp. Rows are sorted within their key and block. Only a row or two per block
then goes through a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    size,
    struct,
    when,
)


def with_previous(
    df: DataFrame, keys: Sequence[str], block: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns from the key's previous row.

    The ``order_by`` values must be unique within each key.
    """
    return _lag_across_blocks(
        df, keys, block, order_by, "previous", lag(struct(*order_by)).over
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    column: str,
    n: int,
) -> DataFrame:
    """Add ``preceding``, an array of ``column`` from the key's previous ``n`` rows, nearest first.

    The ``order_by`` values must be unique within each key. A key's first rows get shorter arrays.
    """

    def lag_array(window: WindowSpec) -> Column:
        return array_compact(
            array(*(lag(column, i + 1).over(window) for i in range(n)))
        )

    return _lag_across_blocks(
        df, keys, block, order_by, "preceding", lag_array, n, size("_local") < n
    )


def with_next_greater(
    df: DataFrame, keys: Sequence[str], block: Column, column: str, output_col: str
) -> DataFrame:
    """Add the key's next strictly greater value of an integer ``column``, or null if none."""

    def next_greater(desc_window: WindowSpec) -> Column:
        return F.min(column).over(
            desc_window.rangeBetween(Window.unboundedPreceding, -1)
        )

    return _lag_across_blocks(df, keys, block, [desc(column)], output_col, next_greater)


def _lag_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    lag_func: Callable[[WindowSpec], Column],
    lookback: int = 1,
    is_incomplete: Column | None = None,
) -> DataFrame:
    """Apply ``lag_func`` within each block, then correct the values at block boundaries.

    A block's first rows are recomputed in a window that adds each block's last ``lookback`` rows.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = df.withColumn("_block", block).select(
        *df.columns,
        lag_func(block_window).alias("_local"),
        lead(lit(True), lookback).over(block_window).isNull().alias("_closes"),
    )
    is_block_start = isnull("_local") if is_incomplete is None else is_incomplete
    cross_block_lag = lag_func(Window.partitionBy(*keys).orderBy(*order_by))
    start_rows = (
        lagged.where(is_block_start | col("_closes"))
        .withColumn(output_col, cross_block_lag)
        .where(is_block_start)
    )
    other_rows = lagged.where(~is_block_start).withColumn(output_col, col("_local"))
    return other_rows.unionByName(start_rows).drop("_local", "_closes")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` per key by ``order_by``, including the current row.

    Each block starts with an extra offset row that holds the total of all preceding blocks.
    """
    with_block = df.withColumns(
        {"_block": block, "_value": value, "_is_own": lit(True)}
    )
    block_totals = with_block.groupBy(*keys, "_block").agg(
        F.sum("_value").alias("_total")
    )
    cumulative = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = block_totals.select(
        *keys, "_block", (cumulative - col("_total")).alias("_value")
    )
    running_total = F.sum("_value").over(
        Window.partitionBy(*keys, "_block").orderBy(order_by)
    )
    summed = with_block.unionByName(offsets, allowMissingColumns=True).withColumn(
        output_col, running_total
    )
    return summed.where("_is_own").select(*df.columns, output_col)


def with_nearest(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` from the candidate with the same key and the nearest ``value_col``.

    Null distances rank last and ties go to the smallest ``output_col``. Keys without candidates
    get null. Both inputs are sorted together rather than joined pairwise, so the cost scales with
    the sum of their sizes.
    """
    candidates = candidates.groupBy(*keys, value_col).agg(
        F.min(output_col).alias(output_col)
    )
    combined = df.unionByName(candidates, allowMissingColumns=True).withColumns(
        {
            "_block": coalesce(block, lit(0)),
            "_option": when(
                isnotnull(output_col) & isnotnull(value_col),
                struct(value_col, output_col),
            ),
        }
    )

    key_window = Window.partitionBy(*keys)
    block_bounds = combined.groupBy(*keys, "_block").agg(
        F.min("_option").alias("_low"),
        F.max("_option").alias("_high"),
        F.min(output_col).alias("_any"),
    )
    preceding = (Window.unboundedPreceding, -1)
    adjacent_bounds = block_bounds.select(
        *keys,
        "_block",
        F.max("_high")
        .over(key_window.orderBy("_block").rowsBetween(*preceding))
        .alias("_below"),
        F.min("_low")
        .over(key_window.orderBy(desc("_block")).rowsBetween(*preceding))
        .alias("_above"),
        F.min("_any").over(key_window).alias("_any"),
    )

    block_window = Window.partitionBy(*keys, "_block")
    with_bounds = combined.join(adjacent_bounds, [*keys, "_block"]).withColumns(
        {
            "_below": coalesce(
                F.max("_option").over(block_window.orderBy(value_col)), "_below"
            ),
            "_above": coalesce(
                F.min("_option").over(block_window.orderBy(desc(value_col))), "_above"
            ),
        }
    )

    def sort_key(bound_col: str) -> Column:
        distance = F.abs(col(bound_col)[value_col] - col(value_col))
        entry = struct(
            distance.alias("distance"), col(bound_col)[output_col].alias("choice")
        )
        return when(distance.isNotNull(), entry)

    nearest = coalesce(least(sort_key("_below"), sort_key("_above"))["choice"], "_any")
    return with_bounds.where(isnull(output_col)).select(
        *df.columns, nearest.alias(output_col)
    )
