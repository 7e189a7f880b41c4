"""Top-N selection and deduplication without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, row_number, struct


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on the map side too, so a group's reducer receives at most ``limit``
    rows from each task regardless of the group's size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= limit)


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with their 1-based rank in ``place``, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by ``order_by``, then by the other columns, nulls lowest."""
    return _select_row_per_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's minimum row by ``order_by``, then by the other columns, nulls last."""
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    with_null_flags = df.withColumns(
        {f"_no_{name}": isnull(name) for name in sort_cols}
    )
    nulls_last_order = [
        column for name in sort_cols for column in (f"_no_{name}", name)
    ]
    return _select_row_per_key(with_null_flags, keys, nulls_last_order, F.min).select(
        *df.columns
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def get_latest_rows(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the distinct rows at each key's latest version, including ties.

    Rows with a null key or version are dropped. Rows that differ only in version are deduplicated
    before the shuffle, so only a key's few variants are ranked rather than its full history.
    """
    variant_cols = [name for name in df.columns if name != version_col]
    non_null = df.where(isnotnull(key) & isnotnull(version_col))
    variants = non_null.groupBy(*variant_cols).agg(
        F.max(version_col).alias(version_col)
    )
    rank = F.rank().over(Window.partitionBy(key).orderBy(desc(version_col)))
    return variants.withColumn("_rank", rank).where("_rank = 1").select(*df.columns)
