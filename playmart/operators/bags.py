"""Multiset (bag) operations on DataFrames, where duplicate rows are significant."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.operators.sizing import apply_per_key
from playmart.sources.literals import create_arrow_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(named_dfs: Sequence[tuple[str, DataFrame]], ddl: str) -> DataFrame:
    """Union named DataFrames by position into schema ``ddl``, prepending a ``table_name`` column.

    Each table also gets a placeholder row of nulls so empty tables appear in later aggregations.
    """
    spark = named_dfs[0][1].sparkSession
    n_columns = len(named_dfs[0][1].columns)
    null_rows = [(name, *[None] * n_columns) for name in dict(named_dfs)]
    tagged_dfs = (df.selectExpr(f"'{name}'", "*") for name, df in named_dfs)
    return reduce(
        DataFrame.union,
        tagged_dfs,
        create_arrow_dataframe(spark, null_rows, f"table_name string, {ddl}"),
    )


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, using null-safe equality.

    This takes one shuffle where ``subtract`` takes three. Duplicates are combined map-side or,
    if ``partition_by`` is given, after the shuffle in tasks of bounded size.
    """

    def filter_new_rows(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*incoming.columns)
        return (
            grouped.agg(F.max("_seen").alias("_seen")).where("NOT _seen").drop("_seen")
        )

    tagged_existing = existing.selectExpr(*incoming.columns, "true AS _seen")
    combined = incoming.selectExpr("*", "false AS _seen").union(tagged_existing)
    return (
        apply_per_key(combined, partition_by, filter_new_rows)
        if partition_by
        else filter_new_rows(combined)
    )


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows before, after, added and removed. Duplicates are matched one-to-one."""
    tagged = before.withColumn("_new", lit(0)).unionByName(
        after.withColumn("_new", lit(1))
    )
    return compare_tagged_rows(tagged)


def compare_tagged_rows(tagged: DataFrame) -> DataFrame:
    """Compute ``compare_rows`` counts from one DataFrame tagged by ``_new`` (0 before, 1 after)."""
    row_counts = tagged.groupBy(*tagged.drop("_new").columns).agg(
        F.sum(1 - col("_new")).alias("_before"), F.sum("_new").alias("_after")
    )
    metrics = {
        "rows_before": "_before",
        "rows_after": "_after",
        "rows_added": "greatest(_after - _before, 0)",
        "rows_removed": "greatest(_before - _after, 0)",
    }
    return row_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )
