"""Table profiling with exact column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    isnull,
    octet_length,
    struct,
    when,
)

from playmart.operators.joins import lookup_join
from playmart.schemas import Field, Table
from playmart.sources.literals import create_arrow_dataframe

# Cast each value to a lossless type so that large ids stay distinct.
_VALUE_FIELD_TYPES = {"text": "string", "whole": "bigint", "real": "double"}
_VALUE_FIELD_BY_TYPE = {
    "string": "text",
    "int": "whole",
    "bigint": "whole",
    "double": "real",
}


def profile_table(table: Table, df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus string length or numeric range.

    The table is scanned once. Counts are partially aggregated by column and value before shuffling.
    """
    cells = array(
        *(_build_cell_struct(i, field) for i, field in enumerate(table.fields))
    )
    value_counts = (
        df.select(inline(cells)).groupBy("column_no", *_VALUE_FIELD_TYPES).count()
    )

    numeric_value = coalesce(col("whole").cast("double"), "real")
    is_null = isnull("text") & numeric_value.isNull()
    statistics = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_null, col("count"))).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        F.sum(when(col("text") == "", col("count"))).alias("n_empty"),
        F.max(octet_length("text")).alias("max_bytes"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    column_metadata = create_arrow_dataframe(
        df.sparkSession,
        [
            (i, table.name, field.name, field.type)
            for i, field in enumerate(table.fields)
        ],
        "column_no int, table_name string, column_name string, type string",
    )
    return (
        column_metadata.join(statistics, "column_no", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct", "n_empty"])
        .withColumn("n_empty", when(col("type") == "string", col("n_empty")))
        .drop("column_no", "type")
    )


def measure_key_skew(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure the skew of ``df`` for each candidate distribution key. Null counts as a value.

    Above ``max_even_buckets``, the most frequent value alone exceeds the average bucket size.
    """
    key_name = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    value_counts = df.groupingSets([[key] for key in keys], *keys).agg(
        key_name.alias("key_name"), count("*").alias("n")
    )
    return value_counts.groupBy("key_name").agg(
        count("*").alias("n_values"),
        F.max("n").alias("top_rows"),
        expr("max(n) / sum(n) AS top_share"),
        expr("sum(n) div max(n) AS max_even_buckets"),
    )


def count_column_changes(
    existing: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Count values per column that ``updates`` (one row per key) would change, fill or nullify."""
    incoming = updates.select(key, struct(*updates.columns).alias("new"))
    diff_exprs = ", ".join(
        f"'{name}', {name} != new.{name}, {name} IS NULL, new.{name} IS NULL"
        for name in updates.columns
        if name != key
    )
    diffs = lookup_join(existing, incoming, [key]).selectExpr(
        f"stack({len(updates.columns) - 1}, {diff_exprs}) AS (column_name, differs, was_null, is_null)"
    )
    return diffs.groupBy("column_name").agg(
        count("*").alias("n_replaced_rows"),
        count_if("differs").alias("n_changed"),
        expr("count_if(was_null AND NOT is_null) AS n_filled"),
        expr("count_if(is_null AND NOT was_null) AS n_erased"),
    )


def _build_cell_struct(column_no: int, field: Field) -> Column:
    value_field = _VALUE_FIELD_BY_TYPE[field.type]
    cast_exprs = [
        f"CAST({field.name if name == value_field else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in _VALUE_FIELD_TYPES.items()
    ]
    return expr(f"struct({column_no} AS column_no, {', '.join(cast_exprs)})")
