"""Suppress erased users in data that reaches the warehouse after their erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, regexp_extract, when

from playmart.operators.joins import lookup_join
from playmart.schemas import ERASED_USERS, STAGING_EVENTS
from playmart.sources.warehouse import Warehouse

_USER_ID_PATTERN = r'(?i)"user_?id"\s*:\s*"?(-?[0-9][0-9.e+]*)'


def owner(columns: Sequence[str]) -> Column | None:
    """Return a row's user ID from its user column or raw line, or None if it has neither."""
    for name in ("user_id", "userid"):
        if name in columns:
            return col(name)
    if "line_text" not in columns:
        return None
    return (
        regexp_extract("line_text", _USER_ID_PATTERN, 1)
        .try_cast("decimal(20)")
        .try_cast("long")
    )


def exclude_erased(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Drop the rows that belong to erased users. Rows without a user ID are kept."""
    if owner(df.columns) is None or not warehouse.is_filled(ERASED_USERS):
        return df
    return _join_erased_users(warehouse, df, "left_anti").select(*df.columns)


def select_erased(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return the rows that belong to erased users."""
    return _join_erased_users(warehouse, df, "left_semi").select(*df.columns)


def redact_erased(warehouse: Warehouse, parsed_df: DataFrame) -> DataFrame:
    """Replace the parsed log lines of erased users with blank records, preserving positions."""
    if not warehouse.is_filled(ERASED_USERS):
        return parsed_df
    is_retained = isnull("_is_erased")
    payload_columns = {*STAGING_EVENTS.columns, "line_text"}.intersection(
        parsed_df.columns
    )
    redactions = {name: when(is_retained, col(name)) for name in payload_columns}
    redactions["reason"] = when(is_retained, col("reason")).otherwise("blank")
    return (
        _join_erased_users(warehouse, parsed_df, "left")
        .withColumns(redactions)
        .select(*parsed_df.columns)
    )


def _join_erased_users(warehouse: Warehouse, df: DataFrame, how: str) -> DataFrame:
    erased_df = warehouse.read(ERASED_USERS).withColumn("_is_erased", lit(True))
    return lookup_join(
        df.withColumn("erased_id", owner(df.columns)), erased_df, ["erased_id"], how
    )
