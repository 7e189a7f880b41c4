"""Warehouse maintenance: reset, describe and count tables, and find unused folders."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from playmart.loads.star import reset_fact_metadata
from playmart.operators.bags import stack_tables
from playmart.schemas import (
    REJECT_TABLES,
    MIN_BUCKETS,
    STAGING,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    Table,
)
from playmart.sources import files, layout
from playmart.sources.lineage import reset_lineage
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse

LAST_LOAD = "last_load"

# Write folders are named by UUID. Anything else under the root is not managed by the warehouse.
_WRITE_FOLDER_PATTERN = re.compile(r"/[0-9a-f]{32}$")

# Staging tables have no primary key, so their distinct counts use these ID columns.
_COUNTED_KEYS = {STAGING_EVENTS: "userid", STAGING_SONGS: "song_id"}


def reset(warehouse: Warehouse, buckets: int = MIN_BUCKETS) -> None:
    """Drop and recreate the staging and star schema tables, clearing load metadata and lineage."""
    reset_fact_metadata(warehouse)
    warehouse.notes.pop(LAST_LOAD, None)
    for table in (*STAGING, *STAR):
        reset_lineage(warehouse, table)
        warehouse.create(replace(table, buckets=buckets))


def compute_table_counts(
    warehouse: Warehouse, tables: Sequence[Table], kept_out_as: str = "n_quarantined"
) -> DataFrame:
    """Count rows (``n_rows``), distinct keys (``n_keys``) and rejected rows for each table."""
    named_dfs = []
    for table in tables:
        named_dfs.append(
            (table.name, warehouse.read(table).select(lit(True), *_split_key(table)))
        )
        if table in REJECT_TABLES:
            rejected = warehouse.read(REJECT_TABLES[table])
            named_dfs.append((table.name, rejected.selectExpr("false", "NULL", "NULL")))
    combined = stack_tables(named_dfs, "is_kept boolean, number bigint, text string")
    return combined.groupBy("table_name").agg(
        count_if("is_kept").alias("n_rows"),
        count_distinct("number", "text").alias("n_keys"),
        count_if(~col("is_kept")).alias(kept_out_as),
    )


def _split_key(table: Table) -> tuple[Column, Column]:
    """Return the key as (numeric, string) columns to avoid shuffling numeric keys as strings."""
    key = table.primary_key or _COUNTED_KEYS[table]
    key_type = next(field.type for field in table.fields if field.name == key)
    if key_type == "string":
        return lit(0), col(key)
    epoch_seconds = f"CAST({key} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)"
    return expr(epoch_seconds if key_type == "timestamp_ntz" else key), lit("")


def count_rows(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return ``n_rows`` for each table without reading any columns."""
    named_dfs = [
        (table.name, warehouse.read(table).selectExpr("true")) for table in tables
    ]
    combined = stack_tables(named_dfs, "is_row boolean")
    return combined.groupBy("table_name").agg(count("is_row").alias("n_rows"))


def describe_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each table's stored metadata (column count, primary key, layout) and row count."""
    table_defs = [warehouse.tables[table.name].table for table in tables]
    metadata = create_arrow_dataframe(
        warehouse.spark,
        [
            (t.name, len(t.fields), t.primary_key, t.distribution, t.sort_key)
            for t in table_defs
        ],
        "table_name string, n_columns int, primary_key string, distribution string, "
        "sort_key string",
    )
    return metadata.join(count_rows(warehouse, tables), "table_name")


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """List the data folders that this warehouse version does not reference.

    They hold earlier versions and incomplete writes. Deletion is left to the storage retention
    policy, which can determine when no reader or load still needs them.
    """
    spark, root = warehouse.spark, warehouse.root
    referenced = {
        folder
        for stored_table in warehouse.tables.values()
        for folder in stored_table.folders
    }
    partition_roots = {
        folder.rpartition(f"/{layout.PARTITION}=")[0] for folder in referenced
    }
    table_dirs = [
        f"{root}/{name}" for name in files.list_names(spark, root) if name[0] != "_"
    ]
    write_dirs = [
        f"{table_dir}/{name}"
        for table_dir in table_dirs
        for name in files.list_names(spark, table_dir)
    ]
    return [
        folder
        for write_dir in write_dirs
        if _WRITE_FOLDER_PATTERN.search(write_dir)
        for folder in (
            layout.list_partition_folders(spark, write_dir)
            if write_dir in partition_roots
            else [write_dir]
        )
        if folder not in referenced
    ]
