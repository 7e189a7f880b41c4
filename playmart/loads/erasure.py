"""Apply user erasure requests to a warehouse. The caller is responsible for publishing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from playmart.loads.upkeep import count_rows
from playmart.operators.bags import find_new_rows
from playmart.schemas import ERASED_USERS, Table
from playmart.session import run_concurrently
from playmart.sources.erased import select_erased, owner, exclude_erased
from playmart.sources.layout import collect_partition_labels
from playmart.sources.scratch import materialize, temporary_intermediates
from playmart.sources.warehouse import Warehouse


@temporary_intermediates()
def erase(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the rows of each ``user_id`` in ``requests`` from every table that identifies users.

    The ids are persisted so that later loads and streams exclude these users. A rejected line too
    malformed to attribute to a user has its text redacted, but keeps its location and reason.

    Only affected tables and partitions are rewritten. Returns ``rows_before`` and
    ``rows_erased`` per table. Files from earlier versions remain until the storage retention
    policy removes them.
    """
    all_tables = (stored.table for stored in warehouse.tables.values())
    tables = [table for table in all_tables if owner(table.columns) is not None]
    if not tables:
        raise ValueError(f"no table of {warehouse.root} has a user column")
    requested_ids = requests.where("user_id IS NOT NULL").selectExpr(
        "bigint(user_id) AS erased_id"
    )
    new_ids = materialize(find_new_rows(requested_ids, warehouse.read(ERASED_USERS)))
    if not new_ids.isEmpty():
        warehouse.append(ERASED_USERS, new_ids)

    before = count_rows(warehouse, tables).withColumnRenamed("n_rows", "rows_before")
    run_concurrently(
        warehouse.spark, *(partial(_erase_from, warehouse, table) for table in tables)
    )
    counts = before.join(count_rows(warehouse, tables), "table_name")
    return counts.withColumn("rows_erased", expr("rows_before - n_rows")).drop("n_rows")


def _erase_from(warehouse: Warehouse, table: Table) -> None:
    rows = warehouse.read(table)
    affected, redactions = select_erased(warehouse, rows), {}
    if "line_text" in table.columns:
        has_user_id = owner(table.columns).isNotNull()
        affected = affected.union(rows.where(~has_user_id & isnotnull("line_text")))
        redactions = {"line_text": when(has_user_id, col("line_text"))}

    def read_retained_rows(partitions: list[str] | None = None) -> DataFrame:
        existing = warehouse.read(table, partitions, hidden=True)
        return exclude_erased(warehouse, existing).withColumns(redactions)

    if table.partition:
        if partitions := collect_partition_labels(table, affected):
            warehouse.replace_partitions(
                table, partitions, read_retained_rows(partitions)
            )
    elif not affected.isEmpty():
        warehouse.replace(table, read_retained_rows())
