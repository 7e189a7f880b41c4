"""Compact the small files created by appends. The caller is responsible for publishing.

Files can be merged if they belong to the same *file group*: the same partition, bucket and
hot-key status. Spark lists the files and packs the small ones in each group into bins of roughly
the target size. The warehouse tracks whole folders, so a large file is also rewritten if it
shares a folder with a small file being compacted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    size,
    when,
)

from playmart.loads.versions import compare_versions
from playmart.operators.joins import lookup_join
from playmart.schemas import Table
from playmart.session import run_concurrently
from playmart.sources import json_files, layout
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import materialize, temporary_intermediates
from playmart.sources.warehouse import StoredTable, Warehouse

TARGET_FILE_BYTES = 128 * 2**20

_PARTITION_COLUMNS = ["side", "label"]
_FILE_GROUP_COLUMNS = [*_PARTITION_COLUMNS, "bucket"]
# Matches a data file's path suffix: table folder, write id, partition and bucket.
_FILE_PATH_PATTERN = (
    rf"(([^/]+)/[0-9a-f]{{32}}(/{layout.PARTITION}=[^/]*)?)/[^/_]*_?(\d*)[^/]*$"
)
_REPORT_SCHEMA = (
    "table_name string, n_rows bigint, n_keys bigint, n_changed bigint, files_before bigint, "
    "files_after bigint"
)


def compact_tables(
    warehouse: Warehouse, tables: Sequence[Table], target_bytes: int
) -> DataFrame:
    """Compact ``tables`` concurrently and verify that no rows changed.

    Returns per table ``n_rows``, ``n_keys`` (0 without a primary key), ``n_changed``,
    ``files_before`` and ``files_after``.
    """
    spark = warehouse.spark

    def compact_and_verify(table: Table) -> tuple:
        before = warehouse.stored(table)
        compact(warehouse, table, target_bytes)
        after = warehouse.stored(table)
        if n_changed := _count_changed_rows(spark, before, after):
            raise RuntimeError(f"compacting {table.name} would change {n_changed} rows")
        key_count_sql = f"count(DISTINCT {table.primary_key or 'NULL'})"
        n_rows, n_keys = (
            after.read(spark).selectExpr("count(*)", key_count_sql).collect()[0]
        )
        file_counts = (
            _list_data_files(spark, stored).count() for stored in (before, after)
        )
        return table.name, n_rows, n_keys, n_changed, *file_counts

    report_rows = run_concurrently(
        spark, *(partial(compact_and_verify, table) for table in tables)
    )
    return create_arrow_dataframe(spark, report_rows, _REPORT_SCHEMA)


@temporary_intermediates()
def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact ``table`` until each file group has at most one file under half of ``target_bytes``.

    Merged rows compress better, so output files may still be small and need another pass. Every
    pass reduces the file count. Files outside the warehouse root are left untouched.
    """
    spark = warehouse.spark
    while folders := _find_fragmented_folders(warehouse, table, target_bytes):
        fragmented = StoredTable(warehouse.stored(table).table, folders)
        bins = materialize(
            _assign_bins(_list_data_files(spark, fragmented), target_bytes)
        )
        n_tasks = bins.select(*_FILE_GROUP_COLUMNS, "bin").distinct().count()
        # Assign a file group's bins to consecutive tasks so that no two share an output file.
        task_id = pmod(
            F.hash(*_FILE_GROUP_COLUMNS).cast("long") + col("bin"), lit(n_tasks)
        ).cast("int")
        file_tasks = bins.select("_file", task_id.alias(layout.TASK))
        rows = fragmented.read(spark, hidden=True)
        assigned_rows = lookup_join(
            rows.withColumn("_file", col("_metadata.file_path")), file_tasks, ["_file"]
        )
        warehouse.replace_folders(
            table, folders, assigned_rows.repartitionById(n_tasks, layout.TASK)
        )


def _list_data_files(spark: SparkSession, stored: StoredTable) -> DataFrame:
    """List each ``_file`` with its ``n_bytes``, file group and warehouse-relative ``folder``."""
    if stored.folders:
        listing = json_files.list_files(spark.read, list(stored.folders))
        files = listing.selectExpr("_metadata.file_path AS _file", "length AS n_bytes")
    else:
        files = create_arrow_dataframe(spark, [], "_file string, n_bytes bigint")
    capture_groups = enumerate(["folder", *_FILE_GROUP_COLUMNS], 1)
    path_columns = {
        name: regexp_extract("_file", _FILE_PATH_PATTERN, index)
        for index, name in capture_groups
    }
    return files.withColumns(
        path_columns if stored.table.partition else path_columns | {"label": lit("")}
    )


def _find_fragmented_folders(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> tuple[str, ...]:
    """Return the folders with small files in partitions where a file group has two or more."""
    prefix = f"{warehouse.root}/"
    stored = warehouse.stored(table)
    managed = StoredTable(
        stored.table, tuple(path for path in stored.folders if path.startswith(prefix))
    )
    small_files = _list_data_files(warehouse.spark, managed).where(
        2 * col("n_bytes") < target_bytes
    )
    partitions = small_files.groupBy(*_PARTITION_COLUMNS).agg(
        collect_set("folder").alias("folders"),
        (count("*") > size(collect_set("bucket"))).alias("is_scattered"),
    )
    folder_rows = partitions.where("is_scattered").select(explode("folders")).collect()
    return tuple(sorted(prefix + unquote(folder) for (folder,) in folder_rows))


def _assign_bins(files: DataFrame, target_bytes: int) -> DataFrame:
    """Assign each file a ``bin`` within its file group. Each large file gets its own bin."""
    weight = when(2 * col("n_bytes") < target_bytes, col("n_bytes")).otherwise(
        target_bytes
    )
    largest_first = Window.partitionBy(*_FILE_GROUP_COLUMNS).orderBy(
        desc("n_bytes"), "_file"
    )
    with_offsets = files.withColumn("start", F.sum(weight).over(largest_first) - weight)
    return with_offsets.withColumn("bin", expr(f"start div {target_bytes}"))


def _count_changed_rows(
    spark: SparkSession, before: StoredTable, after: StoredTable
) -> int:
    """Count rows added or removed between versions. Shared folders are identical and skipped."""
    if before == after:
        return 0
    shared_folders = set(before.folders) & set(after.folders)
    old, new = (
        StoredTable(version.table, tuple(set(version.folders) - shared_folders))
        for version in (before, after)
    )
    counts = compare_versions(
        spark, old, new, [field.name for field in after.table.stored_fields]
    )
    return counts.selectExpr("rows_added + rows_removed").collect()[0][0]
