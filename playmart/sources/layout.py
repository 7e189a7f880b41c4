"""Read and write Parquet using a table's declared partitioning, bucketing and sort order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, spark_partition_id

from playmart.operators.sizing import repartition_for_write
from playmart.schemas import MIN_BUCKETS, Field, Table
from playmart.sources import files

PARTITION = "part"
# Marker column for DataFrames that are already distributed across their write tasks.
TASK = "_task"
BYTES_PER_BUCKET = 2 * 2**30
MAX_BUCKETS = 2**14
# A key with fewer rows does not justify separate files, regardless of its share of the table.
MIN_HOT_KEY_ROWS = 256
# Above this many files per task, the output files become too small.
MAX_FILES_PER_TASK = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def choose_bucket_count(n_bytes: int) -> int:
    """Choose a power-of-two bucket count so each bucket holds about one task's worth of data."""
    n_buckets = 1 << (n_bytes // BYTES_PER_BUCKET).bit_length()
    return min(max(n_buckets, MIN_BUCKETS), MAX_BUCKETS)


def find_hot_bucket_keys(table: Table, rows: DataFrame) -> tuple[str, ...]:
    """Return the keys whose row count exceeds half the mean bucket size and ``MIN_HOT_KEY_ROWS``.

    There are always fewer than ``2 * table.buckets`` such keys.
    """
    key_counts_df = rows.rollup(table.bucket_key).count().orderBy(desc("count"))
    counts = dict(key_counts_df.limit(2 * table.buckets).collect())
    threshold = max(counts.pop(None, 0) / table.buckets / 2, MIN_HOT_KEY_ROWS)
    return tuple(sorted(key for key, count in counts.items() if count > threshold))


def is_hot_key(table: Table) -> Column:
    """Match rows whose bucket key is a hot key. ``table.hits`` must not be empty."""
    return expr(
        f"{table.bucket_key} IN ({', '.join(map(_quote_sql_string, table.hits))})"
    )


def get_hot_key_table(table: Table) -> Table:
    """Return the table definition for hot-key rows: the same layout, in separate directories."""
    return replace(table, name=f"hit_{table.name}", hits=())


def format_partition_label(value: object) -> str:
    """Format a date or number as it appears in a partition directory name."""
    return _NULL_PARTITION if value is None else str(value)


def parse_partition_label(folder: str) -> str:
    """Extract the partition label from a partition directory path."""
    return folder.rpartition(f"/{PARTITION}=")[2]


def collect_partition_labels(table: Table, rows: DataFrame) -> list[str]:
    """Collect the sorted labels of the partitions of ``table`` that ``rows`` belong to."""
    partitions_df = rows.select(expr(table.partition).alias(PARTITION)).distinct()
    labels = partitions_df.select(col(PARTITION).cast("string")).collect()
    return sorted(format_partition_label(label) for (label,) in labels)


def in_partitions(partition: str, labels: Sequence[str]) -> Column:
    """Match rows for which the SQL expression ``partition`` evaluates to one of ``labels``."""
    label_sql = f"coalesce(CAST({partition} AS STRING), '{_NULL_PARTITION}')"
    return expr(
        f"{label_sql} IN ({', '.join(map(_quote_sql_string, labels))})"
        if labels
        else "false"
    )


def in_months(time_col: str, labels: Sequence[str]) -> Column:
    """Build month range filters for Parquet predicate pushdown. May also match other timestamps."""

    def build_bound(label: str, month_offset: int) -> str:
        date_sql = (
            f"add_months(try_cast({_quote_sql_string(label)} AS DATE), {month_offset})"
        )
        return f"coalesce(try_cast({date_sql} AS TIMESTAMP_NTZ), {time_col})"

    ranges = (
        f"{time_col} >= {build_bound(label, 0)} AND {time_col} <= {build_bound(label, 1)}"
        for label in labels
    )
    return expr(" OR ".join(ranges) or "false")


def list_partition_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the partition directories under ``folder``."""
    names = files.list_names(spark, folder)
    return [f"{folder}/{name}" for name in names if name.startswith(f"{PARTITION}=")]


def skip_write_shuffle(rows: DataFrame) -> DataFrame:
    """Mark ``rows`` to be written by their current tasks, without a partition or bucket shuffle."""
    return rows.withColumn(TASK, spark_partition_id())


def is_clustered_for_write(table: Table, rows: DataFrame) -> bool:
    """Return whether ``skip_write_shuffle`` would stay within ``MAX_FILES_PER_TASK`` on average.

    Applies to tables that are partitioned by month and bucketed.
    """
    targets_df = rows.select(
        spark_partition_id().alias(TASK), expr(table.partition), bucket(table)
    )
    n_files, n_tasks = (
        targets_df.distinct().agg(F.count("*"), count_distinct(TASK)).collect()[0]
    )
    return n_files <= MAX_FILES_PER_TASK * n_tasks


def bucket(table: Table) -> Column:
    """Return the bucket ID that Spark assigns to a row of ``table``."""
    return expr(f"pmod(hash({table.bucket_key}), {table.buckets})")


def write_rows(table: Table, rows: DataFrame, folder: str) -> list[str]:
    """Write ``rows`` to a new directory, matching columns by name, and return the data directories.

    A null in a required column fails the whole write. A very large partition or bucket is
    written by several tasks.
    """
    spark = rows.sparkSession
    skip_shuffle = TASK in rows.columns
    rows = rows.selectExpr(
        *(_build_checked_column_sql(table, field) for field in table.stored_fields)
    )
    partition_columns = [PARTITION] if table.partition else []
    sort_columns = [table.sort_key] if table.sort_key else []
    if table.partition:
        rows = rows.withColumn(PARTITION, expr(table.partition))

    if table.bucket_key:
        if not skip_shuffle:
            rows = repartition_for_write(
                rows.withColumn("_bucket", bucket(table)), *partition_columns, "_bucket"
            )
        writer = rows.drop("_bucket").write.bucketBy(table.buckets, table.bucket_key)
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        catalog_table = f"playmart_{table.name}_{uuid4().hex}"
        writer.sortBy(table.sort_key or table.bucket_key).saveAsTable(
            catalog_table,
            format="parquet",
            partitionBy=partition_columns or None,
            path=folder,
        )
        spark.sql(f"DROP TABLE {catalog_table}")
    else:
        if partition_columns and not skip_shuffle:
            rows = repartition_for_write(rows, *partition_columns)
        if sort_columns:
            rows = rows.sortWithinPartitions(*partition_columns, *sort_columns)
        rows.write.parquet(folder, partitionBy=partition_columns or None)
    return list_partition_folders(spark, folder) if table.partition else [folder]


def _build_checked_column_sql(table: Table, field: Field) -> str:
    value = f"CAST(`{field.name}` AS {field.type})"
    if field.required:
        value = f"coalesce({value}, raise_error('{table.name}.{field.name} must not be null'))"
    return f"{value} AS `{field.name}`"


def get_catalog_table_name(table: Table, folders: Sequence[str]) -> str:
    """Derive a catalog table name by hashing ``folders``, which is safe as they are immutable."""
    return (
        f"playmart_{table.name}_{sha256(' '.join(folders).encode()).hexdigest()[:32]}"
    )


def read_registered(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read ``folders`` with their bucketing metadata, exposing partition labels as ``part``."""
    df = register_table(spark, table, folders)
    return df.select(*table.columns, *[PARTITION] * bool(table.partition))


def register_table(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Register ``folders`` as the partitions of an external table and return its rows.

    Spark reads bucketing metadata only from its catalog. The result has all stored columns, plus
    ``part`` and ``folder_no``, the index in ``folders`` of each row's directory.
    """
    catalog_table = get_catalog_table_name(table, folders)
    bucket_clause = f"CLUSTERED BY ({table.bucket_key}) INTO {table.buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog_table} ({table.ddl}, {PARTITION} string, folder_no int) "
        f"USING parquet PARTITIONED BY ({PARTITION}, folder_no) "
        f"{bucket_clause if table.bucket_key else ''} LOCATION {_quote_sql_string(folders[0])}"
    )
    labels = [
        _quote_sql_string(parse_partition_label(folder) if table.partition else "all")
        for folder in folders
    ]
    partition_specs = " ".join(
        f"PARTITION ({PARTITION} = {labels[i]}, folder_no = {i}) LOCATION {_quote_sql_string(path)}"
        for i, path in enumerate(folders)
    )
    spark.sql(f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {partition_specs}")
    return spark.table(catalog_table)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
