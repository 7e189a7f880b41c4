"""Read the staging tables from a data directory.

A data directory holds one Parquet file or directory per table, such as ``staging_events.parquet``.
A warehouse that has published the table can also be used as the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playmart.schemas import ERASED_USERS, STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sources import files
from playmart.sources.erased import exclude_erased
from playmart.sources.lineage import LOAD_METADATA_TABLES, reset_lineage
from playmart.sources.warehouse import StoredTable, Warehouse

MAX_BYTES_PER_BATCH = 256 * 2**30

# By default, a stream ignores files a week older than its newest, which could skip restored files.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path of ``table`` in ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` with its declared schema."""
    path = table_path(data_dir, table)
    if files.exists(spark, path):
        return StoredTable(table, (path,)).read(spark)
    return _create_staging_warehouse(spark, data_dir, table).read(table)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged app events."""
    return read_table(spark, data_dir, STAGING_EVENTS)


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged song catalog."""
    return read_table(spark, data_dir, STAGING_SONGS)


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged events and songs."""
    return read_events(spark, data_dir), read_songs(spark, data_dir)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that splits a backlog across several micro-batches."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    )


def read_parquet_stream(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream ``table`` from a single Parquet file or a directory that receives new files."""
    parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    # The file source accepts a single file only as a glob pattern, hence the braces.
    stream_df = (
        create_stream_reader(spark)
        .schema(table.ddl)
        .parquet(f"{parent_dir}/{{{name}}}")
    )
    return stream_df.selectExpr(*table.columns)


def read_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged app events in ``data_dir`` as a stream."""
    return read_parquet_stream(
        spark, table_path(data_dir, STAGING_EVENTS), STAGING_EVENTS
    )


def attach_staging(
    warehouse: Warehouse, data_dir: str, *tables: Table, anew: bool = False
) -> None:
    """Attach ``tables`` from ``data_dir`` to the warehouse without copying their data.

    Tables that are already populated are skipped unless ``anew`` is set. Attaching a table drops
    its existing metadata on loaded and rejected files and, if the source is another warehouse,
    inherits that warehouse's. If users have been erased, the events are copied without them.
    """
    spark = warehouse.spark
    for table in tables:
        if warehouse.is_filled(table) and not anew:
            continue
        path = table_path(data_dir, table)
        if files.exists(spark, path):
            paths_by_table = {table: [path]}
        elif (
            table in warehouse and not anew and table not in Warehouse(spark, data_dir)
        ):
            continue
        elif (
            source := _create_staging_warehouse(spark, data_dir, table)
        ).root == warehouse.root:
            continue
        else:
            paths_by_table = {
                t: source.stored(t).folders
                for t in (table, *LOAD_METADATA_TABLES[table])
            }

        reset_lineage(warehouse, table)
        for source_table, paths in paths_by_table.items():
            warehouse.create(source_table, paths)
        if table == STAGING_EVENTS and warehouse.is_filled(ERASED_USERS):
            warehouse.replace(
                table, exclude_erased(warehouse, warehouse.read(table, hidden=True))
            )


def _create_staging_warehouse(
    spark: SparkSession, data_dir: str, table: Table
) -> Warehouse:
    warehouse = Warehouse(spark, data_dir)
    if table not in warehouse:
        raise FileNotFoundError(f"{data_dir} holds no table {table.name}")
    return warehouse
