"""Read nested directories of raw JSON files as text records, in one pass and without a shuffle.

A large log file is split into blocks read by separate tasks, none of which knows how many lines
precede its block. Each line therefore starts with only its ``block`` and a ``position`` in it.
Line numbers are computed later, and only for the lines that need one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from playmart.functions.calendar import start_time
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BLOCK_KEY = ["file_path", "block"]


def read_log_files(
    reader: DataFrameReader | DataStreamReader, log_dir: str
) -> DataFrame:
    """Read log lines recursively as ``file_path``, ``delivered_at``, ``block``, ``line_text``."""
    lines_df = reader.text(log_dir, recursiveFileLookup=True)
    return lines_df.select(
        *_file_metadata_columns(),
        expr("_metadata.file_block_start AS block"),
        expr("value AS line_text"),
    )


def list_files(
    reader: DataFrameReader | DataStreamReader, location: str | list[str]
) -> DataFrame:
    """List the files at or under ``location``. Files are opened only if ``content`` is read."""
    return reader.load(
        location, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def read_whole_files(files_df: DataFrame) -> DataFrame:
    """Read each listed file as one row of ``file_path``, ``delivered_at``, ``file_text``."""
    return files_df.select(
        *_file_metadata_columns(), expr("CAST(content AS STRING) AS file_text")
    )


def is_numbered(df: DataFrame) -> bool:
    """Return False for lines from ``read_log_files``; other records need no line numbering."""
    return "block" not in df.columns


def with_positions(df: DataFrame) -> DataFrame:
    """Add an increasing ``position`` to unnumbered lines, in scan or micro-batch order."""
    if is_numbered(df):
        return df
    return df.withColumn("position", monotonically_increasing_id())


def with_line_numbers(df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Convert the positions of a small subset of lines to a 1-based ``line_no`` per file.

    Args:
        all_lines_df: All lines of the files in ``df``. Both DataFrames must come from the same
            materialized rows, because positions are not stable across scans of the raw files.
    """
    return (
        df
        if is_numbered(df)
        else _apply_block_offsets(
            df.join(_compute_block_offsets(all_lines_df), _BLOCK_KEY)
        )
    )


def select_numbered(df: DataFrame, condition: Column) -> DataFrame:
    """Filter by ``condition`` and add ``line_no``. ``df`` must contain all lines of each file."""
    if is_numbered(df):
        return df.where(condition)
    stored_df = materialize(df)
    return _apply_block_offsets(
        lookup_join(
            stored_df.where(condition),
            materialize(_compute_block_offsets(stored_df)),
            _BLOCK_KEY,
        )
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-block offset that converts a position to a line number."""
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("n_lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    return blocks_df.select(
        *_BLOCK_KEY, (last_line_no - col("last_position")).alias("shift")
    )


def _apply_block_offsets(df: DataFrame) -> DataFrame:
    numbered_df = df.withColumn("line_no", expr("position + shift"))
    return numbered_df.drop("block", "position", "shift")


def _file_metadata_columns() -> list[Column]:
    delivered_at = start_time("unix_millis(_metadata.file_modification_time)")
    return [
        expr("_metadata.file_path AS file_path"),
        delivered_at.alias("delivered_at"),
    ]
