"""Row-level comparison of two stored versions of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.operators.bags import compare_rows, compare_tagged_rows, union_all
from playmart.sources import layout
from playmart.sources.warehouse import StoredTable

# Partitions are compared in at most this many scans, each with one task per bucket.
MAX_SCANS = 32


def compare_versions(
    spark: SparkSession, before: StoredTable, after: StoredTable, columns: Sequence[str]
) -> DataFrame:
    """Compare two table versions on ``columns``, returning the same counts as ``compare_rows``.

    The versions must not share folders, and ``columns`` must include the partitioning and
    bucketing columns. Equal rows are then co-located, so versions with the same layout are
    compared bucket by bucket and only rows with hot keys are shuffled.
    """
    before_df, after_df = (
        version.read(spark, hidden=True).select(*columns) for version in (before, after)
    )
    hot_keys = tuple(sorted({*before.table.hits, *after.table.hits}))
    table = replace(after.table, hits=hot_keys)
    has_same_layout = table.bucket_key and table == replace(before.table, hits=hot_keys)
    if not (has_same_layout and before.folders and after.folders):
        return compare_rows(before_df, after_df)

    combined = layout.register_table(spark, table, (*before.folders, *after.folders))
    hot_key_counts = []
    if hot_keys:
        hot_key_counts.append(
            compare_rows(
                *(df.where(layout.is_hot_key(table)) for df in (before_df, after_df))
            )
        )
        combined = combined.where(~layout.is_hot_key(table).eqNullSafe(True))
    partitions = (
        sorted({*before.partitions, *after.partitions}) if table.partition else []
    )
    batches = [partitions[i::MAX_SCANS] for i in range(min(len(partitions), MAX_SCANS))]
    scans = [
        combined.where(col(layout.PARTITION).isin(batch)) for batch in batches
    ] or [combined]
    is_new = expr(f"int(folder_no >= {len(before.folders)}) AS _new")
    counts = union_all(
        [
            *hot_key_counts,
            *(compare_tagged_rows(scan.select(*columns, is_new)) for scan in scans),
        ]
    )
    return counts.select(*(F.sum(name).alias(name) for name in counts.columns))
