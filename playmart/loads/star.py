"""Populate the star schema from the warehouse's staging tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playmart.loads.colocated import join_songs
from playmart.operators.bags import union_all
from playmart.operators.numbering import number_rows
from playmart.operators.sizing import SPREAD_BYTES, estimated_bytes
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    MATCHED_COLUMNS,
    PENDING_EVENTS,
    QUARANTINED_SONGPLAYS,
    QUARANTINED_SONGS,
    SONGPLAYS,
    SONGS,
    STAGING,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAITING_PLAYS,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.layout import (
    bucket,
    choose_bucket_count,
    find_hot_bucket_keys,
    in_months,
    skip_write_shuffle,
    is_clustered_for_write,
    collect_partition_labels,
)
from playmart.sources.lineage import reset_lineage
from playmart.sources.scratch import materialize, temporary_intermediates
from playmart.sources.staging import attach_staging
from playmart.sources.warehouse import StoredTable, Warehouse

# Dimensions whose attributes require a lookup join.
LOOKUP_DIMENSIONS = (USERS, SONGS, ARTISTS)

_SOURCE_TABLES = {
    SONGPLAYS: STAGING,
    USERS: (STAGING_EVENTS,),
    SONGS: (STAGING_SONGS,),
    ARTISTS: (STAGING_SONGS,),
    TIME: STAGING,
}

# Keys for fact table metadata in ``Warehouse.notes``.
NEXT_KEY = "next_songplay_id"
HAS_MERGED = "has_merged_plays"
FIRST_STREAMED_KEY = "first_streamed_songplay_id"

# Before key assignment, large fact batches are partitioned into a few groups of whole buckets.
_WRITE_GROUP = "_lot"
# The small files in a write group are coalesced into tasks of about this many rows.
ROWS_PER_WRITER = 2**19


def reset_fact_metadata(warehouse: Warehouse, next_key: int = 0) -> None:
    """Reset the metadata of a fact table that is being replaced."""
    for metadata_key in (HAS_MERGED, FIRST_STREAMED_KEY):
        warehouse.notes.pop(metadata_key, None)
    warehouse.notes[NEXT_KEY] = next_key


def create_bucketed_tables(
    warehouse: Warehouse, tables: Sequence[Table], n_bytes: int
) -> None:
    """Recreate the fact table, the songs table or both, keeping their bucket counts equal.

    A retained fact table determines the count. Otherwise the count grows to fit ``n_bytes`` of
    input, and a retained songs table is rewritten if the count changes.
    """
    buckets = warehouse.stored(SONGPLAYS).table.buckets
    if SONGPLAYS in tables or not warehouse.is_filled(SONGPLAYS):
        buckets = max(
            buckets, warehouse.stored(SONGS).table.buckets, choose_bucket_count(n_bytes)
        )
    for table in (SONGPLAYS, SONGS):
        needs_rebucketing = (
            table in warehouse and warehouse.stored(table).table.buckets != buckets
        )
        if needs_rebucketing and table not in tables and warehouse.is_filled(table):
            warehouse.replace(replace(table, buckets=buckets), warehouse.read(table))
        elif needs_rebucketing or table in tables:
            warehouse.create(replace(table, buckets=buckets))


def split_candidates(
    candidates: DataFrame, like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialize candidate fact rows; return those that satisfy NOT NULL and those that do not.

    Args:
        like: Stored rows of similar size, used as a size estimate. If they are large, the valid
            rows are partitioned into write groups so the fact table write needs no shuffle.
    """
    is_large = like is not None and estimated_bytes(like) > SPREAD_BYTES
    write_group = when(
        SONGPLAYS.is_complete(), bucket(SONGPLAYS) if is_large else 0
    ).otherwise(-1)
    tagged = candidates.withColumn(_WRITE_GROUP, write_group)
    # Sorting plays by song greatly improves compression.
    stored = materialize(
        tagged.sortWithinPartitions(_WRITE_GROUP, "song_id") if is_large else tagged,
        _WRITE_GROUP,
    )
    valid = stored.where(col(_WRITE_GROUP) >= 0)
    remaining = stored.where(col(_WRITE_GROUP) < 0)
    return valid if is_large else valid.drop(_WRITE_GROUP), remaining.drop(
        _WRITE_GROUP, *MATCHED_COLUMNS
    )


def append_songplays(warehouse: Warehouse, stored_rows: DataFrame) -> DataFrame:
    """Append materialized fact rows with the next surrogate keys and return the written rows.

    Any new start times are also added to the time dimension, if it exists.
    """

    def append_times() -> None:
        if warehouse.is_filled(TIME):
            in_same_months = in_months(
                "start_time", collect_partition_labels(SONGPLAYS, stored_rows)
            )
            existing_times = warehouse.read(TIME).where(in_same_months)
            warehouse.append(
                TIME, star.build_time_dimension(stored_rows, existing_times)
            )
        elif TIME in warehouse:
            warehouse.append(TIME, star.build_time_dimension(stored_rows))

    append_plays = partial(_append_with_surrogate_keys, warehouse, stored_rows)
    appended, _ = run_concurrently(warehouse.spark, append_plays, append_times)
    return appended.read(warehouse.spark)


def _append_with_surrogate_keys(
    warehouse: Warehouse, stored_rows: DataFrame
) -> StoredTable:
    """Append fact rows with surrogate keys. The table's first batch determines its hot song keys."""
    table = warehouse.stored(SONGPLAYS).table
    start_key = warehouse.notes.get(NEXT_KEY, 0)

    def initialize_hot_keys() -> None:
        if not warehouse.is_filled(SONGPLAYS):
            warehouse.create(
                replace(table, hits=find_hot_bucket_keys(table, stored_rows))
            )

    def assign_keys() -> tuple[DataFrame, int]:
        scan_by_group = _plan_write_group_scan(stored_rows)
        if scan_by_group is None or not is_clustered_for_write(
            table, scan_by_group(stored_rows)
        ):
            return number_rows(stored_rows, SONGPLAYS.primary_key, start_key)
        numbered, next_key = number_rows(
            stored_rows, SONGPLAYS.primary_key, start_key, scan_by_group
        )
        return skip_write_shuffle(numbered), next_key

    (numbered, next_key), _ = run_concurrently(
        warehouse.spark, assign_keys, initialize_hot_keys
    )
    appended = warehouse.append(SONGPLAYS, numbered)
    warehouse.notes[NEXT_KEY] = next_key
    return appended


def _plan_write_group_scan(
    stored_rows: DataFrame,
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a scan function that limits each task to one write group, or None if there are none."""
    group_counts = (
        stored_rows.groupBy(_WRITE_GROUP).count().collect()
        if _WRITE_GROUP in stored_rows.columns
        else []
    )
    # Use at least two partitions: Spark would run a union of single partitions in one task.
    task_counts = {
        group: max(math.ceil(n_rows / ROWS_PER_WRITER), 2)
        for group, n_rows in group_counts
    }

    def scan_by_group(df: DataFrame) -> DataFrame:
        return union_all(
            df.where(col(_WRITE_GROUP) == group).coalesce(n)
            for group, n in task_counts.items()
        )

    return scan_by_group if task_counts else None


@temporary_intermediates()
def fill_songplays(warehouse: Warehouse, list_waiting: bool = False) -> None:
    """Populate the empty fact table with keys starting at 0, and quarantine NOT NULL violations.

    Args:
        list_waiting: Also store the unmatched plays, so a later load need not repeat the join.
    """
    events, songs = map(warehouse.read, STAGING)
    match_plays = star.candidates_or_waiting if list_waiting else star.fact_candidates
    valid, remaining = split_candidates(
        match_plays(events, songs, *MATCHED_COLUMNS), like=events
    )

    def store_remaining_rows() -> None:
        invalid = remaining
        if list_waiting:
            invalid, unmatched = star.split_off_waiting(remaining)
            warehouse.replace(WAITING_PLAYS, skip_write_shuffle(unmatched))
        warehouse.replace(QUARANTINED_SONGPLAYS, invalid)

    reset_fact_metadata(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: _append_with_surrogate_keys(warehouse, valid),
        store_remaining_rows,
    )


def fill_users(warehouse: Warehouse) -> None:
    """Rebuild the users dimension."""
    warehouse.replace(USERS, star.build_users_dimension(warehouse.read(STAGING_EVENTS)))


def fill_songs(warehouse: Warehouse) -> None:
    """Populate the empty songs dimension and quarantine catalog rows with a missing ID."""
    staged = warehouse.read(STAGING_SONGS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(SONGS, star.build_songs_dimension(staged)),
        lambda: warehouse.replace(
            QUARANTINED_SONGS, staged.where(~SONGS.is_complete())
        ),
    )


def fill_artists(warehouse: Warehouse) -> None:
    """Rebuild the artists dimension."""
    warehouse.replace(
        ARTISTS, star.build_artists_dimension(warehouse.read(STAGING_SONGS))
    )


def get_current_fact(warehouse: Warehouse) -> DataFrame:
    """Return the stored fact rows, or derive them from staging if the table is not populated."""
    if warehouse.is_filled(SONGPLAYS):
        return warehouse.read(SONGPLAYS)
    return star.fact_rows(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))


def build_wide_fact(warehouse: Warehouse) -> DataFrame:
    """Join the ``get_current_fact`` rows to the stored dimensions without shuffling the fact side."""
    users, songs, artists = map(warehouse.read, LOOKUP_DIMENSIONS)
    if warehouse.is_filled(SONGPLAYS):
        select_song_attributes = partial(star.attributes, SONGS)
        plays = join_songs(
            warehouse,
            lambda fact: fact.select(*star.WIDE_PLAY_COLUMNS),
            select_song_attributes,
        )
        enriched = star.with_attributes(plays, ARTISTS, artists)
    else:
        enriched = star.build_enriched_fact_rows(
            *map(warehouse.read, STAGING), songs, artists
        )
    return star.build_wide_rows(enriched, users)


def rebuild_time(warehouse: Warehouse) -> None:
    """Rebuild the time dimension."""
    warehouse.replace(TIME, star.build_time_dimension(get_current_fact(warehouse)))


_DIMENSION_BUILDERS = {USERS: fill_users, SONGS: fill_songs, ARTISTS: fill_artists}


def rebuild_tables(
    warehouse: Warehouse, *tables: Table, list_waiting: bool = False
) -> None:
    """Rebuild the given star schema tables concurrently.

    The time dimension depends on the fact table, so it is built last. An existing time dimension
    is rebuilt whenever the fact table is.
    """
    for table in tables:
        reset_lineage(warehouse, table)
    if SONGPLAYS in tables and USERS in tables:
        warehouse.drop(PENDING_EVENTS)
    if bucketed := [table for table in tables if table.bucket_key]:
        n_bytes = max(estimated_bytes(warehouse.read(source)) for source in STAGING)
        create_bucketed_tables(warehouse, bucketed, n_bytes)
    builders = {
        **_DIMENSION_BUILDERS,
        SONGPLAYS: partial(fill_songplays, list_waiting=list_waiting),
    }
    independent_tasks = [
        partial(builders[table], warehouse) for table in tables if table != TIME
    ]
    run_concurrently(warehouse.spark, *independent_tasks)
    if TIME in tables or (SONGPLAYS in tables and TIME in warehouse):
        rebuild_time(warehouse)


def rebuild_and_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *tables: Table
) -> Warehouse:
    """Rebuild ``tables`` from the data folder's staging tables and publish them."""
    warehouse = Warehouse(spark, warehouse_dir)
    attach_staging(warehouse, data_dir, *_get_source_tables(tables), anew=True)
    rebuild_tables(warehouse, *tables)
    warehouse.publish()
    return warehouse


def build_missing_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *tables: Table,
    list_waiting: bool = False,
) -> Warehouse:
    """Build and publish any of ``tables`` that have not been populated yet.

    Args:
        list_waiting: If the fact table is built, also store the plays with no matching song.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    attach_staging(warehouse, data_dir, *_get_source_tables(tables))
    missing = [table for table in tables if not warehouse.is_filled(table)]
    rebuild_tables(warehouse, *missing, list_waiting=list_waiting)
    warehouse.publish()
    return warehouse


def get_dependent_dimensions(staging_tables: Sequence[Table]) -> list[Table]:
    """Return the lookup dimensions that depend on any of ``staging_tables``."""
    return [
        table
        for table in LOOKUP_DIMENSIONS
        if set(_SOURCE_TABLES[table]) & set(staging_tables)
    ]


def _get_source_tables(tables: Sequence[Table]) -> list[Table]:
    return [
        source
        for source in STAGING
        if any(source in _SOURCE_TABLES[table] for table in tables)
    ]
