"""Entry points for the load jobs.

Each job reads a data folder, publishes its tables to the warehouse at ``warehouse_dir`` (by
default a new one in the shared checkpoint folder) and returns rows read back from there. If a
required table is missing, the job first builds it from the data folder's staged history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from playmart.loads import (
    backlog,
    colocated,
    compaction,
    daily_summary,
    erasure,
    incremental,
    nested,
    refresh,
    retraction,
    staging,
    time_range,
    upkeep,
)
from playmart.loads.initial import BAD_LINE_LIMIT, LoadRun
from playmart.loads.star import (
    LOOKUP_DIMENSIONS,
    build_missing_tables,
    rebuild_and_publish,
    build_wide_fact,
)
from playmart.operators.numbering import number_in_order
from playmart.plans import history, star, updates
from playmart.schemas import (
    ARTISTS,
    MIN_BUCKETS,
    PLAY_COLUMNS,
    SONGPLAYS,
    SONGPLAYS_BY_DAY,
    SONGS,
    STAGING,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    TIME,
    USERS,
    Table,
)
from playmart.sources.delivery import Delivery
from playmart.sources.erased import exclude_erased
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.results import publish_table
from playmart.sources.scratch import temporary_intermediates
from playmart.sources.staging import attach_staging, read_events, read_staging
from playmart.sources.warehouse import Warehouse


def reset_warehouse(
    spark: SparkSession, warehouse_dir: str, buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Recreate the seven staging and star tables empty and describe them. Others are unchanged."""
    warehouse = Warehouse(spark, warehouse_dir)
    upkeep.reset(warehouse, buckets)
    warehouse.publish()
    return upkeep.describe_tables(Warehouse(spark, warehouse_dir), (*STAGING, *STAR))


def describe_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the columns, key, layout and row count of every published table."""
    warehouse = Warehouse.existing(spark, warehouse_dir)
    return upkeep.describe_tables(
        warehouse, [stored.table for stored in warehouse.tables.values()]
    )


def compact_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Compact the small files created by appends, preserving rows, keys and layout.

    Files under half of ``target_file_bytes`` count as small. ``tables`` defaults to all tables.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    if unknown_tables := set(tables) - warehouse.tables.keys():
        raise ValueError(f"{warehouse_dir} has no table {min(unknown_tables)}")
    selected = [
        warehouse.tables[name].table
        for name in dict.fromkeys(tables) or warehouse.tables
    ]
    report = compaction.compact_tables(warehouse, selected, target_file_bytes)
    warehouse.publish()
    return report


def unused_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the data folders that no published table references. Nothing is deleted."""
    folders = upkeep.find_unused_folders(Warehouse.existing(spark, warehouse_dir))
    return create_arrow_dataframe(spark, zip(folders), "folder string")


def erase_users(spark: SparkSession, warehouse_dir: str, requests: str) -> DataFrame:
    """Delete the users listed in a Parquet table of ``user_id`` values from all published tables."""
    warehouse = Warehouse.existing(spark, warehouse_dir)
    report = erasure.erase(warehouse, spark.read.parquet(requests))
    warehouse.publish()
    return report


def catch_up_deliveries(
    spark: SparkSession, warehouse_dir: str, deliveries: Sequence[str]
) -> DataFrame:
    """Apply a backlog of deliveries in order, retaining unmatched plays for late-arriving songs.

    Returns the row counts of the star schema tables and the unmatched plays after each delivery.
    Previously loaded files are skipped, so reruns are idempotent.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    return backlog.process_backlog(
        warehouse, [Delivery.at(spark, folder) for folder in deliveries]
    )


def retract_delivery(spark: SparkSession, warehouse_dir: str, day: date) -> DataFrame:
    """Retract the files delivered on ``day`` from an initial load, preserving the remaining keys."""
    warehouse = Warehouse.existing(spark, warehouse_dir)
    report = retraction.retract(warehouse, day)
    warehouse.publish()
    return report


def initial_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bad_line_limit: int = BAD_LINE_LIMIT,
    logs: str | None = None,
    path_list: str | None = None,
    songs: str | None = None,
) -> DataFrame:
    """Load a raw delivery into staging and the star schema, publishing all seven tables atomically.

    An interrupted load resumes from the first unfinished table when rerun. ``logs``,
    ``path_list`` and ``songs`` point to parts of the delivery located outside ``data_dir``.
    """
    delivery = Delivery.at(spark, data_dir, logs, path_list, songs)
    return (
        LoadRun(delivery, warehouse_dir, bad_line_limit=bad_line_limit).run().counts()
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bad_line_limit: int = BAD_LINE_LIMIT,
) -> DataFrame:
    """Resume an interrupted ``initial_load`` and report which run completed each table."""
    delivery = Delivery.at(spark, data_dir)
    return LoadRun(delivery, warehouse_dir, bad_line_limit=bad_line_limit).run().steps()


def load_staging_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    bad_line_limit: int = BAD_LINE_LIMIT,
) -> DataFrame:
    """Stage the event logs and return the valid rows. Too many invalid lines block publishing."""
    load = LoadRun(
        Delivery.at(spark, data_dir), warehouse_dir, [STAGING_EVENTS], bad_line_limit
    )
    return load.run().progress.read(STAGING_EVENTS)


def load_staging_songs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the song files and return the valid rows. Any invalid file blocks publishing."""
    load = LoadRun(Delivery.at(spark, data_dir), warehouse_dir, [STAGING_SONGS])
    return load.run().progress.read(STAGING_SONGS)


@temporary_intermediates()
def load_nested_fields(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    event_fields: Sequence[str] = nested.EVENT_FIELDS,
    song_fields: Sequence[str] = nested.SONG_FIELDS,
) -> DataFrame:
    """Load fields from nested JSON objects and arrays, each declared as 'NAME TYPE PATH'."""
    warehouse = Warehouse(spark, warehouse_dir)
    rows = nested.load_fields(
        warehouse, Delivery.at(spark, data_dir), event_fields, song_fields
    )
    warehouse.publish()
    return rows


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from staging, publish it atomically and return the row counts."""
    return upkeep.compute_table_counts(
        rebuild_and_publish(spark, data_dir, warehouse_dir, *STAR), STAR
    )


def songplays_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table: plays joined to songs on title and artist, with a surrogate key."""
    return rebuild_and_publish(spark, data_dir, warehouse_dir, SONGPLAYS).read(
        SONGPLAYS
    )


def users_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the users dimension from each user's latest event, if that event is a play."""
    return rebuild_and_publish(spark, data_dir, warehouse_dir, USERS).read(USERS)


def songs_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the songs dimension from the catalog rows that have both a song ID and an artist ID."""
    return rebuild_and_publish(spark, data_dir, warehouse_dir, SONGS).read(SONGS)


def artists_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the artists dimension from the songs in each artist's latest release year."""
    return rebuild_and_publish(spark, data_dir, warehouse_dir, ARTISTS).read(ARTISTS)


def time_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the time dimension: calendar attributes for every start time in the fact table."""
    return rebuild_and_publish(spark, data_dir, warehouse_dir, TIME).read(TIME)


def full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from history plus a delivery, and count added and removed rows."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, *STAR)
    report = refresh.refresh(warehouse, Delivery.at(spark, data_dir))
    warehouse.publish()
    return report


def incremental_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply a delivery to the star schema with upserts and appends, and return change counts."""
    warehouse = build_missing_tables(
        spark, data_dir, warehouse_dir, *STAR, list_waiting=True
    )
    report = incremental.apply_delivery(warehouse, Delivery.at(spark, data_dir))
    warehouse.publish()
    return report


def upsert_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert users from their latest delivered play, unless the existing row is newer."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, USERS)
    required_columns = [
        "page",
        "ts",
        "userid",
        "firstname",
        "lastname",
        "gender",
        "level",
    ]
    events = staging.validate_events(
        warehouse, Delivery.at(spark, data_dir), required_columns
    )
    return _upsert_with_actions(warehouse, USERS, star.get_latest_plays(events))


def upsert_songs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each song's latest record into the dimension and the catalog used to match plays."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, SONGS)
    records = incremental.upsert_staged_songs(warehouse, Delivery.at(spark, data_dir))
    return _upsert_with_actions(
        warehouse, SONGS, updates.deduplicate_delivered_songs(records)
    )


def upsert_artists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert artists from their latest delivered song by year, unless the stored year is later."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, ARTISTS)
    records = staging.validate_songs(warehouse, Delivery.at(spark, data_dir))
    return _upsert_with_actions(
        warehouse, ARTISTS, updates.deduplicate_delivered_artists(records)
    )


@temporary_intermediates()
def merge_songplays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append and return delivered plays missing from the fact table, continuing its key sequence."""
    warehouse = build_missing_tables(
        spark, data_dir, warehouse_dir, SONGPLAYS, list_waiting=True
    )
    appended = incremental.merge_delivery(warehouse, Delivery.at(spark, data_dir))
    warehouse.publish()
    return appended


@temporary_intermediates()
def backfill_late_songs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return the fact rows for past plays that match late-arriving songs."""
    warehouse = build_missing_tables(
        spark, data_dir, warehouse_dir, SONGPLAYS, list_waiting=True
    )
    incremental.upsert_staged_songs(warehouse, Delivery.at(spark, data_dir))
    backfilled = incremental.backfill(warehouse)
    warehouse.publish()
    return backfilled.select(*PLAY_COLUMNS)


@temporary_intermediates()
def restate_late_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the stored daily summary and return the days that changed."""
    warehouse = Warehouse(spark, warehouse_dir)
    if daily_summary.DAILY_SUMMARY not in warehouse:
        attach_staging(warehouse, data_dir, STAGING_EVENTS)
        daily_summary.build_summary(warehouse, warehouse.read(STAGING_EVENTS))
        warehouse.publish()
    required_columns = ["page", *daily_summary.SUMMARISED_PLAYS.columns]
    events = staging.validate_events(
        warehouse, Delivery.at(spark, data_dir), required_columns
    )
    changes = daily_summary.restate_summary(warehouse, events)
    warehouse.publish()
    return changes


@temporary_intermediates()
def user_level_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each user's level history, with one version per free or paid period (SCD Type 2)."""
    versions = history.build_level_history(read_events(spark, data_dir))
    return publish_table("user_level_history", versions, warehouse_dir)


def users_latest_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a users dimension with exactly one row per listener, based on their latest play."""
    return star.get_latest_plays(read_events(spark, data_dir)).withColumnRenamed(
        "as_of", "last_play_ts"
    )


def songplay_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with deterministic, consecutive surrogate keys in time order."""
    fact = star.fact_rows(*read_staging(spark, data_dir))
    return number_in_order(fact, PLAY_COLUMNS, SONGPLAYS.primary_key)


def colocated_song_join(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute listening time per song from the co-bucketed fact and songs tables."""
    return colocated.compute_listening_time(
        build_missing_tables(spark, data_dir, warehouse_dir, SONGPLAYS, SONGS)
    )


def plays_in_time_range(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = datetime(2024, 12, 28, 18),
    end: datetime = datetime(2025, 1, 4, 6),
) -> DataFrame:
    """Read the fact rows in a time range without a full table scan.

    If the warehouse has no fact table, the rows are first written to a day-partitioned table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = SONGPLAYS if warehouse.is_filled(SONGPLAYS) else SONGPLAYS_BY_DAY
    if table not in warehouse:
        plays = star.fact_rows(*read_staging(spark, data_dir))
        warehouse.replace(table, exclude_erased(warehouse, plays))
        warehouse.publish()
    return time_range.read_plays_between(warehouse, table, start, end)


@temporary_intermediates()
def songplays_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of plays and their dimensions, with exactly one row per play."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, *LOOKUP_DIMENSIONS)
    return publish_table("songplays_wide", build_wide_fact(warehouse), warehouse.root)


def star_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    by: Sequence[str] = ("release_year", "gender", "weekday", "level"),
) -> DataFrame:
    """Count plays and distinct listeners, grouped by any columns of ``songplays_wide``."""
    grouped = build_wide_fact(
        build_missing_tables(spark, data_dir, warehouse_dir, *LOOKUP_DIMENSIONS)
    ).groupBy(*by)
    return grouped.agg(
        count("*").alias("n_plays"), count_distinct("user_id").alias("n_listeners")
    )


def _upsert_with_actions(
    warehouse: Warehouse, table: Table, changes: DataFrame
) -> DataFrame:
    applied = incremental.upsert(warehouse, table, changes)
    warehouse.publish()
    return incremental.with_actions(warehouse, table, applied)
