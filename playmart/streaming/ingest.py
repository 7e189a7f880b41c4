"""Micro-batch handlers for ingestion: staging, deduplication and joining late-arriving songs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from playmart.functions.calendar import start_time, utc_date_sql
from playmart.loads.staging import append_events, leaving_pending, exclude_listed_files
from playmart.operators.bags import find_new_rows
from playmart.operators.joins import lookup_join, prefilter_by_keys
from playmart.operators.sizing import apply_per_key
from playmart.plans.plays import (
    SESSION_KEY,
    TRACK_KEY,
    key_by_track,
    filter_not_null,
    user_plays,
)
from playmart.schemas import (
    LOADED_LOGS,
    LOGS_BEFORE_STREAM,
    SONG_FILES,
    SONGS,
    STAGING_EVENTS,
    Table,
    fields,
)
from playmart.session import run_concurrently
from playmart.sources import feeds
from playmart.sources.erased import exclude_erased
from playmart.sources.json_files import select_numbered, with_positions
from playmart.sources.layout import collect_partition_labels
from playmart.sources.warehouse import Warehouse

MAX_WAIT = timedelta(days=7)

DISTINCT_EVENTS = Table(
    "distinct_events", STAGING_EVENTS.fields, partition=utc_date_sql("ts")
)

_TRACK = fields(artist="string", song="string")
_LINE = fields(log_file="string", line_no="bigint")
_PLAY = fields(start_time="timestamp_ntz", user_id="bigint")
_IDS = fields(song_id="string", artist_id="string")
ARRIVED_PLAYS = Table(
    "arrived_plays",
    (*_TRACK, *_LINE, *_PLAY, *fields(play_arrival="timestamp_ntz")),
    partition="CAST(play_arrival AS DATE)",
)
ARRIVED_SONGS = Table(
    "arrived_songs",
    (*_TRACK, *_IDS, *fields(song_file="string", song_arrival="timestamp_ntz")),
)
JOINED_PLAYS = Table(
    "joined_plays",
    (
        *_LINE,
        *fields(song_file="string"),
        *_PLAY,
        *_IDS,
        *fields(wait_seconds="bigint"),
    ),
)


def load_lines(
    warehouse: Warehouse, lines: DataFrame, keys: Sequence[feeds.Key]
) -> None:
    """Append valid log lines to the staging table and invalid ones to the rejected lines table.

    Every line is assigned a line number. Files already staged by batch loads are skipped.
    """
    if LOGS_BEFORE_STREAM not in warehouse:
        warehouse.create(LOGS_BEFORE_STREAM, warehouse.stored(LOADED_LOGS).folders)
    numbered_lines = select_numbered(with_positions(lines), lit(True))
    with leaving_pending(warehouse):
        append_events(
            warehouse,
            exclude_listed_files(warehouse, numbered_lines, LOGS_BEFORE_STREAM),
            keys,
        )


def keep_first_copies(warehouse: Warehouse, events: DataFrame) -> None:
    """Deduplicate and append events. Duplicates share a timestamp, so only matching days are read."""
    if warehouse.is_filled(DISTINCT_EVENTS):
        existing_events = warehouse.read(
            DISTINCT_EVENTS, collect_partition_labels(DISTINCT_EVENTS, events)
        )
        new_events = find_new_rows(
            events, prefilter_by_keys(existing_events, events, "ts"), SESSION_KEY
        )
    else:
        new_events = apply_per_key(events, SESSION_KEY, lambda df: df.distinct())
    warehouse.append(DISTINCT_EVENTS, new_events)


def join_late_songs(
    warehouse: Warehouse,
    records: DataFrame,
    keys: Sequence[feeds.Key],
    max_wait: timedelta = MAX_WAIT,
) -> None:
    """Join plays to songs that arrived before them or at most ``max_wait`` after.

    ``records`` is the union of log lines and song files. A match is emitted in the batch where its
    later side arrives: new plays are joined to all songs, and new songs to previously stored plays.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()

    def append_plays() -> DataFrame:
        plays = exclude_erased(warehouse, _extract_arrived_plays(records, keys))
        return warehouse.append(ARRIVED_PLAYS, plays).read(spark)

    new_plays, new_songs = run_concurrently(
        spark,
        append_plays,
        lambda: warehouse.append(ARRIVED_SONGS, _extract_arrived_songs(records)).read(
            spark
        ),
    )
    matches = lookup_join(new_plays, warehouse.read(ARRIVED_SONGS), TRACK_KEY)
    stored_days = snapshot.stored(ARRIVED_PLAYS).partitions
    min_song_arrival = (
        new_songs.agg(F.min("song_arrival")).first()[0] if stored_days else None
    )
    if min_song_arrival:
        days = [
            day
            for day in stored_days
            if day >= str((min_song_arrival - max_wait).date())
        ]
        matches = matches.unionByName(
            lookup_join(snapshot.read(ARRIVED_PLAYS, days), new_songs, TRACK_KEY)
        )

    wait_interval = col("song_arrival") - col("play_arrival")
    wait_seconds = greatest(wait_interval.cast("bigint"), lit(0))
    valid_matches = matches.where(wait_interval <= lit(max_wait))
    warehouse.append(
        JOINED_PLAYS, valid_matches.withColumn("wait_seconds", wait_seconds)
    )


def _extract_arrived_plays(records: DataFrame, keys: Sequence[feeds.Key]) -> DataFrame:
    lines = with_positions(filter_not_null(records, "line_text").drop("file_text"))
    unused_cols = set(STAGING_EVENTS.columns) - {*TRACK_KEY, "page", "userid", "ts"}
    events = select_numbered(
        feeds.parse_log_lines(lines, keys).drop(*unused_cols), feeds.is_good()
    )
    renames = {
        "file_path": "log_file",
        "delivered_at": "play_arrival",
        "userid": "user_id",
    }
    plays = filter_not_null(user_plays(events), *TRACK_KEY).withColumnsRenamed(renames)
    return plays.withColumn("start_time", start_time("ts"))


def _extract_arrived_songs(records: DataFrame) -> DataFrame:
    song_files = filter_not_null(records, "file_text").select(*SONG_FILES.columns)
    songs = feeds.parse_song_files(song_files).where(
        feeds.is_good() & SONGS.is_complete()
    )
    source_cols = [expr("file_path AS song_file"), expr("delivered_at AS song_arrival")]
    return key_by_track(songs, "song_id", "artist_id", *source_cols)
