"""Filters for play events, and the keys that identify tracks and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

PLAY_PAGE = "NextSong"

# Join key between events and the song catalog.
TRACK_KEY = ["artist", "song"]

# Session ids are not unique across users, so sessions need a composite key.
SESSION_KEY = ["userid", "session_id"]


def is_play() -> Column:
    """Return a predicate that is true for song play events, or null if ``page`` is null."""
    return col("page") == PLAY_PAGE


def all_plays(events: DataFrame) -> DataFrame:
    """Return all play events, including guest plays and those without a timestamp."""
    return events.where(is_play())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def user_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-null user id and timestamp."""
    return filter_not_null(all_plays(events), "userid", "ts")


def key_by_track(songs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``TRACK_KEY`` and ``columns`` from the catalog, dropping rows with null keys."""
    valid_songs = filter_not_null(songs, "artist_name", "title")
    return valid_songs.select(
        expr("artist_name AS artist"), expr("title AS song"), *columns
    )
