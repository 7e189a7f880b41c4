"""Incremental updates to the catalog and artists from a delivery of song files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.joins import lookup_join
from playmart.operators.ranking import max_row_per_key
from playmart.plans.plays import filter_not_null
from playmart.plans.star import extract_artist_details
from playmart.schemas import SONGS, STAGING_SONGS

_DELIVERY_ORDER = ["delivered_at", "file_path"]


def deduplicate_delivered_songs(song_records: DataFrame) -> DataFrame:
    """Keep each song's record from the latest file, ignoring records without a song or artist id."""
    valid_songs = song_records.where(SONGS.is_complete()).select(
        *STAGING_SONGS.columns, *_DELIVERY_ORDER
    )
    return max_row_per_key(valid_songs, ["song_id"], _DELIVERY_ORDER).drop(
        *_DELIVERY_ORDER
    )


def deduplicate_delivered_artists(song_records: DataFrame) -> DataFrame:
    """Keep one row per delivered artist, preferring the latest song year, then the latest file."""
    artists = filter_not_null(
        extract_artist_details(song_records, *_DELIVERY_ORDER), "artist_id", "as_of"
    )
    return max_row_per_key(artists, ["artist_id"], ["as_of", *_DELIVERY_ORDER]).drop(
        *_DELIVERY_ORDER
    )


def merge_catalog(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the staged catalog by ``song_id``, keeping existing rows with a null id."""
    unchanged = lookup_join(
        existing, updates.select("song_id"), ["song_id"], "left_anti"
    )
    return updates.unionByName(unchanged)
