"""Entry points for the approximate matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import guests, recordings, songs
from playmart.sources.staging import read_events, read_songs, read_staging


def best_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to at most one song, handling case, spaces, Unicode form and re-releases."""
    return songs.find_best_matches(*read_staging(spark, data_dir))


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog song for plays whose title is misspelled."""
    return songs.find_fuzzy_matches(*read_staging(spark, data_dir))


def duplicate_songs(
    spark: SparkSession,
    data_dir: str,
    tolerance_seconds: float = recordings.TOLERANCE_SECONDS,
) -> DataFrame:
    """Find duplicate song IDs for the same recording, which fan out its plays in the fact table."""
    return recordings.find_duplicate_songs(
        read_songs(spark, data_dir), tolerance_seconds
    )


def guest_play_owners(
    spark: SparkSession,
    data_dir: str,
    within_minutes: int = guests.MATCH_WINDOW_MINUTES,
) -> DataFrame:
    """Infer the user for plays without a user ID, which the fact table load quarantines."""
    return guests.infer_guest_users(read_events(spark, data_dir), within_minutes)
