"""Audits of unmatched rows and fan-out in the exact-match join of plays to songs.

Both sides are pre-aggregated by title and artist, so play-song pairs are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
)

from playmart.functions.calendar import utc_date
from playmart.functions.text import normalize_text
from playmart.operators.joins import lookup_join
from playmart.plans.plays import TRACK_KEY, all_plays, key_by_track, filter_not_null
from playmart.plans.star import find_unmatched_plays
from playmart.schemas import SONGS
from playmart.sources.scratch import materialize


def find_unmatched_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played tracks that have no catalog match, with the likely reason.

    Ignoring case and surrounding spaces, the reason is 'spelling' if the track matches,
    'unknown_title' if only the artist matches, and 'unknown_artist' otherwise.
    """
    plays = filter_not_null(all_plays(events), *TRACK_KEY).select(*TRACK_KEY, "userid")
    unmatched = materialize(
        find_unmatched_plays(plays, songs)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("n_plays"), count_distinct("userid").alias("n_listeners"))
        .withColumns(
            {"name": normalize_text("artist"), "title": normalize_text("song")}
        )
    )
    catalog = songs.select(
        normalize_text("artist_name").alias("name"),
        normalize_text("title").alias("title"),
    )
    titles = catalog.distinct().withColumn("if_title", lit("spelling"))
    names = (
        catalog.select("name").distinct().withColumn("if_name", lit("unknown_title"))
    )
    joined = lookup_join(unmatched, names, ["name"], "left").join(
        titles, ["name", "title"], "left"
    )
    reason = coalesce("if_title", "if_name", lit("unknown_artist"))
    return joined.select(*TRACK_KEY, "n_plays", "n_listeners", reason.alias("reason"))


def find_ambiguous_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return duplicate (title, artist name) catalog keys and the extra fact rows they produce."""
    catalog_by_track = key_by_track(songs, "song_id", "artist_id").groupBy(*TRACK_KEY)
    ambiguous = catalog_by_track.agg(
        count("*").alias("n_catalog_rows"),
        count_distinct("song_id").alias("n_song_ids"),
        count_distinct("artist_id").alias("n_artist_ids"),
    ).where("n_catalog_rows > 1")
    play_counts = all_plays(events).groupBy(*TRACK_KEY).agg(count("*").alias("n_plays"))
    joined = ambiguous.join(play_counts, TRACK_KEY, "left").fillna({"n_plays": 0})
    return joined.select(
        col("song").alias("title"),
        col("artist").alias("artist_name"),
        "n_catalog_rows",
        "n_song_ids",
        "n_artist_ids",
        "n_plays",
        expr("n_plays * (n_catalog_rows - 1)").alias("extra_pairs"),
    )


def reconcile_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Reconcile staged play counts with fact row counts for each day.

    ``n_fact = n_staged - n_unmatched + n_extra - n_quarantined``
    """
    grouped_plays = all_plays(events).groupBy(
        utc_date("ts").alias("play_date"), *TRACK_KEY
    )
    play_counts = grouped_plays.agg(
        count("*").alias("plays"),
        count_if(isnotnull("ts") & isnotnull("userid")).alias("whole_plays"),
    )
    catalog_by_track = key_by_track(songs, "song_id", "artist_id").groupBy(*TRACK_KEY)
    catalog_counts = catalog_by_track.agg(
        count("*").alias("matches"),
        count_if(SONGS.is_complete()).alias("whole_matches"),
    )
    joined = play_counts.join(catalog_counts, TRACK_KEY, "left").fillna(0)
    daily_counts = joined.groupBy("play_date").agg(
        F.sum("plays").alias("n_staged"),
        expr("sum(IF(matches = 0, plays, 0))").alias("n_unmatched"),
        expr("sum(plays * greatest(matches - 1, 0))").alias("n_extra"),
        expr("sum(plays * matches - whole_plays * whole_matches)").alias(
            "n_quarantined"
        ),
        expr("sum(whole_plays * whole_matches)").alias("n_fact"),
    )
    return daily_counts.withColumn(
        "match_rate", expr("(n_staged - n_unmatched) / n_staged")
    )
