"""Match plays to catalog songs when an exact join finds no match or multiple matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnull, lit, struct, when

from playmart.functions.text import canonicalize_name
from playmart.operators.edit_distance import find_close_pairs
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import min_row_per_key
from playmart.operators.sequences import with_nearest
from playmart.operators.sizing import ensure_parallelism
from playmart.plans.plays import (
    TRACK_KEY,
    all_plays,
    key_by_track,
    filter_not_null,
    user_plays,
)
from playmart.schemas import SONGS
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize

_MATCH_KEY = ["is_cleaned", "spelt_artist", "spelt_song"]


def _build_match_key(is_cleaned: Column) -> dict[str, Column]:
    """Build the ``_MATCH_KEY`` columns, with artist and song canonicalized if ``is_cleaned``."""
    name_exprs = (
        when(is_cleaned, canonicalize_name(name)).otherwise(col(name))
        for name in TRACK_KEY
    )
    return dict(zip(_MATCH_KEY, (is_cleaned, *name_exprs)))


def find_best_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return exactly one row per play with its best catalog match, if any, and ``match_kind``.

    Matching ignores case, leading and trailing spaces and Unicode form, but prefers exact matches.
    Releases are ranked by how close their duration is to the played length, then by lowest IDs.
    Matches are resolved once per distinct artist, song and length rather than per play.
    """
    join_key = struct(*TRACK_KEY, "length").alias("played")
    plays = user_plays(events)
    tracks = filter_not_null(plays, *TRACK_KEY).select(*TRACK_KEY, "length").distinct()
    ids = struct("song_id", "artist_id").alias("ids")
    catalog = key_by_track(
        songs.where(SONGS.is_complete()), expr("duration AS length"), ids
    )
    best_matches = materialize(
        _select_best_songs(tracks, catalog).select(join_key, "is_cleaned", "ids")
    )

    match_kind = expr("IF(ids IS NULL, 'none', IF(is_cleaned, 'cleaned', 'exact'))")
    keyed_plays = plays.select(expr("userid AS user_id"), "session_id", "ts", join_key)
    return lookup_join(keyed_plays, best_matches, ["played"], "left").select(
        "user_id",
        "session_id",
        "ts",
        "ids.song_id",
        "ids.artist_id",
        match_kind.alias("match_kind"),
    )


def _select_best_songs(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``ids`` of the best catalog song for each track, dropping unmatched tracks.

    Tracks are joined on their exact spelling if it is in the catalog, and on their canonical form
    otherwise. Most have a single candidate; durations are compared only when there are several.
    """
    variants = ensure_parallelism(catalog, *TRACK_KEY).withColumn(
        "is_cleaned", expr("explode(array(false, true))")
    )
    catalog_keys = (
        catalog.select(*TRACK_KEY).distinct().withColumn("is_known", lit(True))
    )
    flagged_tracks = tracks.join(catalog_keys, TRACK_KEY, "left")
    keyed_catalog, keyed_tracks = run_concurrently(
        tracks.sparkSession,
        lambda: materialize(variants.withColumns(_build_match_key(col("is_cleaned")))),
        lambda: materialize(
            flagged_tracks.withColumns(_build_match_key(isnull("is_known")))
        ),
    )

    candidate_stats = keyed_catalog.groupBy(*_MATCH_KEY).agg(
        F.min("ids").alias("least"), count("*").alias("n")
    )
    matched = materialize(lookup_join(keyed_tracks, candidate_stats, _MATCH_KEY))
    ambiguous = matched.where("n > 1")
    candidates = lookup_join(
        keyed_catalog, ambiguous.select(*_MATCH_KEY).distinct(), _MATCH_KEY, "left_semi"
    )
    resolved = with_nearest(
        ambiguous, candidates, _MATCH_KEY, floor("length"), "length", "ids"
    )
    return matched.where("n = 1").withColumn("ids", col("least")).unionByName(resolved)


def find_fuzzy_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """For each unmatched track, find the same artist's closest title within edit distance 2."""
    play_counts = (
        filter_not_null(all_plays(events), *TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("n_plays"))
    )
    unmatched = materialize(
        play_counts.join(key_by_track(songs).distinct(), TRACK_KEY, "left_anti")
    )
    catalog = key_by_track(filter_not_null(songs, "song_id"), "title", "song_id")
    titles = catalog.groupBy("artist", "title").agg(F.min("song_id").alias("song_id"))

    close_pairs = find_close_pairs(unmatched, titles, "artist", "song", "title")
    candidates = close_pairs.join(titles, ["artist", "title"])
    best_matches = min_row_per_key(
        candidates, TRACK_KEY, ["n_edits", "song_id", "title"]
    )
    return best_matches.join(unmatched, TRACK_KEY).select(
        *TRACK_KEY, "song_id", "title", "n_edits", "n_plays"
    )
