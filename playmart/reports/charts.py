"""Top-N charts by play count: overall and per week, location and user. The lowest id wins ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    lag,
    row_number,
    struct,
    when,
)

from playmart.functions.calendar import week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_overall, top_n_per_group
from playmart.plans.fact import Fact
from playmart.plans.star import build_artists_dimension
from playmart.sources.scratch import materialize


def _rank_by_plays(fact: Fact, totals: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of ``totals`` by plays, with their rank and listener count.

    Counting plays shuffles one row per key and task, but counting distinct listeners shuffles one
    per key and user. Listeners are therefore counted in a second pass, for the top keys only.
    """
    chart = materialize(top_n_overall(totals, [desc("n_plays"), key], limit))
    plays = fact.only(chart.select(key)).rows(["userid"], [key])
    return chart.join(
        plays.groupBy(key).agg(count_distinct("userid").alias("n_listeners")), key
    )


def top_songs(fact: Fact, limit: int = 100) -> DataFrame:
    """Return the most played songs, each with the matched title that sorts first."""
    by_title = fact.coarse_totals([], ["song_id", "title"]).groupBy("song_id")
    totals = by_title.agg(
        F.min("title").alias("title"), F.sum("n_plays").alias("n_plays")
    )
    chart = _rank_by_plays(fact, totals, "song_id", limit).orderBy("place").limit(limit)
    return chart.select("song_id", "place", "title", "n_plays", "n_listeners")


def top_artists(fact: Fact, limit: int = 100) -> DataFrame:
    """Return the most played artists, each with their name that sorts first in the artists dimension."""
    by_song = fact.coarse_totals([], ["artist_id", "song_id"]).groupBy("artist_id")
    totals = by_song.agg(count("*").alias("n_songs"), F.sum("n_plays").alias("n_plays"))
    names = (
        build_artists_dimension(fact.songs)
        .groupBy("artist_id")
        .agg(F.min("name").alias("name"))
    )
    ranked = _rank_by_plays(fact, totals, "artist_id", limit).join(
        names, "artist_id", "left"
    )
    chart = ranked.orderBy("place").limit(limit)
    return chart.select(
        "artist_id", "place", "name", "n_plays", "n_listeners", "n_songs"
    )


def weekly_song_chart(fact: Fact, top_n: int = 40) -> DataFrame:
    """Return each week's top songs with last week's rank, best rank to date and weeks on the chart."""
    weekly = fact.coarse_totals([week_start("ts").alias("week_start")], ["song_id"])
    chart = top_n_per_group(weekly, ["week_start"], [desc("n_plays"), "song_id"], top_n)
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = lag("week_start").over(song_window) == date_sub("week_start", 7)
    return chart.select(
        "week_start",
        "song_id",
        "place",
        "n_plays",
        when(charted_last_week, lag("place").over(song_window)).alias("previous_place"),
        F.min("place").over(song_window).alias("best_place"),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_songs_by_location(fact: Fact, top_n: int = 10) -> DataFrame:
    """Return the top songs per listener location. ``lift`` is local share divided by overall share."""
    fact_with_location = fact.where(col("location") != "")
    totals = materialize(fact_with_location.coarse_totals(["location"], ["song_id"]))
    by_location = totals.groupBy("location").agg(
        F.sum("n_plays").alias("location_plays")
    )
    by_song = totals.groupBy("song_id").agg(F.sum("n_plays").alias("song_plays"))

    chart = top_n_per_group(totals, ["location"], [desc("n_plays"), "song_id"], top_n)
    chart = lookup_join(
        chart.join(by_location, "location"), by_song, ["song_id"], sample_from=totals
    )
    local_share = col("n_plays") / col("location_plays")
    overall_share = col("song_plays") / totals.agg(F.sum("n_plays")).scalar()
    return chart.select(
        "location",
        "song_id",
        "place",
        "n_plays",
        local_share.alias("local_share"),
        (local_share / overall_share).alias("lift"),
    )


def user_top_artists(fact: Fact, top_n: int = 5) -> DataFrame:
    """Return each user's top artists, with each artist's share of the user's plays and top song."""
    by_song = fact.totals([expr("userid AS user_id")], ["artist_id", "song_id"])
    top_song_id = F.min(struct((-col("n_plays")).alias("rank"), "song_id"))["song_id"]
    by_artist = materialize(
        by_song.groupBy("user_id", "artist_id").agg(
            F.sum("n_plays").alias("n_plays"), top_song_id.alias("top_song_id")
        )
    )
    by_user = by_artist.groupBy("user_id").agg(F.sum("n_plays").alias("user_plays"))
    chart = top_n_per_group(
        by_artist, ["user_id"], [desc("n_plays"), "artist_id"], top_n
    )
    share = expr("n_plays / user_plays AS share")
    return chart.join(by_user, "user_id").select(
        "user_id", "artist_id", "place", "n_plays", share, "top_song_id"
    )
