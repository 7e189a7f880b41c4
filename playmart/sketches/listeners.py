"""Approximate distinct listener counts per artist, and listener similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from playmart.functions.calendar import utc_date
from playmart.operators.set_similarity import find_similar_pairs
from playmart.plans.fact import Fact
from playmart.schemas import Table, fields

# 2^14 registers: a standard error of 0.8 percent in at most 16 KiB.
LOG2_REGISTERS = 14

DAILY_LISTENERS = Table(
    "artist_daily_listeners",
    fields(artist_id="string", play_date="date", n_plays="bigint", listeners="binary"),
    partition="trunc(play_date, 'month')",
)


def build_daily_listener_sketches(fact: Fact) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per artist and day."""
    event_cols = ["userid", utc_date("ts").alias("play_date")]
    by_artist_day = fact.rows(event_cols, ["artist_id"]).groupBy(
        "artist_id", "play_date"
    )
    return by_artist_day.agg(
        F.sum("n").alias("n_plays"),
        hll_sketch_agg("userid", LOG2_REGISTERS).alias("listeners"),
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly ('YYYY-MM') and all-time ('all') estimates per artist."""
    month = format_string("%04d-%02d", year("play_date"), F.month("play_date"))
    with_period = daily_sketches.withColumn("period", explode(array(month, lit("all"))))
    return with_period.groupBy("artist_id", "period").agg(
        F.sum("n_plays").alias("n_plays"),
        hll_sketch_estimate(hll_union_agg("listeners")).alias("est_listeners"),
    )


def find_similar_listeners(fact: Fact, min_songs: int = 10) -> DataFrame:
    """Find pairs of users whose sets of played songs have a Jaccard similarity of at least 0.5."""
    plays = fact.rows(["userid"], ["song_id"])
    user_songs = plays.selectExpr("userid AS owner", "song_id AS item").distinct()
    pairs = find_similar_pairs(user_songs, threshold=0.5, min_size=min_songs)
    return pairs.withColumnsRenamed({"owner": "user_a", "other": "user_b"})
