"""Join the stored fact and songs tables without shuffling either side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from playmart.schemas import SONGPLAYS, SONGS
from playmart.sources.layout import is_hot_key
from playmart.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


def join_songs(
    warehouse: Warehouse, transform_plays: Transform, transform_songs: Transform
) -> DataFrame:
    """Left-join the transformed fact table to the transformed songs, which have one row per id.

    Regular songs use a bucketed join. Plays with hot keys would skew their buckets, so they are
    stored separately and read in even splits; the few matching song rows are broadcast.
    """
    spark = warehouse.spark
    fact = warehouse.stored(SONGPLAYS)
    regular_fact, hot_fact = fact.split_off_hits()
    songs = warehouse.stored(SONGS).read_laid_out(spark)
    plays = transform_plays(regular_fact.read_laid_out(spark))
    joined = transform_songs(songs).hint("merge").join(plays, "song_id", "right")
    if not hot_fact.folders:
        return joined
    hot_songs = broadcast(transform_songs(songs.where(is_hot_key(fact.table))))
    return joined.unionByName(
        transform_plays(hot_fact.read(spark)).join(hot_songs, "song_id", "left")
    )


def compute_listening_time(warehouse: Warehouse) -> DataFrame:
    """Compute plays and seconds played per song. Song ids can repeat, so pre-aggregate both sides."""

    def aggregate_plays(plays: DataFrame) -> DataFrame:
        return plays.groupBy("song_id").agg(
            count("*").alias("n_plays"),
            expr("count_if(level = 'paid') AS n_paid_plays"),
        )

    def aggregate_songs(songs: DataFrame) -> DataFrame:
        return songs.groupBy("song_id").agg(
            F.min("title").alias("title"), F.max("duration").alias("duration")
        )

    return join_songs(warehouse, aggregate_plays, aggregate_songs).withColumn(
        "play_seconds", expr("n_plays * duration")
    )
