"""Service-wide reports on usage by time, location and device, and on catalog coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    grouping_id,
    hour,
    inline,
    isnotnull,
    lit,
    struct,
    try_add,
    try_multiply,
    when,
)

from playmart.functions.calendar import (
    HOUR_MS,
    SECOND_MS,
    month_start,
    slot,
    start_time,
    utc_date,
    weekday_flag,
)
from playmart.functions.text import parse_user_agent
from playmart.operators.sequences import with_running_total
from playmart.plans.fact import Fact
from playmart.plans.plays import all_plays, filter_not_null, is_play
from playmart.plans.star import build_songs_dimension
from playmart.sources.scratch import materialize


def plays_by_hour(fact: Fact) -> DataFrame:
    """Compute plays, listeners and paid share by hour of day, split into weekdays and weekends."""
    event_cols = [
        weekday_flag(start_time("ts")).alias("weekday"),
        hour(start_time("ts")).alias("hour"),
        expr("level <=> 'paid' AS is_paid"),
        "userid",
    ]
    by_hour = fact.rows(event_cols, []).groupBy("weekday", "hour")
    return by_hour.agg(
        F.sum("n").alias("n_plays"),
        count_distinct("userid").alias("n_listeners"),
        expr("sum(IF(is_paid, n, 0)) / sum(n)").alias("paid_share"),
    )


def plays_cube(fact: Fact) -> DataFrame:
    """Build a cube of play, listener and song counts over month, level and location.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for level and 1 for
    location. Plays are pre-aggregated to one row per cell and listener and one row per cell and
    song, so only those rows are expanded into the eight grouping sets.
    """
    dimensions = ["month_start", "level", "location"]
    event_cols = [month_start("ts").alias("month_start"), "level", "location", "userid"]
    plays = fact.rows(event_cols, ["song_id"])
    grains = [[*dimensions, "userid"], [*dimensions, "song_id"]]
    preaggregated = plays.groupingSets(grains, *dimensions, "userid", "song_id").agg(
        F.sum("n").alias("n")
    )

    subsets = [
        [name for bit, name in enumerate(dimensions) if mask >> bit & 1]
        for mask in range(8)
    ]
    id_cols = ["userid", "song_id"]
    by_subset = preaggregated.groupingSets(
        [[*id_cols, *subset] for subset in subsets], *id_cols, *dimensions
    )
    id_totals = by_subset.agg(
        grouping_id().cast("int").alias("rolled_up"), F.sum("n").alias("n")
    )
    return id_totals.groupBy("rolled_up", *dimensions).agg(
        F.sum(when(isnotnull("userid"), col("n"))).alias("n_plays"),
        count("userid").alias("n_listeners"),
        count("song_id").alias("n_songs"),
    )


def catalog_coverage(fact: Fact) -> DataFrame:
    """Count catalog songs and those played at least once, by release decade (0 if unknown)."""
    catalog = (
        build_songs_dimension(fact.songs)
        .groupBy("song_id")
        .agg(F.max("year").alias("year"))
    )
    with_play_counts = catalog.join(
        fact.coarse_totals([], ["song_id"]), "song_id", "left"
    )
    decade_stats = with_play_counts.groupBy(
        expr("IF(year > 0, year - year % 10, 0) AS decade")
    ).agg(
        count("*").alias("n_songs"),
        count("n_plays").alias("n_played_songs"),
        coalesce(F.sum("n_plays"), lit(0)).alias("n_plays"),
    )
    return decade_stats.withColumn("played_share", expr("n_played_songs / n_songs"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrency, measured at play starts, and when it first occurs.

    Uses a sweep line: each play emits +1 at its start and -1 at its end, with its length rounded
    down to whole seconds. The running total of these deltas is the number of concurrent plays.
    """
    plays = filter_not_null(all_plays(events), "ts").where("length >= 1")
    end_ts = try_add("ts", try_multiply(floor("length"), lit(SECOND_MS)))
    endpoints = array(
        struct("ts", lit(1).alias("change")),
        struct(end_ts.alias("ts"), lit(-1).alias("change")),
    )
    deltas = materialize(
        filter_not_null(plays.select(inline(endpoints)), "ts")
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    concurrency = with_running_total(
        deltas, [], slot("ts", HOUR_MS), "ts", col("change"), "playing"
    )
    peak = F.min(struct((-col("playing")).alias("depth"), "ts"))
    by_day = concurrency.where("starts > 0").groupBy(utc_date("ts").alias("play_date"))
    return by_day.agg(
        F.sum("starts").alias("n_started"),
        (-peak["depth"]).alias("peak_plays"),
        peak["ts"].alias("peak_ts"),
    )


def usage_by_device(events: DataFrame) -> DataFrame:
    """Compute events, plays, users and error rate by app and device (null if unrecognized)."""
    agent_counts = events.groupBy("useragent", "userid").agg(
        count("*").alias("n_events"),
        count_if(is_play()).alias("n_plays"),
        expr("count_if(status >= 400) AS n_errors"),
    )
    by_client = agent_counts.withColumns(parse_user_agent("useragent")).groupBy(
        "app", "device"
    )
    return by_client.agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_plays").alias("n_plays"),
        count_distinct("userid").alias("n_users"),
        expr("sum(n_errors) / sum(n_events) AS error_share"),
    )
