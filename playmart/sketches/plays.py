"""Heavy-hitter songs and session duration quantiles, estimated from fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)

from playmart.functions.calendar import week_start
from playmart.plans.plays import SESSION_KEY, TRACK_KEY, all_plays, filter_not_null

MERGE_GROUPS = 1024
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every track with at least ``min_share`` of all plays, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total plays,
    which is kept below a quarter of ``min_share``. Each task builds one sketch. The sketches are
    merged in two stages so that no single task has to merge them all.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    tracks = filter_not_null(all_plays(events), *TRACK_KEY).select(
        to_json(struct(*TRACK_KEY)).alias("track"),
        pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group"),
    )
    partial_sketches = tracks.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(track, {num_counters}) AS sketch"),
        count("*").alias("n"),
    )
    # Without a grouping key an empty task would emit an empty sketch, which Spark cannot merge.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("total_plays"),
    )
    top_k = math.ceil(2 / min_share)
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_plays"
    )
    heavy_hitters = estimates.where(
        col("count") >= 0.75 * min_share * col("total_plays")
    )
    parsed = heavy_hitters.withColumn(
        "track", from_json("item", "artist string, song string")
    )
    return parsed.select("track.*", col("count").alias("est_plays"), "total_plays")


def estimate_session_quantiles(events: DataFrame) -> DataFrame:
    """Count sessions and estimate duration quantiles by session start week."""
    by_session = filter_not_null(events, *SESSION_KEY, "ts").groupBy(*SESSION_KEY)
    durations = by_session.agg(
        F.min("ts").alias("start"), expr("max(ts) - min(ts) AS duration")
    )
    weekly_stats = durations.groupBy(week_start("start").alias("week_start")).agg(
        count("*").alias("n_sessions"),
        percentile_approx(
            "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("at"),
    )
    quantile_cols = (
        col("at")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return weekly_stats.select("week_start", "n_sessions", *quantile_cols)
