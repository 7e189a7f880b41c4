"""Session reports: summaries, time between sessions and skip rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from playmart.functions.calendar import HOUR_MS, MINUTE_MS, SECOND_MS, month_start, slot
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import (
    with_next_greater,
    with_previous,
    with_running_total,
)
from playmart.operators.sizing import apply_per_key
from playmart.plans.plays import (
    SESSION_KEY,
    TRACK_KEY,
    filter_not_null,
    is_play,
    user_plays,
)
from playmart.sources.scratch import materialize


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, event, play and artist counts, play time and exit page.

    Duplicate events are counted once.
    """
    return apply_per_key(
        filter_not_null(events, *SESSION_KEY, "ts"), SESSION_KEY, _summarise_sessions
    )


def _summarise_sessions(events: DataFrame) -> DataFrame:
    by_session = events.distinct().groupBy(*SESSION_KEY)
    summary = by_session.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_events"),
        count_if(is_play()).alias("n_plays"),
        count_distinct(when(is_play(), col("artist"))).alias("n_artists"),
        coalesce(F.sum(when(is_play(), col("length"))), lit(0.0)).alias("play_seconds"),
        F.max(struct("ts", "iteminsession", "page"))["page"].alias("exit_page"),
    )
    return summary.withColumnRenamed("userid", "user_id")


def return_gap_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact monthly percentiles of the gap between consecutive sessions' first plays.

    Uses the nearest-rank method: the smallest gap with at least that share of the month's gaps at
    or below it. Gaps are ranked in value ranges to avoid sorting a whole month in one task.
    """
    by_session = filter_not_null(user_plays(events), "session_id").groupBy(*SESSION_KEY)
    session_starts = by_session.agg(F.min("ts").alias("ts"))
    with_previous_start = with_previous(
        session_starts, ["userid"], slot("ts", HOUR_MS), ["ts", "session_id"]
    )
    gap_counts = materialize(
        filter_not_null(with_previous_start, "previous")
        .groupBy(
            month_start("ts").alias("month_start"), expr("ts - previous.ts AS gap")
        )
        .agg(count("*").alias("n"))
    )

    month_key = ["month_start"]
    ranked = with_running_total(
        gap_counts, month_key, slot("gap", MINUTE_MS), "gap", col("n"), "rank"
    )
    monthly_totals = gap_counts.groupBy(*month_key).agg(F.sum("n").alias("n_gaps"))

    def build_percentile_expr(percentile: int) -> Column:
        meets_rank = 100 * col("rank") >= percentile * col("n_gaps")
        return F.min(when(meets_rank, col("gap"))).alias(f"p{percentile}_ms")

    by_month = lookup_join(
        ranked, monthly_totals, month_key, sample_from=gap_counts
    ).groupBy(*month_key, "n_gaps")
    return by_month.agg(*map(build_percentile_expr, percentiles))


def skip_rates(events: DataFrame, skip_threshold: float = 0.5) -> DataFrame:
    """Compute each song's share of plays skipped before ``skip_threshold`` of its length.

    A play ends when the next one begins. Each session's last play and plays of unknown length
    are excluded.
    """
    plays = filter_not_null(user_plays(events), "session_id").select(
        *SESSION_KEY, "ts", *TRACK_KEY, "length"
    )
    with_next_ts = with_next_greater(
        plays.distinct(), SESSION_KEY, slot("ts", HOUR_MS), "ts", "next_ts"
    )
    eligible_plays = filter_not_null(with_next_ts, "next_ts", *TRACK_KEY).where(
        "length > 0"
    )
    is_skipped = expr("next_ts - ts") < skip_threshold * SECOND_MS * col("length")
    track_counts = eligible_plays.groupBy(*TRACK_KEY).agg(
        count("*").alias("n_rated"), count_if(is_skipped).alias("n_skipped")
    )
    return track_counts.withColumn("skip_rate", expr("n_skipped / n_rated"))
