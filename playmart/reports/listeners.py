"""Listener engagement and retention reports.

Plays are pre-aggregated to one row per user and day or week before any window function runs. This
limits skew: even the most active account sends a task at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from playmart.functions.calendar import HOUR_MS, slot, start_time, utc_date, week_start
from playmart.plans.fact import Fact
from playmart.plans.plays import user_plays

WEEK_DAYS = 7
MONTH_DAYS = 30


def _get_active_days(events: DataFrame) -> DataFrame:
    user_days = user_plays(events).select(
        expr("userid AS user_id"), utc_date("ts").alias("day")
    )
    return user_days.distinct()


def listening_frequency(fact: Fact) -> DataFrame:
    """Return each user's play, session and active day counts, and first and last play times."""
    event_cols = [
        expr("userid AS user_id"),
        "session_id",
        start_time("ts").alias("start_time"),
    ]
    day = col("start_time").cast("date").alias("day")
    session_days = (
        fact.rows(event_cols, [])
        .groupBy("user_id", "session_id", day)
        .agg(
            F.sum("n").alias("n"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
    )
    user_stats = session_days.groupBy("user_id").agg(
        F.sum("n").alias("n_plays"),
        count_distinct("session_id").alias("n_sessions"),
        count_distinct("day").alias("active_days"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    )
    return user_stats.withColumn("plays_per_active_day", expr("n_plays / active_days"))


def active_listeners(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day listener counts and new listeners per day.

    On any date, a user is counted via their most recent active day. Each active day is
    forward-filled only until the user's next one, so no user is counted twice.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(MONTH_DAYS)
    )
    intervals = _get_active_days(events).select(
        "day",
        days_covered.alias("reach"),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    user_counts = intervals.groupBy("day", "reach", "is_first").agg(
        count("*").alias("n")
    )
    exploded = user_counts.withColumn(
        "age", explode(sequence(lit(0), col("reach") - 1))
    )
    daily_counts = exploded.groupBy(date_add("day", "age").alias("play_date")).agg(
        expr("sum(IF(age = 0, n, 0))").alias("daily_listeners"),
        expr(f"sum(IF(age < {WEEK_DAYS}, n, 0))").alias("weekly_listeners"),
        F.sum("n").alias("monthly_listeners"),
        expr("sum(IF(age = 0 AND is_first, n, 0))").alias("new_listeners"),
    )
    stickiness = expr("daily_listeners / monthly_listeners")
    return daily_counts.where("daily_listeners > 0").withColumn(
        "stickiness", stickiness
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention by cohort (week of first play) and week offset."""
    user_weeks = (
        user_plays(events).select("userid", week_start("ts").alias("week")).distinct()
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userid"))
    )
    week_offset = (
        (datediff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_offset")
    )
    active_counts = with_cohort.groupBy("cohort_week", week_offset).agg(
        count("*").alias("n_active")
    )
    cohort_size = (
        F.max("n_active").over(Window.partitionBy("cohort_week")).alias("cohort_size")
    )
    cohort_stats = active_counts.select(
        "cohort_week", "week_offset", cohort_size, "n_active"
    )
    return cohort_stats.withColumn("retention", expr("n_active / cohort_size"))


def listening_streaks(events: DataFrame) -> DataFrame:
    """Return each user's daily streak count, longest streak (earliest on ties) and longest break."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    active_days = _get_active_days(events).withColumns(
        {
            "streak": date_sub("day", row_number().over(user_window)),
            "days_off": datediff("day", lag("day").over(user_window)) - 1,
        }
    )
    streaks = active_days.groupBy("user_id", "streak").agg(
        count("*").cast("int").alias("n_days"),
        F.min("day").alias("start"),
        F.max("days_off").alias("days_off"),
    )
    longest_streak = F.min(struct((-col("n_days")).alias("rank"), "start"))
    return streaks.groupBy("user_id").agg(
        count("*").cast("int").alias("n_streaks"),
        F.max("n_days").alias("longest_days"),
        longest_streak["start"].alias("longest_start"),
        coalesce(F.max("days_off"), lit(0)).alias("longest_break_days"),
    )


def shared_accounts(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find users with plays in at least ``min_sessions`` sessions in any sliding 60-minute window.

    ``crowded_hours`` counts the clock hours in which such a window ends on a play. Within a clock
    hour, a session is active from its first play onward, and also until 60 minutes after its last
    play in the previous hour. Only those two plays per session need sorting in each hour.
    """
    hour = slot("ts", HOUR_MS).alias("hour")
    by_session_hour = user_plays(events).groupBy(
        expr("userid AS user_id"), "session_id", hour
    )
    offset_ms = pmod("ts", lit(HOUR_MS))
    session_hours = by_session_hour.agg(
        count("*").alias("n"),
        F.min(offset_ms).alias("first"),
        F.max(offset_ms).alias("last"),
    )
    carryover_expr = "stack(2, hour, n, first, NULL, hour + 1, 0L, NULL, last) AS (hour, n, since, until)"
    with_carryover = session_hours.selectExpr("user_id", "session_id", carryover_expr)
    session_bounds = with_carryover.groupBy("user_id", "hour", "session_id").agg(
        F.sum("n").alias("n"),
        F.max("since").alias("since"),
        F.max("until").alias("until"),
    )
    deltas = session_bounds.selectExpr(
        "user_id",
        "hour",
        "session_id",
        """stack(3, -1L, nvl2(until, 1, 0), 0L, least(until, since), nvl2(until, -1, 0), 0L,
                 since, nvl2(since, 1, 0), n) AS (moment, change, n)""",
    )
    running_window = Window.partitionBy("user_id", "hour").orderBy("moment")
    concurrency = deltas.withColumn(
        "open", F.sum(expr("nvl2(session_id, change, 0)")).over(running_window)
    )
    by_user_hour = concurrency.where("n > 0").groupBy("user_id", "hour")
    hourly_stats = by_user_hour.agg(
        F.sum("n").alias("n"), F.max("open").alias("sessions")
    )
    user_stats = hourly_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_plays"),
        count("*").alias("active_hours"),
        count_if(col("sessions") >= min_sessions).alias("crowded_hours"),
        F.max("sessions").alias("peak_sessions"),
    )
    return user_stats.where("crowded_hours > 0")
