"""Completeness checks that detect missing and duplicate events in the event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when, xxhash64

from playmart.functions.calendar import HOUR_MS, SECOND_MS, slot, utc_date
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_previous
from playmart.plans.plays import SESSION_KEY, filter_not_null
from playmart.schemas import STAGING_EVENTS
from playmart.sources.scratch import materialize

RETRY_SECONDS = 10
BASELINE_WEEKS = 4
ALERT_FACTOR = 2.0


def find_retried_events(
    events: DataFrame, within_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Return events that duplicate a recent event except for the timestamp, with ``delay_ms``.

    Exact duplicates count once. A first pass shuffles only a hash of each event's payload to find
    the few payloads with multiple timestamps, so only those events need to be sorted.
    """
    payload_cols = [name for name in STAGING_EVENTS.columns if name != "ts"]
    hashed = filter_not_null(events, "ts").select(
        "ts", *payload_cols, xxhash64(*payload_cols).alias("code")
    )
    hash_stats = hashed.groupBy("code").agg(expr("min(ts) < max(ts) AS recurs"))
    repeated_hashes = materialize(hash_stats.where("recurs").select("code"))

    candidates = (
        lookup_join(hashed, repeated_hashes, ["code"], "left_semi")
        .drop("code")
        .distinct()
    )
    ordered = with_previous(candidates, payload_cols, slot("ts", HOUR_MS), ["ts"])
    delays = ordered.selectExpr(
        "userid AS user_id",
        "session_id",
        "iteminsession",
        "page",
        "ts",
        "try_subtract(ts, previous.ts) AS delay_ms",
    )
    return delays.where(col("delay_ms") <= within_seconds * SECOND_MS)


def count_missing_events(events: DataFrame) -> DataFrame:
    """Count events missing from the log, grouped by session start date.

    The app numbers each session's events from 0, so every skipped sequence number is a missing
    event. Events lost after a session's last received event cannot be detected.
    """
    sequenced = filter_not_null(events, *SESSION_KEY, "ts").where("iteminsession >= 0")
    sessions = sequenced.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start_ts"),
        expr("max(iteminsession) + 1L AS n_sent"),
        count_distinct("iteminsession").alias("n_received"),
    )
    daily_counts = sessions.groupBy(utc_date("start_ts").alias("start_date")).agg(
        count("*").alias("n_sessions"),
        expr("count_if(n_received < n_sent) AS n_incomplete"),
        F.sum("n_sent").alias("n_sent"),
        expr("sum(n_sent - n_received) AS n_lost"),
    )
    return daily_counts.withColumn("lost_share", expr("n_lost / n_sent"))


def check_daily_volumes(
    events: DataFrame,
    first_day: date,
    last_day: date,
    alert_factor: float = ALERT_FACTOR,
) -> DataFrame:
    """Compare daily event counts with the median for that weekday over the previous four weeks.

    Every day from ``first_day`` to ``last_day`` should have events. Its ``verdict`` is 'missing'
    if it has none, 'low' or 'high' if it deviates from the baseline by more than ``alert_factor``,
    'unknown' if no baseline day had events, and 'normal' otherwise. Days outside the range are
    reported as 'unexpected', and only if they have events.
    """
    by_day = filter_not_null(events, "ts").groupBy(utc_date("ts").alias("day"))
    counts = by_day.agg(count("*").alias("n"))
    day_offsets = events.sparkSession.range((last_day - first_day).days + 1)
    date_spine = day_offsets.selectExpr(
        f"date_add(DATE '{first_day}', int(id))", "0", "0"
    )
    lagged = counts.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks_ago"
    )
    by_date = lagged.union(date_spine).groupBy(
        expr("date_add(day, 7 * weeks_ago) AS event_date")
    )
    volumes = by_date.agg(
        expr("sum(IF(weeks_ago = 0, n, NULL)) AS n_events"),
        expr("median(IF(weeks_ago > 0, n, NULL)) AS usual_events"),
    )
    n_events = col("n_events")
    baseline = col("usual_events")
    status = (
        when(~col("event_date").between(first_day, last_day), "unexpected")
        .when(n_events == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(n_events * alert_factor < baseline, "low")
        .when(n_events > baseline * alert_factor, "high")
        .otherwise("normal")
    )
    return filter_not_null(volumes, "n_events").withColumn("verdict", status)
