"""Infer the user for plays that have no user ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from playmart.functions.calendar import HOUR_MS, MINUTE_MS, slot
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import with_nearest
from playmart.plans.plays import TRACK_KEY, all_plays, filter_not_null
from playmart.sources.scratch import materialize

MATCH_WINDOW_MINUTES = 30


def infer_guest_users(
    events: DataFrame, within_minutes: int = MATCH_WINDOW_MINUTES
) -> DataFrame:
    """Attribute each guest play to the ``user_id`` nearest in time with the same session ID.

    Session IDs are reused across users, so a match must fall within ``within_minutes``; otherwise
    ``user_id`` and ``distance_ms`` are null. Ties are broken by the lowest user ID.
    """
    valid_events = filter_not_null(events, "session_id", "ts")
    guest_plays = materialize(
        all_plays(valid_events)
        .where("userid IS NULL")
        .select("session_id", "ts", *TRACK_KEY)
    )
    user_events = filter_not_null(valid_events, "userid").selectExpr(
        "session_id", "ts", "struct(userid, ts) AS seen"
    )
    candidates = lookup_join(
        user_events,
        guest_plays.select("session_id").distinct(),
        ["session_id"],
        "left_semi",
    )

    hour_bin = slot("ts", HOUR_MS)
    nearest = with_nearest(
        guest_plays, materialize(candidates), ["session_id"], hour_bin, "ts", "seen"
    )
    distance_ms = expr("abs(seen.ts - ts)")
    is_within_window = distance_ms <= within_minutes * MINUTE_MS
    return nearest.select(
        *guest_plays.columns,
        when(is_within_window, col("seen.userid")).alias("user_id"),
        when(is_within_window, distance_ms).alias("distance_ms"),
    )
