"""Incremental gap-based sessionization of plays that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from playmart.functions.calendar import MINUTE_MS, slot, utc_date, utc_date_sql
from playmart.plans.plays import user_plays
from playmart.schemas import Table, fields
from playmart.sources.layout import collect_partition_labels
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

MAX_SESSION_GAP_MS = 30 * MINUTE_MS

LISTENING_SESSIONS = Table(
    "listening_spells",
    fields(user_id="bigint", start_ts="bigint", end_ts="bigint", n_plays="bigint"),
    partition=utc_date_sql("end_ts"),
)


def build_partial_sessions(
    events: DataFrame, max_pause_ms: int = MAX_SESSION_GAP_MS
) -> DataFrame:
    """Build one partial session per user and time bucket; gaps in a bucket never exceed the limit.

    This bounds the row count of even the most active user by the number of time buckets.
    """
    by_user_and_bucket = user_plays(events).groupBy(
        expr("userid AS user_id"), slot("ts", max_pause_ms)
    )
    return by_user_and_bucket.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_plays"),
    ).select(*LISTENING_SESSIONS.columns)


def merge_sessions(
    sessions: DataFrame, max_pause_ms: int = MAX_SESSION_GAP_MS
) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``max_pause_ms`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "opens", col("start_ts") - prev_max_end > max_pause_ms
    )
    numbered_df = flagged_df.withColumn("spell_no", count_if("opens").over(user_window))
    merged_df = numbered_df.groupBy("user_id", "spell_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_plays").alias("n_plays"),
    )
    return merged_df.drop("spell_no")


def update_spells(
    warehouse: Warehouse, events: DataFrame, max_pause_ms: int = MAX_SESSION_GAP_MS
) -> None:
    """Merge the plays in ``events`` into the stored listening sessions.

    Sessions are partitioned by end date. Partitions too old to merge with the earliest new play
    are pruned, and only partitions that gain or lose a session are rewritten.
    """
    partial_sessions = materialize(build_partial_sessions(events, max_pause_ms))
    lookback_date = utc_date(f"(start_ts - {max_pause_ms})")
    first_day = partial_sessions.agg(F.min(lookback_date).cast("string")).first()[0]
    days = [
        day
        for day in warehouse.stored(LISTENING_SESSIONS).partitions
        if first_day and day >= first_day
    ]
    if not days:
        warehouse.append(
            LISTENING_SESSIONS, merge_sessions(partial_sessions, max_pause_ms)
        )
        return

    existing_df = warehouse.read(LISTENING_SESSIONS, days).join(
        partial_sessions.select("user_id"), "user_id", "left_semi"
    )
    merged_df = merge_sessions(existing_df.unionByName(partial_sessions), max_pause_ms)
    deltas = existing_df.withColumn("change", lit(-1)).unionByName(
        merged_df.withColumn("change", lit(1))
    )
    net_deltas = deltas.groupBy(*LISTENING_SESSIONS.columns).agg(
        F.sum("change").alias("change")
    )
    changes = materialize(net_deltas.where("change != 0"))

    changed_days = collect_partition_labels(LISTENING_SESSIONS, changes)
    unchanged_df = warehouse.read(LISTENING_SESSIONS, changed_days).join(
        changes, LISTENING_SESSIONS.columns, "left_anti"
    )
    inserted_df = changes.where("change > 0").drop("change")
    warehouse.replace_partitions(
        LISTENING_SESSIONS, changed_days, unchanged_df.unionByName(inserted_df)
    )
