"""Micro-batch handlers for live dashboard metrics. Late plays are counted by event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
)

from playmart.functions.calendar import HOUR_MS, time_bucket_start
from playmart.operators.ranking import top_n_per_group
from playmart.plans.fact import StagedFact
from playmart.plans.plays import filter_not_null, user_plays
from playmart.schemas import Table, fields
from playmart.sources.layout import in_partitions, collect_partition_labels
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

CHART_HOURS = 24
CHART_STEP_HOURS = 6

HOURLY_LISTENING = Table(
    "hourly_listening",
    fields(
        hour_start="timestamp_ntz",
        userid="bigint",
        n_plays="bigint",
        n_paid_plays="bigint",
        play_seconds="double",
    ),
    partition="CAST(hour_start AS DATE)",
)
HOURLY_PLAYS = Table(
    "hourly_plays",
    fields(
        hour_start="timestamp_ntz",
        n_plays="bigint",
        n_paid_plays="bigint",
        n_listeners="bigint",
        play_seconds="double",
    ),
)
STEP_PLAYS = Table(
    "artist_step_plays",
    fields(step_start="timestamp_ntz", artist_id="string", n_plays="bigint"),
    partition="unix_date(CAST(step_start AS DATE))",
)
ARTIST_CHART = Table(
    "artist_chart",
    fields(
        window_start="timestamp_ntz", artist_id="string", place="int", n_plays="bigint"
    ),
)


def update_hourly_plays(warehouse: Warehouse, events: DataFrame) -> None:
    """Add ``events`` to the hourly metrics. Per-user hourly sums keep listener counts exact."""
    by_hour_and_user = user_plays(events).groupBy(
        time_bucket_start("ts", HOUR_MS).alias("hour_start"), "userid"
    )
    batch_totals = by_hour_and_user.agg(
        count("*").alias("n_plays"),
        count_if(col("level") == "paid").alias("n_paid_plays"),
        coalesce(F.sum("length"), lit(0.0)).alias("play_seconds"),
    )
    affected_days = _upsert_sums(
        warehouse, HOURLY_LISTENING, batch_totals, ["hour_start", "userid"]
    )
    user_totals = warehouse.read(HOURLY_LISTENING, affected_days)
    metrics = user_totals.groupBy("hour_start").agg(
        F.sum("n_plays").alias("n_plays"),
        F.sum("n_paid_plays").alias("n_paid_plays"),
        count("*").alias("n_listeners"),
        F.sum("play_seconds").alias("play_seconds"),
    )
    _replace_days(
        warehouse,
        HOURLY_PLAYS,
        in_partitions(HOURLY_LISTENING.partition, affected_days),
        metrics,
    )


def update_artist_chart(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, size: int = 10
) -> None:
    """Aggregate ``events`` into six-hour steps and re-rank the affected sliding windows.

    Counts are stored once per step, partitioned by epoch day. A step belongs to windows that start
    on the same day or the previous day, and those windows can extend into the next day.
    """
    step_start = time_bucket_start("ts", CHART_STEP_HOURS * HOUR_MS).alias("step_start")
    fact = StagedFact.of(events, songs)
    batch_totals = filter_not_null(
        fact.coarse_totals([step_start], ["artist_id"]), "step_start"
    )
    affected_days = _upsert_sums(
        warehouse, STEP_PLAYS, batch_totals, ["step_start", "artist_id"]
    )

    def shift_days(*offsets: int) -> list[str]:
        return sorted(
            {str(int(day) + offset) for day in affected_days for offset in offsets}
        )

    hour_offsets = range(0, CHART_HOURS, CHART_STEP_HOURS)
    window_starts = array(
        *(expr(f"step_start - INTERVAL {hours} HOURS") for hours in hour_offsets)
    )
    step_totals = warehouse.read(STEP_PLAYS, shift_days(-1, 0, 1))
    is_affected = in_partitions(
        "unix_date(CAST(window_start AS DATE))", shift_days(-1, 0)
    )
    windows = step_totals.withColumn("window_start", explode(window_starts)).where(
        is_affected
    )
    totals = windows.groupBy("window_start", "artist_id").agg(
        F.sum("n_plays").alias("n_plays")
    )
    chart = top_n_per_group(
        totals, ["window_start"], [desc("n_plays"), "artist_id"], size
    )
    _replace_days(warehouse, ARTIST_CHART, is_affected, chart)


def _upsert_sums(
    warehouse: Warehouse, table: Table, batch_totals: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Add ``batch_totals`` (one row per key) to the stored sums and return the affected days."""
    batch_totals = materialize(batch_totals)
    if not warehouse.is_filled(table):
        return warehouse.replace(table, batch_totals).partitions
    affected_days = collect_partition_labels(table, batch_totals)
    sum_exprs = [F.sum(name).alias(name) for name in table.columns if name not in keys]
    merged_df = (
        warehouse.read(table, affected_days)
        .unionByName(batch_totals)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return warehouse.replace_partitions(table, affected_days, merged_df).partitions


def _replace_days(
    warehouse: Warehouse, table: Table, is_affected: Column, updated_df: DataFrame
) -> None:
    """Replace the affected days. The table has a few dozen rows per day, so it is fully rewritten."""
    unchanged_df = warehouse.read(table).where(~is_affected)
    warehouse.replace(table, unchanged_df.unionByName(updated_df).hint("rebalance"))
