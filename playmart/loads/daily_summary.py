"""Maintain a daily summary of plays and listeners that handles late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from playmart.functions.calendar import utc_date, utc_date_sql
from playmart.operators.bags import find_new_rows
from playmart.operators.joins import prefilter_by_keys
from playmart.plans.plays import user_plays
from playmart.schemas import Table, fields
from playmart.sources.layout import collect_partition_labels
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

# Distinct counts are not additive, so the underlying plays are stored, partitioned by date.
SUMMARISED_PLAYS = Table(
    "summarised_plays",
    fields(userid="bigint", ts="bigint", artist="string", song="string"),
    partition=utc_date_sql("ts"),
)
DAILY_SUMMARY = Table(
    "daily_summary",
    fields(play_date="date", n_plays="bigint", n_listeners="bigint"),
    primary_key="play_date",
    partition="play_date",
)


def _plays(events: DataFrame) -> DataFrame:
    return user_plays(events).select(*SUMMARISED_PLAYS.columns)


def _aggregate_daily_plays(plays: DataFrame) -> DataFrame:
    by_date = plays.groupBy(utc_date("ts").alias("play_date"))
    return materialize(
        by_date.agg(
            count("*").alias("n_plays"), count_distinct("userid").alias("n_listeners")
        )
    )


def build_summary(warehouse: Warehouse, events: DataFrame) -> None:
    """Summarise all of ``events`` from scratch."""
    plays = warehouse.replace(SUMMARISED_PLAYS, _plays(events).distinct())
    warehouse.replace(
        DAILY_SUMMARY, _aggregate_daily_plays(plays.read(warehouse.spark))
    )


def restate_summary(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Merge ``events`` into the summary and return before and after counts for each changed date.

    Duplicate plays are ignored. Only the events' date partitions are read, and only those with
    new plays are rewritten.
    """
    plays = materialize(_plays(events))
    existing = warehouse.read(
        SUMMARISED_PLAYS, collect_partition_labels(SUMMARISED_PLAYS, plays)
    )
    appended = warehouse.append(
        SUMMARISED_PLAYS, find_new_rows(plays, prefilter_by_keys(existing, plays, "ts"))
    )

    dates = appended.partitions
    before = warehouse.read(DAILY_SUMMARY, dates)
    recomputed = _aggregate_daily_plays(warehouse.read(SUMMARISED_PLAYS, dates))
    after = warehouse.replace_partitions(DAILY_SUMMARY, dates, recomputed).read(
        warehouse.spark
    )
    return (
        before.toDF("play_date", "plays_before", "listeners_before")
        .join(
            after.toDF("play_date", "plays_after", "listeners_after"),
            "play_date",
            "right",
        )
        .fillna(0)
    )
