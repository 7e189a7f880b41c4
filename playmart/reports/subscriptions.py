"""Subscription reports: conversion, upgrades and downgrades, and royalty allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    month,
    try_divide,
    when,
    year,
)

from playmart.functions.calendar import month_start
from playmart.operators.joins import lookup_join
from playmart.plans.fact import Fact
from playmart.plans.history import find_level_changes
from playmart.plans.plays import filter_not_null
from playmart.sources.scratch import materialize

OFFER_PAGE = "Plans"


def upgrade_funnel(events: DataFrame, offer_page: str = OFFER_PAGE) -> DataFrame:
    """Compute the monthly funnel of free users, those who saw the offer and those who upgraded.

    A conversion is a paid-level event after the offer, in the same month or the next.
    """
    is_free = col("level") == "free"
    with_month = filter_not_null(events, "userid", "ts").withColumn(
        "month_start", month_start("ts")
    )
    user_months = with_month.groupBy("month_start", "userid").agg(
        bool_or(is_free).alias("was_free"),
        F.min(when(is_free & (col("page") == offer_page), col("ts"))).alias(
            "first_offer"
        ),
        expr("max(IF(level = 'paid', ts, NULL)) AS last_paid"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    conversion_window = (
        Window.partitionBy("userid").orderBy(month_index).rangeBetween(0, 1)
    )
    funnel = (
        user_months.withColumn("last_paid", F.max("last_paid").over(conversion_window))
        .where("was_free")
        .groupBy("month_start")
        .agg(
            count("*").alias("n_free"),
            count("first_offer").alias("n_saw_offer"),
            expr("count_if(last_paid > first_offer) AS n_upgraded"),
        )
    )
    return funnel.withColumn("conversion", try_divide("n_upgraded", "n_saw_offer"))


def subscription_movements(events: DataFrame) -> DataFrame:
    """Count users first seen as paying, upgrades, downgrades and the net change per month."""
    paid_transitions = find_level_changes(events).where(
        "level = 'paid' OR previous_level = 'paid'"
    )
    monthly_counts = paid_transitions.groupBy(
        month_start("ts").alias("month_start")
    ).agg(
        expr("count_if(previous_level IS NULL) AS n_new_paying"),
        expr("count_if(previous_level != 'paid') AS n_upgrades"),
        expr("count_if(previous_level = 'paid') AS n_downgrades"),
    )
    return monthly_counts.withColumn(
        "net_change", expr("n_new_paying + n_upgrades - n_downgrades")
    )


def royalty_shares(fact: Fact) -> DataFrame:
    """Compute each artist's monthly share of subscription fees under two allocation models.

    ``pooled_share`` (pro rata) weights all paid plays equally, so one very active account can skew
    payouts. ``listener_share`` (user-centric) splits each paying user's fee across their own plays.
    """
    month_key = ["month_start"]
    listener_key = ["month_start", "userid"]
    event_cols = [month_start("ts").alias("month_start"), "userid"]
    paid_play_counts = materialize(
        fact.where("level = 'paid'").totals(event_cols, ["artist_id"])
    )
    listener_totals = materialize(
        paid_play_counts.groupBy(*listener_key).agg(F.sum("n_plays").alias("own_plays"))
    )
    monthly_totals = listener_totals.groupBy(*month_key).agg(
        F.sum("own_plays").alias("all_plays"), count("*").alias("all_fees")
    )

    by_artist_month = lookup_join(
        paid_play_counts, listener_totals, listener_key
    ).groupBy(*month_key, "artist_id")
    artist_totals = by_artist_month.agg(
        F.sum("n_plays").alias("n_plays"), expr("sum(n_plays / own_plays) AS fees")
    )
    return lookup_join(
        artist_totals,
        materialize(monthly_totals),
        month_key,
        sample_from=paid_play_counts,
    ).selectExpr(
        *month_key,
        "artist_id",
        "n_plays",
        "n_plays / all_plays AS pooled_share",
        "fees / all_fees AS listener_share",
    )
