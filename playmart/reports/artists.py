"""Reports on artist popularity trends, audience retention and geographic origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    expr,
    floor,
    isnull,
    lag,
    lit,
    pmod,
    unix_date,
    when,
)

from playmart.functions.calendar import month_start, utc_date, week_start
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.plans.fact import Fact
from playmart.sources.scratch import materialize

RECENT_DAYS = 7
BASELINE_DAYS = 28


def _build_play_count_histogram(totals: DataFrame, period_col: str) -> DataFrame:
    """Count artists by period and play count.

    A period with N plays has fewer than sqrt(2N) distinct play counts, so window partitions stay
    small over the histogram, unlike over individual artists.
    """
    return totals.groupBy(period_col, "n_plays").agg(count("*").alias("n_artists"))


def _sum_above(value: Column, period_col: str) -> Column:
    """Sum ``value`` over the rows with a higher play count in the same period."""
    return (
        F.sum(value).over(Window.partitionBy(period_col).orderBy(desc("n_plays")))
        - value
    )


def artist_trend(fact: Fact) -> DataFrame:
    """Compute each artist's weekly plays, share, rank (equal for ties) and week-over-week change."""
    week = week_start("ts").alias("week_start")
    weekly = materialize(fact.coarse_totals([week], ["artist_id"]))
    week_plays = F.sum(expr("n_plays * n_artists")).over(
        Window.partitionBy("week_start")
    )
    rank_lookup = _build_play_count_histogram(weekly, "week_start").select(
        "week_start",
        "n_plays",
        (col("n_plays") / week_plays).alias("share"),
        (_sum_above(col("n_artists"), "week_start") + 1).cast("int").alias("week_rank"),
    )

    artist_window = Window.partitionBy("artist_id").orderBy("week_start")
    played_last_week = lag("week_start").over(artist_window) == date_sub(
        "week_start", 7
    )
    previous_plays = when(
        played_last_week, lag("n_plays").over(artist_window)
    ).otherwise(0)
    ranked = lookup_join(weekly, rank_lookup, ["week_start", "n_plays"])
    return ranked.select(
        "artist_id",
        "week_start",
        "n_plays",
        "share",
        "week_rank",
        previous_plays.alias("previous_plays"),
    ).withColumn("play_change", expr("n_plays - previous_plays"))


def trending_artists(fact: Fact, top_n: int = 10) -> DataFrame:
    """Return each day's top artists by lift: trailing-week plays over the prior four weeks' mean.

    Add-one smoothing on both sides of the ratio keeps the lift finite for new artists.
    """
    daily = fact.coarse_totals([utc_date("ts").alias("play_date")], ["artist_id"])
    artist_window = Window.partitionBy("artist_id").orderBy(unix_date("play_date"))
    recent = F.sum("n_plays").over(artist_window.rangeBetween(1 - RECENT_DAYS, 0))
    total = F.sum("n_plays").over(
        artist_window.rangeBetween(1 - RECENT_DAYS - BASELINE_DAYS, 0)
    )
    baseline = col("earlier_plays") / (BASELINE_DAYS // RECENT_DAYS)
    lifts = daily.withColumns(
        {"recent_plays": recent, "earlier_plays": total - recent}
    ).withColumn("lift", (col("recent_plays") + 1) / (baseline + 1))
    chart = top_n_per_group(lifts, ["play_date"], [desc("lift"), "artist_id"], top_n)
    return chart.select(
        "play_date", "artist_id", "place", "recent_plays", "earlier_plays", "lift"
    )


def audience_turnover(fact: Fact) -> DataFrame:
    """Count new, retained, returning and churned listeners per artist and month."""
    event_cols = ["userid", month_start("ts").alias("month_start")]
    audience = fact.rows(event_cols, ["artist_id"]).drop("n").distinct()
    previous_month = add_months("month_start", -1)

    listener_window = Window.partitionBy("artist_id", "userid").orderBy("month_start")
    monthly = (
        audience.withColumn("last_seen", lag("month_start").over(listener_window))
        .groupBy("artist_id", "month_start")
        .agg(
            count("*").alias("n_listeners"),
            count_if(isnull("last_seen")).alias("n_new"),
            count_if(col("last_seen") == previous_month).alias("n_retained"),
            count_if(col("last_seen") < previous_month).alias("n_returned"),
        )
    )
    artist_window = Window.partitionBy("artist_id").orderBy("month_start")
    churned = lag("n_listeners").over(artist_window) - col("n_retained")
    played_last_month = lag("month_start").over(artist_window) == previous_month
    return monthly.withColumn("n_lost", when(played_last_month, churned).otherwise(0))


def play_concentration(fact: Fact) -> DataFrame:
    """Compute the monthly Gini index and the fewest artists accounting for 50% and 80% of plays."""
    monthly = fact.coarse_totals(
        [month_start("ts").alias("month_start")], ["artist_id"]
    )
    month_window = Window.partitionBy("month_start")
    plays = expr("n_plays * n_artists")
    histogram = _build_play_count_histogram(monthly, "month_start").withColumns(
        {
            "artists_above": _sum_above(col("n_artists"), "month_start"),
            "plays_above": _sum_above(plays, "month_start"),
            "all_artists": F.sum("n_artists").over(month_window),
            "all_plays": F.sum(plays).over(month_window),
        }
    )

    def count_artists_for_share(percent: int) -> Column:
        shortfall = f"({percent} * all_plays - 100 * plays_above)"
        artists_from_bin = expr(
            f"({shortfall} + 100 * n_plays - 1) div (100 * n_plays)"
        )
        reaches_target = artists_from_bin.between(1, col("n_artists"))
        min_artists = F.min(
            when(reaches_target, col("artists_above") + artists_from_bin)
        )
        return min_artists.alias(f"artists_for_{percent}")

    # In the sum of pairwise differences, an artist's play count is added once for each artist
    # with fewer plays and subtracted once for each artist with more.
    rank_weight = expr("all_artists - n_artists - 2 * artists_above")
    pairwise_diff_sum = F.sum(
        plays.cast("decimal(18,0)") * rank_weight.cast("decimal(18,0)")
    )
    return histogram.groupBy("month_start").agg(
        F.sum(plays).alias("n_plays"),
        F.sum("n_artists").alias("n_artists"),
        count_artists_for_share(50),
        count_artists_for_share(80),
        (pairwise_diff_sum.cast("double") / F.sum("n_artists") / F.sum(plays)).alias(
            "gini"
        ),
    )


def origin_map(fact: Fact, cell_degrees: int = 10) -> DataFrame:
    """Count plays, artists and listeners per grid cell of artist location (null if missing or invalid)."""
    is_valid = expr("abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180")

    def bin_coordinate(axis: str) -> Column:
        degrees = floor(f"artist_{axis}")
        lower_bound = degrees - pmod(degrees, lit(cell_degrees))
        return when(is_valid, lower_bound).cast("int").alias(f"cell_{axis}")

    song_cols = [bin_coordinate("latitude"), bin_coordinate("longitude"), "artist_id"]
    plays = fact.rows(["userid"], song_cols)
    return plays.groupBy("cell_latitude", "cell_longitude").agg(
        F.sum("n").alias("n_plays"),
        count_distinct("artist_id").alias("n_artists"),
        count_distinct("userid").alias("n_listeners"),
    )
