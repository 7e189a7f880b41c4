"""Entry points for the report jobs.

Each job reads a data directory or a warehouse. Reports on fact rows use the warehouse's fact
table if it exists, and otherwise join the staged plays to the catalog at query time.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.loads.star import build_missing_tables
from playmart.plans.fact import read_fact
from playmart.reports import (
    adhoc,
    artists,
    charts,
    listeners,
    sessions,
    subscriptions,
    usage,
)
from playmart.schemas import SONGPLAYS, SONGS, STAR
from playmart.sources.results import publish_table
from playmart.sources.staging import read_events
from playmart.sources.warehouse import Warehouse


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run an ad hoc Spark SQL query against a single snapshot of the published tables.

    Range filters on ``songplays.start_time`` prune monthly partitions, and ``songplays`` joins to
    ``songs`` without a shuffle. Write statements are rejected.
    """
    return adhoc.run_query(Warehouse.existing(spark, warehouse_dir), sql)


def artist_audiences(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = datetime(2025, 1, 20),
    end: datetime = datetime(2025, 2, 17),
) -> DataFrame:
    """Query all five star schema tables for the audience of each artist's releases in a time range.

    Inner join semantics apply: duplicate dimension keys inflate ``n_joined``, and plays with no
    matching user or artist are dropped. ``n_plays`` and ``n_listeners`` count distinct IDs.
    """
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, *STAR)
    return adhoc.run_query(
        warehouse, adhoc.ARTIST_AUDIENCES_SQL, since=str(start), until=str(end)
    )


def listening_by_decade(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date = date.min,
) -> DataFrame:
    """Query the star schema for plays and listening hours by month and release decade."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, SONGPLAYS, SONGS)
    return adhoc.run_query(
        warehouse, adhoc.LISTENING_BY_DECADE_SQL, since=str(since.replace(day=1))
    )


def top_songs(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most played songs."""
    return charts.top_songs(read_fact(spark, data_dir), limit)


def top_artists(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the most played artists."""
    return charts.top_artists(read_fact(spark, data_dir), limit)


def weekly_song_chart(spark: SparkSession, data_dir: str, size: int = 40) -> DataFrame:
    """Build a weekly song chart with the previous week's rank, peak rank and weeks on the chart."""
    return charts.weekly_song_chart(read_fact(spark, data_dir), size)


def top_songs_by_location(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top songs per listener location, comparing local and overall popularity."""
    return charts.top_songs_by_location(read_fact(spark, data_dir), size)


def user_top_artists(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return each user's most played artists, with the user's top song by each."""
    return charts.user_top_artists(read_fact(spark, data_dir), size)


def artist_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly plays, share, rank and change for each artist."""
    return artists.artist_trend(read_fact(spark, data_dir))


def trending_artists(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return, per day, the artists whose trailing week most exceeds their own baseline."""
    return artists.trending_artists(read_fact(spark, data_dir), size)


def artist_audience_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned listeners per artist and month."""
    return artists.audience_turnover(read_fact(spark, data_dir))


def play_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's plays are among the top artists."""
    return artists.play_concentration(read_fact(spark, data_dir))


def artist_origin_map(
    spark: SparkSession, data_dir: str, cell_degrees: int = 10
) -> DataFrame:
    """Aggregate plays and listeners by artist location on a latitude/longitude grid."""
    return artists.origin_map(read_fact(spark, data_dir), cell_degrees)


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by hour of day, split into weekdays and weekends."""
    return usage.plays_by_hour(read_fact(spark, data_dir))


def plays_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a cube of dashboard totals over month, level and listener location."""
    cube = usage.plays_cube(read_fact(spark, data_dir))
    return publish_table("plays_cube", cube, warehouse_dir)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog songs played at least once, by release decade."""
    return usage.catalog_coverage(read_fact(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return usage.peak_concurrent_plays(read_events(spark, data_dir))


def listening_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, sessions and active days per user."""
    return listeners.listening_frequency(read_fact(spark, data_dir))


def active_listeners_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling daily, weekly and monthly active listener counts."""
    return listeners.active_listeners(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of first play."""
    return listeners.cohort_retention(read_events(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive listening days and longest break."""
    return listeners.listening_streaks(read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per app session with its time range, play metrics and exit page."""
    return sessions.session_summary(read_events(spark, data_dir))


def return_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of the time between a listener's sessions."""
    return sessions.return_gap_percentiles(read_events(spark, data_dir))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before half of it has played."""
    return sessions.skip_rates(read_events(spark, data_dir))


def usage_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and request error rates by app and device."""
    return usage.usage_by_device(read_events(spark, data_dir))


def shared_accounts(
    spark: SparkSession, data_dir: str, min_sessions: int = 3
) -> DataFrame:
    """Find accounts with concurrent listening sessions, such as shops, which distort the charts."""
    return listeners.shared_accounts(read_events(spark, data_dir), min_sessions)


def upgrade_funnel(
    spark: SparkSession, data_dir: str, offer_page: str = subscriptions.OFFER_PAGE
) -> DataFrame:
    """Count the free users who see the offer each month and those who then upgrade."""
    return subscriptions.upgrade_funnel(read_events(spark, data_dir), offer_page)


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paying users gained and lost per month."""
    return subscriptions.subscription_movements(read_events(spark, data_dir))


def royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of fees under the pro rata and user-centric models."""
    return subscriptions.royalty_shares(read_fact(spark, data_dir))
