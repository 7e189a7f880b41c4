"""Entry points for the approximate analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.fact import read_fact
from playmart.sketches import listeners, plays
from playmart.sources.staging import read_events
from playmart.sources.warehouse import Warehouse


def approx_artist_listeners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily sketches per artist, and estimate monthly and all-time distinct listeners."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_sketches = listeners.build_daily_listener_sketches(read_fact(spark, data_dir))
    stored_table = warehouse.replace(listeners.DAILY_LISTENERS, daily_sketches)
    warehouse.publish()
    return listeners.estimate_listeners_by_period(stored_table.read(spark))


def approx_similar_listeners(
    spark: SparkSession, data_dir: str, min_songs: int = 10
) -> DataFrame:
    """Find pairs of users who play similar sets of songs, without an all-pairs comparison."""
    return listeners.find_similar_listeners(read_fact(spark, data_dir), min_songs)


def approx_heavy_songs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter songs in the raw plays with bounded memory and without shuffling titles."""
    return plays.find_heavy_hitter_songs(read_events(spark, data_dir), min_share)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration per week."""
    return plays.estimate_session_quantiles(read_events(spark, data_dir))
