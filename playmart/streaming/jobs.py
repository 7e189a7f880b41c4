"""Entry points for the streaming jobs.

Each job streams from a data directory, maintains its tables in the warehouse at ``warehouse_dir``
(by default a new one in the shared checkpoint directory) and returns its main table. It stops after
processing all available data, and the next run with the same warehouse processes only new files.
Given a trigger interval ``every``, such as '5 minutes', it keeps running instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sizing import estimated_bytes
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, USERS
from playmart.sources.delivery import Delivery
from playmart.sources.staging import read_events_stream, read_songs, read_staging
from playmart.sources.warehouse import Warehouse
from playmart.streaming import dashboards, ingest, spells, star
from playmart.streaming.runner import BatchHandler, run


def stream_load_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage incoming log lines exactly once, quarantining invalid lines."""
    delivery = Delivery.at(spark, data_dir)
    handler = partial(ingest.load_lines, keys=delivery.log_keys)
    lines = delivery.follow_logs()
    warehouse = run("load_events", lines, warehouse_dir, handler, every, STAGING_EVENTS)
    staged_events = warehouse.read(STAGING_EVENTS, hidden=True)
    return staged_events.select("file_path", "line_no", *STAGING_EVENTS.columns)


def stream_dedupe_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate events so redeliveries, however late, do not inflate play counts."""
    events = read_events_stream(spark, data_dir)
    warehouse = run(
        "dedupe_events", events, warehouse_dir, ingest.keep_first_copies, every
    )
    return warehouse.read(ingest.DISTINCT_EVENTS)


def stream_late_song_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the event and song streams, allowing a song to arrive up to seven days after a play."""
    delivery = Delivery.at(spark, data_dir)
    records = delivery.follow_logs().unionByName(
        delivery.follow_songs(), allowMissingColumns=True
    )
    handler = partial(ingest.join_late_songs, keys=delivery.log_keys)
    return run("late_song_join", records, warehouse_dir, handler, every).read(
        ingest.JOINED_PLAYS
    )


def stream_songplays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally load the fact and time tables from the event stream and stored song catalog."""
    events = read_events_stream(spark, data_dir)
    n_bytes = max(map(estimated_bytes, read_staging(spark, data_dir)))
    handler = _with_catalog(partial(star.grow_fact, n_bytes=n_bytes), data_dir)
    return run("songplays", events, warehouse_dir, handler, every, SONGPLAYS).read(
        SONGPLAYS
    )


def stream_users_dim(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the users dimension from events that may arrive out of order."""
    events = read_events_stream(spark, data_dir)
    return run("users", events, warehouse_dir, star.update_users, every, USERS).read(
        USERS
    )


def stream_hourly_plays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain play counts, listener counts and listening time per hour of event time."""
    events = read_events_stream(spark, data_dir)
    warehouse = run(
        "hourly_plays", events, warehouse_dir, dashboards.update_hourly_plays, every
    )
    return warehouse.read(dashboards.HOURLY_PLAYS)


def stream_artist_chart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top ten artists over a 24-hour window that slides every six hours."""
    events = read_events_stream(spark, data_dir)
    handler = _with_catalog(dashboards.update_artist_chart, data_dir)
    return run("artist_chart", events, warehouse_dir, handler, every).read(
        dashboards.ARTIST_CHART
    )


def stream_listening_spells(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each user's plays by inactivity gap, ignoring the app's session IDs."""
    events = read_events_stream(spark, data_dir)
    warehouse = run(
        "listening_spells", events, warehouse_dir, spells.update_spells, every
    )
    return warehouse.read(spells.LISTENING_SESSIONS)


def _with_catalog(
    handle_batch: Callable[[Warehouse, DataFrame, DataFrame], None], data_dir: str
) -> BatchHandler:
    """Reload the song catalog for each micro-batch so a long-running stream sees new songs."""

    def handler(warehouse: Warehouse, events: DataFrame) -> None:
        handle_batch(warehouse, events, read_songs(warehouse.spark, data_dir))

    return handler
