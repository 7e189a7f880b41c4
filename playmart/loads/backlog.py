"""Process a backlog of deliveries in order, carrying unmatched plays forward.

A play stays pending until the catalog has a matching song with both ids. Each delivery is published
separately and depends only on the published tables, so an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.loads.incremental import append_new_plays, upsert
from playmart.loads.staging import stage_delivery
from playmart.loads.upkeep import count_rows
from playmart.operators.bags import union_all
from playmart.operators.joins import lookup_join, prefilter_by_keys
from playmart.plans import star, updates
from playmart.plans.plays import PLAY_PAGE, TRACK_KEY, key_by_track, user_plays
from playmart.schemas import (
    ARTISTS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    USERS,
    WAITING_PLAYS,
)
from playmart.session import run_concurrently
from playmart.sources.delivery import Delivery
from playmart.sources.layout import skip_write_shuffle
from playmart.sources.scratch import materialize, temporary_intermediates
from playmart.sources.warehouse import Warehouse

_COUNT_COLUMN_BY_TABLE = {
    **{table: f"n_{table.name}" for table in STAR},
    WAITING_PLAYS: "n_waiting",
}


def process_backlog(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> DataFrame:
    """Apply and publish each delivery in order. Returns the table row counts after each."""
    if not deliveries:
        raise ValueError("name at least one delivery")
    row_counts = []
    for delivery_no, delivery in enumerate(deliveries, 1):
        warehouse.refresh()
        _apply_backlog_delivery(warehouse, delivery)
        warehouse.publish()
        row_counts.append(
            count_rows(warehouse, list(_COUNT_COLUMN_BY_TABLE)).withColumn(
                "delivery_no", lit(delivery_no)
            )
        )
    table_names = [table.name for table in _COUNT_COLUMN_BY_TABLE]
    by_table = (
        union_all(row_counts).groupBy("delivery_no").pivot("table_name", table_names)
    )
    return by_table.sum("n_rows").toDF("delivery_no", *_COUNT_COLUMN_BY_TABLE.values())


@temporary_intermediates()
def _apply_backlog_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Apply a delivery, skipping user and artist updates older than their latest staged record."""
    before = warehouse.snapshot()
    user_history = before.read(STAGING_EVENTS).selectExpr(
        "userid AS user_id", "ts AS as_of"
    )
    artist_history = before.read(STAGING_SONGS).selectExpr("artist_id", "year AS as_of")
    (events, song_records), pending_plays = run_concurrently(
        warehouse.spark,
        lambda: stage_delivery(warehouse, delivery),
        lambda: _get_pending_plays(before),
    )
    # Few catalog songs match a pending play, so the join can usually avoid shuffling the plays.
    matching_songs = materialize(
        prefilter_by_keys(
            key_by_track(_read_valid_songs(warehouse)), pending_plays, *TRACK_KEY
        ).distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert(warehouse, USERS, star.get_latest_plays(events), user_history),
        lambda: upsert(
            warehouse, SONGS, updates.deduplicate_delivered_songs(song_records)
        ),
        lambda: upsert(
            warehouse,
            ARTISTS,
            updates.deduplicate_delivered_artists(song_records),
            artist_history,
        ),
        lambda: append_new_plays(
            warehouse, _with_resolved_plays(events, pending_plays, matching_songs)
        ),
        lambda: _update_pending_plays(warehouse, events, pending_plays, matching_songs),
    )


def _get_pending_plays(warehouse: Warehouse) -> DataFrame:
    """Return the pending plays, initializing the table from staged events if it does not exist."""
    if WAITING_PLAYS not in warehouse:
        staged_plays = _plays(warehouse.read(STAGING_EVENTS))
        warehouse.replace(
            WAITING_PLAYS,
            skip_write_shuffle(_find_unmatched_plays(warehouse, staged_plays)),
        )
    return warehouse.read(WAITING_PLAYS)


def _update_pending_plays(
    warehouse: Warehouse,
    events: DataFrame,
    pending_plays: DataFrame,
    matching_songs: DataFrame,
) -> None:
    """Remove resolved plays from the pending table and append the new unmatched plays."""
    warehouse.replace(
        WAITING_PLAYS,
        skip_write_shuffle(
            lookup_join(pending_plays, matching_songs, TRACK_KEY, "left_anti")
        ),
    )
    warehouse.append(WAITING_PLAYS, _find_unmatched_plays(warehouse, _plays(events)))


def _with_resolved_plays(
    events: DataFrame, pending_plays: DataFrame, matching_songs: DataFrame
) -> DataFrame:
    """Union ``events`` with the ``pending_plays`` that now match a song."""
    resolved_plays = materialize(
        lookup_join(pending_plays, matching_songs, TRACK_KEY, "left_semi")
    )
    resolved_events = resolved_plays.withColumn("page", lit(PLAY_PAGE))
    return events.select(*resolved_events.columns).union(resolved_events)


def _find_unmatched_plays(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    return star.find_unmatched_plays(plays, _read_valid_songs(warehouse))


def _read_valid_songs(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(STAGING_SONGS).where(SONGS.is_complete())


def _plays(events: DataFrame) -> DataFrame:
    return user_plays(events).select(*WAITING_PLAYS.columns)
