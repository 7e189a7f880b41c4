"""Micro-batch handlers that update the fact table and the time and users dimensions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.loads.incremental import filter_new_plays, quarantine_new_rows
from playmart.loads.star import (
    FIRST_STREAMED_KEY,
    NEXT_KEY,
    append_songplays,
    create_bucketed_tables,
    split_candidates,
)
from playmart.operators.bags import union_all
from playmart.operators.ranking import get_latest_rows
from playmart.plans import star
from playmart.schemas import (
    LAST_EVENTS,
    MATCHED_COLUMNS,
    QUARANTINED_SONGPLAYS,
    SONGPLAYS,
    TIME,
    USERS,
)
from playmart.session import run_concurrently
from playmart.sources.layout import collect_partition_labels
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

PARTITIONED_USERS = replace(USERS, partition=LAST_EVENTS.partition)


def grow_fact(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, n_bytes: int
) -> None:
    """Append fact rows and new start times from ``events``, and quarantine incomplete rows.

    Plays written by batch loads before the stream started are skipped.

    Args:
        n_bytes: The total input size, used to choose the bucketing of a new fact table.
    """
    if not warehouse.is_filled(SONGPLAYS):
        create_bucketed_tables(warehouse, [SONGPLAYS], n_bytes)
        warehouse.create(TIME)
    elif TIME not in warehouse:
        warehouse.replace(TIME, star.build_time_dimension(warehouse.read(SONGPLAYS)))
    first_streamed_key = warehouse.notes.setdefault(
        FIRST_STREAMED_KEY, warehouse.notes.get(NEXT_KEY, 0)
    )
    complete_df, incomplete_df = split_candidates(
        star.fact_candidates(events, songs, *MATCHED_COLUMNS)
    )

    def quarantine() -> None:
        if first_streamed_key:
            quarantine_new_rows(warehouse, incomplete_df)
        else:
            warehouse.append(QUARANTINED_SONGPLAYS, incomplete_df)

    if first_streamed_key:
        complete_df = filter_new_plays(
            warehouse, complete_df, among=f"songplay_id < {first_streamed_key}"
        )
    run_concurrently(
        warehouse.spark, lambda: append_songplays(warehouse, complete_df), quarantine
    )


def update_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Merge ``events`` into the users table, rewriting only the affected shards.

    A newer play replaces a user's rows, a newer non-play event deletes them, a distinct play with
    the same timestamp adds a row, and an older event is ignored. The same rules apply to rows
    written by batch loads.
    """
    if not warehouse.is_filled(USERS):
        warehouse.create(PARTITIONED_USERS)
    elif not warehouse.stored(USERS).table.partition:
        warehouse.replace(PARTITIONED_USERS, warehouse.read(USERS, hidden=True))
    incoming_df = materialize(star.last_events(events))
    shards = collect_partition_labels(LAST_EVENTS, incoming_df)
    existing_users = warehouse.read(USERS, shards, hidden=True).withColumn(
        "is_play", lit(True)
    )
    candidates = union_all(
        [incoming_df, warehouse.read(LAST_EVENTS, shards), existing_users]
    )
    latest_df = get_latest_rows(candidates, "user_id", "as_of")
    written_df = warehouse.replace_partitions(LAST_EVENTS, shards, latest_df).read(
        warehouse.spark
    )
    warehouse.replace_partitions(PARTITIONED_USERS, shards, written_df.where("is_play"))
