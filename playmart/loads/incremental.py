"""Load a delivery incrementally with upserts and appends. The caller is responsible for publishing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from playmart.functions.calendar import utc_date_sql
from playmart.loads import staging
from playmart.loads.star import (
    FIRST_STREAMED_KEY,
    HAS_MERGED,
    append_songplays,
    split_candidates,
)
from playmart.operators.bags import stack_tables, find_new_rows
from playmart.operators.joins import (
    null_safe_anti_join,
    lookup_join,
    prefilter_by_keys,
    split_off_unique,
)
from playmart.operators.ranking import min_row_per_key
from playmart.operators.sizing import is_estimated_broadcastable
from playmart.plans import star, updates
from playmart.plans.plays import user_plays
from playmart.schemas import (
    ARTISTS,
    MATCHED_COLUMNS,
    PLAY_COLUMNS,
    QUARANTINED_SONGPLAYS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    USERS,
    WAITING_PLAYS,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.delivery import Delivery
from playmart.sources.layout import (
    in_partitions,
    skip_write_shuffle,
    format_partition_label,
)
from playmart.sources.scratch import materialize, temporary_intermediates
from playmart.sources.warehouse import Warehouse

# An incoming fact row that matches an existing row on these columns is a duplicate.
PLAY_DEDUP_KEY = ["start_time", "user_id", "session_id", "song_id"]

_USER_TIME_KEY = ["start_time", "user_id"]
_PLAY_DATE_SQL = "CAST(start_time AS DATE)"


def upsert(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    history: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``changes`` (at most one row per key), replacing all existing rows for each key.

    If the table has an ``as_of`` column, changes older than the existing rows are discarded.
    Returns the applied keys, with ``action`` set to 'inserted' or 'replaced'.

    Args:
        history: Keys with ``as_of`` values. The maximum per key is used instead of the stored one.
    """
    key = table.primary_key
    existing = warehouse.read(table, hidden=True)
    as_of = col("as_of") if "as_of" in existing.columns else lit(0)
    max_as_of = F.max(as_of).alias("_stored")
    existing_keys = existing.groupBy(key).agg(max_as_of, lit(True).alias("_is_known"))
    if history is not None:
        existing_keys = existing_keys.drop("_stored").join(
            history.groupBy(key).agg(max_as_of), key, "left"
        )
    is_new = isnull("_is_known")
    applied = materialize(
        changes.join(existing_keys, key, "left")
        .where(isnull("_stored") | (as_of >= col("_stored")))
        .select(
            *existing.columns,
            when(is_new, "inserted").otherwise("replaced").alias("action"),
        )
    )
    unchanged = lookup_join(existing, applied.select(key), [key], "left_anti")
    warehouse.replace(
        warehouse.stored(table).table, unchanged.unionByName(applied.drop("action"))
    )
    return applied.select(key, "action")


def with_actions(warehouse: Warehouse, table: Table, applied: DataFrame) -> DataFrame:
    """Return the stored table with each row's upsert ``action``, or 'kept' if unchanged."""
    rows = lookup_join(warehouse.read(table), applied, [table.primary_key], "left")
    return rows.fillna({"action": "kept"})


@temporary_intermediates()
def append_new_plays(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append and return the distinct fact rows from ``events`` that are not stored yet.

    Rows that violate NOT NULL constraints are quarantined.
    """
    candidates = star.fact_candidates(
        events, warehouse.read(STAGING_SONGS), *MATCHED_COLUMNS
    )
    return _append_new_plays(warehouse, materialize(candidates))


@temporary_intermediates()
def merge_plays(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append new plays as ``append_new_plays`` does, and store unmatched plays as pending."""
    joined = star.candidates_or_waiting(
        events, warehouse.read(STAGING_SONGS), *MATCHED_COLUMNS
    )
    candidates, unmatched = star.split_off_waiting(materialize(joined))

    def append_unmatched() -> None:
        existing = _read_matching_days(
            warehouse, WAITING_PLAYS, unmatched, utc_date_sql("ts")
        )
        if not is_estimated_broadcastable(existing):
            existing = prefilter_by_keys(existing, unmatched, "ts", "userid")
        warehouse.append(WAITING_PLAYS, find_new_rows(unmatched, existing))

    append_matched = partial(_append_new_plays, warehouse, candidates)
    return run_concurrently(warehouse.spark, append_matched, append_unmatched)[0]


def _append_new_plays(warehouse: Warehouse, candidates: DataFrame) -> DataFrame:
    """Deduplicate and append materialized ``candidates``. If large, shuffle only possible duplicates."""
    existing = _read_matching_days(warehouse, SONGPLAYS, candidates, _PLAY_DATE_SQL)
    if is_estimated_broadcastable(candidates):
        unique = candidates.limit(0)
        possible_duplicates = candidates
        existing_matches = prefilter_by_keys(existing, candidates, *_USER_TIME_KEY)
    else:
        unique, possible_duplicates, existing_matches = split_off_unique(
            candidates, existing, PLAY_DEDUP_KEY
        )
    # Joining on this flag retains a row that violates NOT NULL even if its key is already stored.
    is_valid = SONGPLAYS.is_complete().alias("ok")
    # Duplicates are rare, but Spark needs their materialized size to choose a broadcast join.
    existing_matches = materialize(existing_matches.select(*PLAY_DEDUP_KEY, is_valid))
    unseen = null_safe_anti_join(
        possible_duplicates.select("*", is_valid),
        existing_matches,
        existing_matches.columns,
    ).drop("ok")
    new_plays = unique.unionByName(min_row_per_key(unseen, PLAY_COLUMNS))
    valid_rows, invalid_rows = split_candidates(new_plays, like=candidates)
    warehouse.notes[HAS_MERGED] = True
    return run_concurrently(
        warehouse.spark,
        lambda: append_songplays(warehouse, valid_rows),
        lambda: quarantine_new_rows(warehouse, invalid_rows),
    )[0]


def quarantine_new_rows(warehouse: Warehouse, invalid_rows: DataFrame) -> None:
    """Quarantine the materialized ``invalid_rows``, skipping any that are already quarantined."""
    existing = _read_matching_days(
        warehouse, QUARANTINED_SONGPLAYS, invalid_rows, _PLAY_DATE_SQL
    )
    warehouse.append(QUARANTINED_SONGPLAYS, find_new_rows(invalid_rows, existing))


def filter_new_plays(
    warehouse: Warehouse, plays: DataFrame, among: str = "true"
) -> DataFrame:
    """Filter out materialized ``plays`` already in the fact table, and materialize the result.

    Args:
        among: A SQL predicate that selects the existing rows to deduplicate against.
    """
    existing = _read_matching_days(warehouse, SONGPLAYS, plays, _PLAY_DATE_SQL).where(
        among
    )
    return materialize(
        null_safe_anti_join(
            plays, prefilter_by_keys(existing, plays, *_USER_TIME_KEY), PLAY_DEDUP_KEY
        )
    )


def _read_matching_days(
    warehouse: Warehouse, table: Table, df: DataFrame, date_sql: str
) -> DataFrame:
    """Read ``table`` for the dates in ``df``. Other monthly partitions are pruned, other days never shuffled."""
    month_day_pairs = (
        df.selectExpr(f"string({table.partition})", f"string({date_sql})")
        .distinct()
        .collect()
    )
    months, days = (
        [format_partition_label(pair[index]) for pair in month_day_pairs]
        for index in (0, 1)
    )
    return warehouse.read(table, months).where(in_partitions(date_sql, days))


def _init_pending_plays(warehouse: Warehouse, before: Warehouse) -> None:
    """Create the pending table, if missing, from the unmatched plays staged in ``before``."""
    if WAITING_PLAYS not in warehouse:
        plays = user_plays(before.read(STAGING_EVENTS)).select(*WAITING_PLAYS.columns)
        unmatched = star.find_unmatched_plays(plays, before.read(STAGING_SONGS))
        warehouse.replace(WAITING_PLAYS, skip_write_shuffle(unmatched))


def upsert_staged_songs(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert the delivery's valid song records into the staged catalog and return them."""
    if SONGPLAYS in warehouse and warehouse.is_filled(STAGING_EVENTS):
        _init_pending_plays(warehouse, warehouse)
    records = staging.validate_songs(warehouse, delivery)
    staging.upsert_catalog(warehouse, records)
    return records


def merge_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Stage a delivery and merge it into the fact table only. Returns the appended rows."""
    _init_pending_plays(warehouse, warehouse)
    events, _ = run_concurrently(
        warehouse.spark,
        lambda: staging.stage_events(warehouse, delivery),
        lambda: upsert_staged_songs(warehouse, delivery),
    )
    return merge_plays(warehouse, events)


@temporary_intermediates()
def backfill(warehouse: Warehouse) -> DataFrame:
    """Move pending plays that now match the catalog into the fact table and return the new rows."""
    pending_plays = warehouse.read(WAITING_PLAYS)
    catalog = warehouse.read(STAGING_SONGS).where(SONGS.is_complete())
    track_keys = pending_plays.selectExpr("artist AS artist_name", "song AS title")
    # Few catalog songs match a pending play, so the join can usually avoid shuffling the plays.
    matching_songs = prefilter_by_keys(catalog, track_keys, *track_keys.columns)
    songs = materialize(
        matching_songs.select("artist_name", "song_id", "artist_id", *MATCHED_COLUMNS)
    )
    resolved_plays = star.join_with_songs(pending_plays, songs, *MATCHED_COLUMNS).where(
        SONGPLAYS.is_complete()
    )
    resolved_plays = materialize(resolved_plays)
    if warehouse.notes.keys() & {HAS_MERGED, FIRST_STREAMED_KEY}:
        # A pending play may have been redelivered and stored after its song was added.
        resolved_plays = filter_new_plays(warehouse, resolved_plays)
    backfilled, _ = run_concurrently(
        warehouse.spark,
        lambda: append_songplays(warehouse, resolved_plays),
        lambda: warehouse.replace(
            WAITING_PLAYS,
            skip_write_shuffle(star.find_unmatched_plays(pending_plays, songs)),
        ),
    )
    return backfilled


def apply_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Stage a delivery and merge it into all five star tables. Returns change counts per table."""
    before = warehouse.snapshot()
    (events, song_records), _ = run_concurrently(
        warehouse.spark,
        lambda: staging.stage_delivery(warehouse, delivery),
        lambda: _init_pending_plays(warehouse, before),
    )
    user_actions, song_actions, artist_actions, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert(warehouse, USERS, star.get_latest_plays(events)),
        lambda: upsert(
            warehouse, SONGS, updates.deduplicate_delivered_songs(song_records)
        ),
        lambda: upsert(
            warehouse, ARTISTS, updates.deduplicate_delivered_artists(song_records)
        ),
        lambda: merge_plays(warehouse, events),
    )
    return _summarise_changes(
        before,
        warehouse,
        {USERS: user_actions, SONGS: song_actions, ARTISTS: artist_actions},
    )


def _summarise_changes(
    before: Warehouse, after: Warehouse, actions: dict[Table, DataFrame]
) -> DataFrame:
    """Count changes per table. Tables without ``actions`` are append-only, with one new key per row."""
    tagged_dfs = [
        *((table.name, before.read(table).selectExpr("'before'")) for table in STAR),
        *((table.name, after.read(table).selectExpr("'after'")) for table in STAR),
        *((table.name, applied.select("action")) for table, applied in actions.items()),
    ]
    by_table = stack_tables(tagged_dfs, "kind string").groupBy("table_name")
    counts = by_table.agg(
        expr("count_if(kind = 'before') AS rows_before"),
        expr("count_if(kind = 'after') AS rows_after"),
        expr("count_if(kind = 'inserted') AS keys_added"),
        expr("count_if(kind = 'replaced') AS keys_replaced"),
    )
    is_upserted = col("table_name").isin([table.name for table in actions])
    keys_added = when(is_upserted, col("keys_added")).otherwise(
        expr("rows_after - rows_before")
    )
    return counts.withColumn("keys_added", keys_added)
