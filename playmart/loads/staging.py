"""Load a delivery's JSON records into the staging tables and route invalid ones to reject tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.operators.joins import null_safe_anti_join, lookup_join
from playmart.plans import updates
from playmart.schemas import (
    REJECT_TABLES,
    LOADED_LOGS,
    LOADED_SONG_FILES,
    PENDING_EVENTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources import feeds
from playmart.sources.delivery import Delivery
from playmart.sources.erased import redact_erased, exclude_erased
from playmart.sources.json_files import with_line_numbers
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse


def append_events(
    warehouse: Warehouse, lines: DataFrame, keys: Sequence[feeds.Key]
) -> DataFrame:
    """Stage and return the valid log lines. Invalid lines are stored with a rejection reason."""
    parsed = redact_erased(warehouse, feeds.parse_log_lines(lines, keys))
    return _append_to_staging(warehouse, parsed, STAGING_EVENTS, LOADED_LOGS)


def append_songs(warehouse: Warehouse, song_files: DataFrame) -> DataFrame:
    """Stage and return the valid song records. Invalid files are stored with a rejection reason."""
    return _append_to_staging(
        warehouse, feeds.parse_song_files(song_files), STAGING_SONGS, LOADED_SONG_FILES
    )


def validate_events(
    warehouse: Warehouse, delivery: Delivery, columns: Sequence[str]
) -> DataFrame:
    """Return the given ``columns`` of a delivery's valid events. Only rejected lines are stored."""
    unused_columns = [name for name in STAGING_EVENTS.columns if name not in columns]
    parsed = redact_erased(warehouse, delivery.parsed_lines()).drop(*unused_columns)
    return _validate_records(warehouse, parsed, STAGING_EVENTS)


def validate_songs(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Return a delivery's valid song records. Only rejected files are stored."""
    return _validate_records(
        warehouse, feeds.parse_song_files(delivery.song_files), STAGING_SONGS
    )


def stage_events(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Return all valid events in a delivery. Those from new files are staged and marked pending."""
    parsed = redact_erased(warehouse, delivery.parsed_lines())
    with leaving_pending(warehouse):
        if not warehouse.is_filled(LOADED_LOGS):
            # Every file is new, so the staged events are the full result; skip materializing a copy.
            return _append_to_staging(warehouse, parsed, STAGING_EVENTS, LOADED_LOGS)
        parsed = materialize(parsed)
        new_records = exclude_listed_files(warehouse, parsed, LOADED_LOGS)
        _append_to_staging(warehouse, new_records, STAGING_EVENTS, LOADED_LOGS)
        return parsed.where(feeds.is_good())


@contextmanager
def leaving_pending(warehouse: Warehouse) -> Iterator[None]:
    """Mark events staged in this context as pending, so the next load adds them to the star schema."""
    existing = set(warehouse.stored(STAGING_EVENTS).folders)
    yield
    added = [
        folder
        for folder in warehouse.stored(STAGING_EVENTS).folders
        if folder not in existing
    ]
    if added and (warehouse.is_filled(SONGPLAYS) or warehouse.is_filled(USERS)):
        warehouse.create(
            PENDING_EVENTS, [*warehouse.stored(PENDING_EVENTS).folders, *added]
        )


def upsert_catalog(warehouse: Warehouse, song_records: DataFrame) -> None:
    """Upsert delivered songs into staging by song ID. Sets ``file_path`` to null on all rows."""
    catalog = warehouse.read(STAGING_SONGS)
    incoming = updates.deduplicate_delivered_songs(song_records)
    merged = updates.merge_catalog(catalog, incoming)
    warehouse.replace(STAGING_SONGS, merged.withColumn("file_path", lit(None)))


def stage_delivery(
    warehouse: Warehouse, delivery: Delivery
) -> tuple[DataFrame, DataFrame]:
    """Stage a delivery and return the events and song records not yet applied to the star schema.

    Events are appended and songs are upserted by song ID. Previously loaded files are skipped,
    but pending events are returned along with the new ones.
    """

    def load_events() -> DataFrame:
        lines = _read_new_records(
            warehouse, LOADED_LOGS, delivery.log_files, delivery.log_lines_of
        )
        return append_events(warehouse, lines, delivery.log_keys).select(
            *STAGING_EVENTS.columns
        )

    def load_songs() -> DataFrame:
        song_files = delivery.song_files
        new_files = _read_new_records(
            warehouse, LOADED_SONG_FILES, lambda: song_files, song_files.where
        )
        records = materialize(feeds.parse_song_files(new_files))
        run_concurrently(
            warehouse.spark,
            lambda: upsert_catalog(warehouse, records.where(feeds.is_good())),
            lambda: _record_load_metadata(
                warehouse, records, records, STAGING_SONGS, LOADED_SONG_FILES
            ),
        )
        return records.where(feeds.is_good())

    events, song_records = run_concurrently(warehouse.spark, load_events, load_songs)
    events = events.union(warehouse.read(PENDING_EVENTS))
    warehouse.drop(PENDING_EVENTS)
    return events, song_records


def exclude_listed_files(
    warehouse: Warehouse, records: DataFrame, manifest: Table
) -> DataFrame:
    """Return the ``records`` whose source file is not listed in ``manifest``."""
    if not warehouse.is_filled(manifest):
        return records
    return lookup_join(records, warehouse.read(manifest), manifest.columns, "left_anti")


def _read_new_records(
    warehouse: Warehouse,
    manifest: Table,
    list_files: Callable[[], DataFrame],
    read_files: Callable[[Column], DataFrame],
) -> DataFrame:
    """Read records from files not yet loaded. Files older than the oldest new one are not opened."""
    if not warehouse.is_filled(manifest):
        return read_files(lit(True))
    loaded_files = warehouse.read(manifest)
    join_keys = manifest.columns
    new_files = (
        list_files()
        .select(*join_keys)
        .distinct()
        .join(loaded_files, join_keys, "left_anti")
    )
    min_delivered_at = new_files.agg(F.min("delivered_at").cast("string")).first()[0]
    is_recent = col("delivered_at") >= lit(min_delivered_at).cast("timestamp_ntz")
    return lookup_join(
        read_files(is_recent), loaded_files.where(is_recent), join_keys, "left_anti"
    )


def _append_to_staging(
    warehouse: Warehouse, parsed: DataFrame, table: Table, manifest: Table
) -> DataFrame:
    """Read, parse and stage the records in one pass, then derive load metadata from its output."""
    valid, remaining = warehouse.append_where(table, parsed, feeds.is_good())
    _record_load_metadata(
        warehouse, valid.unionByName(remaining), remaining, table, manifest
    )
    return valid


def _record_load_metadata(
    warehouse: Warehouse,
    records: DataFrame,
    reject_candidates: DataFrame,
    table: Table,
    manifest: Table,
) -> None:
    """Add the source files of materialized ``records`` to ``manifest`` and store the rejects.

    ``reject_candidates`` must include every invalid record.
    """
    run_concurrently(
        warehouse.spark,
        lambda: _store_rejected_records(
            warehouse, table, reject_candidates, among=records
        ),
        lambda: warehouse.append(
            manifest, records.select(*manifest.columns).distinct()
        ),
    )


def _validate_records(
    warehouse: Warehouse, parsed: DataFrame, table: Table
) -> DataFrame:
    records = materialize(parsed)
    _store_rejected_records(warehouse, table, records, among=records)
    return records.where(feeds.is_good())


def _store_rejected_records(
    warehouse: Warehouse, table: Table, records: DataFrame, among: DataFrame
) -> None:
    """Store the invalid rows of materialized ``records``, skipping any already in the reject table."""
    reject_table = REJECT_TABLES[table]
    rejects = with_line_numbers(records.where(feeds.is_bad()), among).select(
        *reject_table.columns
    )
    if warehouse.is_filled(reject_table):
        rejects = null_safe_anti_join(
            rejects, warehouse.read(reject_table), reject_table.columns[:-1]
        )
    warehouse.append(reject_table, exclude_erased(warehouse, rejects))
