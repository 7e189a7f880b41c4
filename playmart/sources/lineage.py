"""Invalidate dependent tables after a reset, a rebuild or a new initial load."""

from __future__ import annotations

from playmart import schemas
from playmart.schemas import (
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)
from playmart.sources.warehouse import Warehouse

# Metadata tables describe their parent table's contents and are valid only alongside it.
LOAD_METADATA_TABLES = {
    STAGING_EVENTS: (schemas.LOADED_LOGS, schemas.REJECTED_LINES),
    STAGING_SONGS: (schemas.LOADED_SONG_FILES, schemas.REJECTED_FILES),
    SONGPLAYS: (schemas.QUARANTINED_SONGPLAYS, schemas.WAITING_PLAYS),
    SONGS: (schemas.QUARANTINED_SONGS,),
}
_DERIVED_TABLES = {
    STAGING_EVENTS: (
        schemas.SONGPLAYS_BY_DAY,
        schemas.PENDING_EVENTS,
        schemas.LOGS_BEFORE_STREAM,
    ),
    STAGING_SONGS: (schemas.SONGPLAYS_BY_DAY,),
    USERS: (schemas.LAST_EVENTS,),
}


def get_generation(warehouse: Warehouse, table: Table) -> int:
    """Return how many times ``table`` was reset. Stream progress is valid for one generation."""
    return warehouse.notes.get(f"generation_of_{table.name}", 0)


def reset_lineage(warehouse: Warehouse, table: Table) -> None:
    """Drop metadata and derived tables and bump the generation before ``table`` is replaced."""
    for stale_table in (
        *LOAD_METADATA_TABLES.get(table, ()),
        *_DERIVED_TABLES.get(table, ()),
    ):
        warehouse.drop(stale_table)
    warehouse.notes[f"generation_of_{table.name}"] = (
        get_generation(warehouse, table) + 1
    )
