"""Load nested fields from the raw JSON feeds into typed columns. The caller must publish."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.schemas import Field, Table, fields
from playmart.sources import feeds
from playmart.sources.delivery import Delivery, parse_json_path
from playmart.sources.erased import exclude_erased
from playmart.sources.json_files import select_numbered
from playmart.sources.results import store_table
from playmart.sources.warehouse import Warehouse

# The nested fields that the app currently sends, declared as column name, type and JSON path.
EVENT_FIELDS = (
    "userid bigint $.userId",
    "trial_arm string $['trial']['arm']",
    "trial_ts bigint $.trial.ts",
)
SONG_FIELDS = (
    "song_id string $.song_id",
    "album_title string $.album['title']",
    "first_tag string $.album.tags[0]",
)

FieldPaths = Mapping[Field, feeds.Key]

_SOURCE_FIELDS = fields(feed="string", file_path="string", line_no="bigint")
_REJECT_COLUMNS = [
    *(field.name for field in _SOURCE_FIELDS),
    "reason",
    "column_name",
    "line_text",
]
_DECLARATION_PATTERN = re.compile(
    r"([a-z][a-z0-9_]*) +(string|int|bigint|double) +(\$.*)"
)


def load_fields(
    warehouse: Warehouse,
    delivery: Delivery,
    event_fields: Sequence[str],
    song_fields: Sequence[str],
) -> DataFrame:
    """Write one row per valid record to ``nested_fields`` and return the rows.

    Each field is declared as 'NAME TYPE PATH'. Unresolved paths and the other feed's columns are
    null. Values are cast as in the staging loads, but without length limits. Records that are not
    JSON objects or contain an invalid numeric value go to ``rejected_nested_fields``.
    """
    event_paths = _parse_field_paths(event_fields)
    song_paths = _parse_field_paths(song_fields)
    table = Table("nested_fields", (*_SOURCE_FIELDS, *event_paths, *song_paths))
    if len(set(table.columns) - set(_REJECT_COLUMNS)) < len(event_fields) + len(
        song_fields
    ):
        raise ValueError(
            f"each field needs a name of its own, and none of {_REJECT_COLUMNS}"
        )

    lines = exclude_erased(warehouse, select_numbered(delivery.log_lines, lit(True)))
    files = delivery.song_files.selectExpr(
        "file_path", "1L AS line_no", "file_text AS line_text"
    )
    events = _parse_records("events", lines, event_paths)
    songs = _parse_records("songs", files, song_paths)
    records = events.unionByName(songs, allowMissingColumns=True)
    warehouse.create(table)
    _, remaining = warehouse.append_where(table, records, feeds.is_good())
    rejects = remaining.where(feeds.is_bad()).select(*_REJECT_COLUMNS)
    store_table(warehouse, f"rejected_{table.name}", rejects)
    return warehouse.read(table)


def _parse_field_paths(declarations: Sequence[str]) -> FieldPaths:
    if not declarations:
        raise ValueError("each feed needs at least one field")
    paths = {}
    for declaration in declarations:
        if not (match := _DECLARATION_PATTERN.fullmatch(declaration)):
            raise ValueError(f"not 'NAME string|int|bigint|double PATH': {declaration}")
        paths[Field(match[1], match[2])] = parse_json_path(match[3])
    return paths


def _parse_records(feed: str, records: DataFrame, paths: FieldPaths) -> DataFrame:
    raw_records = records.select(
        lit(feed).alias("feed"), "file_path", "line_no", "line_text"
    )
    return feeds.parse(
        raw_records, "line_text", Table(feed, tuple(paths)), list(paths.values())
    )
