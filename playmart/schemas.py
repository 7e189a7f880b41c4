"""Warehouse table definitions: columns, constraints and physical layout."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playmart.functions.calendar import utc_date_sql

REPLICATED = "all"
MIN_BUCKETS = 8


@dataclass(frozen=True)
class Field:
    """A column definition: name, Spark SQL type, maximum string width and NOT NULL constraint."""

    name: str
    type: str
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema and physical layout.

    Attributes:
        primary_key: Declared for documentation and audits, but not enforced.
        distribution: The bucketing column, or ``REPLICATED`` for a dimension that is broadcast
            in joins, in chunks if it is large.
        buckets: The number of buckets in a bucketed table.
        hits: Hot keys that would skew their bucket. Their rows are stored separately.
        sort_key: The column that rows are sorted by within each file.
        partition: The SQL partition expression. Each partition has its own directories and can
            be read or overwritten without touching the rest of the table.
        hidden: Metadata columns stored alongside the declared ones, such as a row's lineage
            or as-of value. They are excluded from reads by default.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    distribution: str | None = None
    buckets: int = MIN_BUCKETS
    hits: tuple[str, ...] = ()
    sort_key: str | None = None
    partition: str | None = None
    hidden: tuple[Field, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, **layout) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name, tuple(Field(*column) for column in df.dtypes), **layout)

    @classmethod
    def from_dict(cls, values: dict) -> Table:
        """Deserialize a table definition from the output of ``dataclasses.asdict``."""
        declared_fields = tuple(Field(**field) for field in values["fields"])
        hidden_fields = tuple(Field(**field) for field in values["hidden"])
        hot_keys = tuple(values.get("hits", ()))
        return cls(
            **{
                **values,
                "fields": declared_fields,
                "hidden": hidden_fields,
                "hits": hot_keys,
            }
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return (*self.fields, *self.hidden)

    @property
    def ddl(self) -> str:
        """The schema of the table's files as a DDL string."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.stored_fields)

    @property
    def bucket_key(self) -> str | None:
        return None if self.distribution == REPLICATED else self.distribution

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    def is_complete(self) -> Column:
        """Return a predicate matching rows that satisfy every NOT NULL constraint."""
        return expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self.required) or "true"
        )


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and types."""
    return tuple(Field(name, column_type) for name, column_type in types.items())


def _as_nullable(declared_fields: tuple[Field, ...]) -> tuple[Field, ...]:
    return tuple(replace(field, required=False) for field in declared_fields)


# Column names, types and string widths of the two staging tables and five star schema tables.
STAGING_EVENTS = Table(
    "staging_events",
    (
        Field("artist", "string", 100),
        Field("auth", "string", 15),
        Field("firstname", "string", 20),
        Field("gender", "string", 1),
        Field("iteminsession", "int"),
        Field("lastname", "string", 20),
        Field("length", "double"),
        Field("level", "string", 4),
        Field("location", "string", 60),
        Field("method", "string", 3),
        Field("page", "string", 20),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        Field("song", "string", 200),
        Field("status", "int"),
        Field("ts", "bigint"),
        Field("useragent", "string", 200),
        Field("userid", "bigint"),
    ),
    hidden=fields(file_path="string", line_no="bigint"),
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        Field("artist_id", "string", 30),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location", "string", 200),
        Field("artist_name", "string", 200),
        Field("song_id", "string", 25),
        Field("title", "string", 200),
        Field("duration", "double"),
        Field("year", "int"),
    ),
    hidden=fields(file_path="string"),
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "timestamp_ntz", required=True),
        Field("user_id", "bigint", required=True),
        Field("level", "string", 4),
        Field("song_id", "string", 25, required=True),
        Field("artist_id", "string", 30, required=True),
        Field("session_id", "bigint"),
        Field("location", "string", 60),
        Field("user_agent", "string", 200),
    ),
    primary_key="songplay_id",
    distribution="song_id",
    sort_key="start_time",
    partition="trunc(CAST(start_time AS DATE), 'month')",
    hidden=fields(title="string", artist_latitude="double", artist_longitude="double"),
)

USERS = Table(
    "users",
    (
        Field("user_id", "bigint"),
        Field("first_name", "string", 20),
        Field("last_name", "string", 20),
        Field("gender", "string", 1),
        Field("level", "string", 4),
    ),
    primary_key="user_id",
    distribution=REPLICATED,
    hidden=fields(as_of="bigint"),
)

SONGS = Table(
    "songs",
    (
        Field("song_id", "string", 25, required=True),
        Field("title", "string", 200),
        Field("artist_id", "string", 30, required=True),
        Field("year", "int"),
        Field("duration", "double"),
    ),
    primary_key="song_id",
    distribution="song_id",
)

ARTISTS = Table(
    "artists",
    (
        Field("artist_id", "string", 50),
        Field("name", "string", 200),
        Field("location", "string", 200),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
    primary_key="artist_id",
    distribution=REPLICATED,
    hidden=fields(as_of="int"),
)

TIME = Table(
    "time",
    (
        Field("start_time", "timestamp_ntz"),
        Field("hour", "int"),
        Field("day", "int"),
        Field("week", "int"),
        Field("month", "int"),
        Field("year", "int"),
        Field("weekday", "int"),
    ),
    primary_key="start_time",
)

STAGING = (STAGING_EVENTS, STAGING_SONGS)
STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Fact table columns, excluding the surrogate key.
PLAY_FIELDS = SONGPLAYS.fields[1:]
PLAY_COLUMNS = SONGPLAYS.columns[1:]

# Columns denormalized from the matched catalog row, since catalog IDs may not be unique.
MATCHED_COLUMNS = [field.name for field in SONGPLAYS.hidden]

# Layout for a warehouse that only serves time-range queries: daily partitions, no bucketing.
SONGPLAYS_BY_DAY = Table(
    "songplays_by_day",
    PLAY_FIELDS,
    sort_key="start_time",
    partition="CAST(start_time AS DATE)",
)

# Latest streamed event per user, including non-play events, so older plays cannot override it.
LAST_EVENTS = Table(
    "last_events",
    (*USERS.fields, *fields(is_play="boolean", as_of="bigint")),
    partition="pmod(hash(user_id), 16)",
)

# Users who have requested data erasure.
ERASED_USERS = Table("erased_users", fields(erased_id="bigint"))

# A delivery's raw files, compacted into tables.
_FILE_PATH = Field("file_path", "string")
_LINE_NO = Field("line_no", "bigint")
_DELIVERED_AT = Field("delivered_at", "timestamp_ntz")
_LINE_TEXT = Field("line_text", "string")
_FILE_TEXT = Field("file_text", "string")
LOG_LINES = Table("log_lines", (_FILE_PATH, _LINE_NO, _DELIVERED_AT, _LINE_TEXT))
SONG_FILES = Table("song_files", (_FILE_PATH, _DELIVERED_AT, _FILE_TEXT))
LOG_PATHS = Table(
    "log_paths", (Field("path_no", "bigint"), Field("json_path", "string"))
)

# Source files already loaded into a staging table.
LOADED_LOGS = Table("loaded_logs", (_FILE_PATH, _DELIVERED_AT))
LOADED_SONG_FILES = Table("loaded_song_files", (_FILE_PATH, _DELIVERED_AT))
LOGS_BEFORE_STREAM = replace(LOADED_LOGS, name="logs_before_stream")

# Staged events not yet loaded into an already populated star schema.
PENDING_EVENTS = replace(STAGING_EVENTS, name="pending_events")

# Records rejected or quarantined during a load.
_ERROR_FIELDS = (Field("reason", "string"), Field("column_name", "string"))
REJECTED_LINES = Table(
    "rejected_lines", (_FILE_PATH, _LINE_NO, *_ERROR_FIELDS, _LINE_TEXT)
)
REJECTED_FILES = Table("rejected_files", (_FILE_PATH, *_ERROR_FIELDS, _FILE_TEXT))
QUARANTINED_SONGPLAYS = Table(
    "quarantined_songplays", _as_nullable(PLAY_FIELDS), partition=SONGPLAYS.partition
)
QUARANTINED_SONGS = Table("quarantined_songs", _as_nullable(SONGS.fields))
REJECT_TABLES = {
    STAGING_EVENTS: REJECTED_LINES,
    STAGING_SONGS: REJECTED_FILES,
    SONGPLAYS: QUARANTINED_SONGPLAYS,
    SONGS: QUARANTINED_SONGS,
}

# Event columns needed to build a fact row, and the table of plays with no catalog match yet.
PLAY_SOURCE_COLUMNS = [
    "artist",
    "song",
    "ts",
    "userid",
    "level",
    "session_id",
    "location",
    "useragent",
]
WAITING_PLAYS = Table(
    "waiting_plays",
    tuple(
        field for field in STAGING_EVENTS.fields if field.name in PLAY_SOURCE_COLUMNS
    ),
    partition=f"trunc({utc_date_sql('ts')}, 'month')",
)
