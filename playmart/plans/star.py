"""Build the fact table and its four dimensions from the two staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from playmart.functions.calendar import calendar_parts, start_time
from playmart.operators.joins import (
    long_tail_join,
    chunked_broadcast_join,
    plan_lookup_join,
)
from playmart.operators.ranking import max_row_per_key, get_latest_rows, min_row_per_key
from playmart.plans.plays import (
    TRACK_KEY,
    all_plays,
    key_by_track,
    filter_not_null,
    is_play,
    user_plays,
)
from playmart.schemas import (
    ARTISTS,
    PLAY_COLUMNS,
    PLAY_SOURCE_COLUMNS,
    SONGPLAYS,
    SONGS,
    USERS,
    Table,
)
from playmart.sources.scratch import materialize

# Mappings from staging column names to star schema column names.
EVENT_COLUMN_RENAMES = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "useragent": "user_agent",
}
ARTIST_COLUMN_RENAMES = {
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}

# Columns present on pending plays (those awaiting a catalog match) but not on fact rows.
_WAITING_PLAY_COLUMNS = [*TRACK_KEY, "ts"]

# Columns that each dimension contributes to the denormalized wide table.
_ATTRIBUTES = {
    USERS: ("gender", "level AS current_level"),
    SONGS: ("title", "year AS release_year"),
    ARTISTS: ("name AS artist_name", "location AS artist_location"),
}
WIDE_PLAY_COLUMNS = ["start_time", "user_id", "song_id", "artist_id", "level"]


def join_with_songs(plays: DataFrame, songs: DataFrame, *of_song: str) -> DataFrame:
    """Join plays to the catalog on title and artist, returning one row per match in the fact schema."""
    return _join_catalog(plays, key_by_track(songs, "song_id", "artist_id", *of_song))


def _join_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = long_tail_join(plays.select(*PLAY_SOURCE_COLUMNS), catalog, TRACK_KEY)
    timestamped = joined.withColumn("ts", start_time("ts"))
    renamed = timestamped.withColumnsRenamed(
        {**EVENT_COLUMN_RENAMES, "ts": "start_time"}
    )
    return renamed.select(
        *PLAY_COLUMNS, *catalog.drop(*TRACK_KEY, *PLAY_COLUMNS).columns
    )


def fact_candidates(events: DataFrame, songs: DataFrame, *of_song: str) -> DataFrame:
    """Return all plays joined to matching catalog rows, before NOT NULL constraints are applied."""
    return join_with_songs(all_plays(events), songs, *of_song)


def candidates_or_waiting(
    events: DataFrame, songs: DataFrame, *of_song: str
) -> DataFrame:
    """Compute ``fact_candidates`` and, for user plays, ``find_unmatched_plays`` in a single join.

    Only unmatched plays populate ``artist``, ``song`` and ``ts``. ``split_off_waiting`` separates them.
    """
    catalog = key_by_track(
        songs, "song_id", "artist_id", *of_song, lit(True).alias("_is_known")
    )
    joined = long_tail_join(
        all_plays(events).select(*PLAY_SOURCE_COLUMNS), catalog, TRACK_KEY, "left"
    )
    eligible = joined.where("_is_known OR userid IS NOT NULL AND ts IS NOT NULL")
    timestamped = eligible.withColumn(
        "start_time", when(col("_is_known"), start_time("ts"))
    )
    pending_cols = (
        when(isnull("_is_known"), col(name)).alias(name)
        for name in _WAITING_PLAY_COLUMNS
    )
    return timestamped.withColumnsRenamed(EVENT_COLUMN_RENAMES).select(
        *PLAY_COLUMNS, *of_song, *pending_cols
    )


def split_off_waiting(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``candidates_or_waiting`` output into fact candidates and pending plays."""
    staging_names = {new: old for old, new in EVENT_COLUMN_RENAMES.items()}
    pending = (
        filter_not_null(rows, "ts")
        .withColumnsRenamed(staging_names)
        .select(*PLAY_SOURCE_COLUMNS)
    )
    return rows.where("ts IS NULL").drop(*_WAITING_PLAY_COLUMNS), pending


def fact_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build fact rows without the surrogate key. Duplicates on either side cause join fan-out."""
    return fact_candidates(events, songs).where(SONGPLAYS.is_complete())


def find_unmatched_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return plays with no matching catalog row."""
    tracks = key_by_track(songs)
    return long_tail_join(plays, tracks.distinct(), TRACK_KEY, "left_anti", like=tracks)


def last_events(events: DataFrame) -> DataFrame:
    """Return each user's distinct attributes and ``is_play`` flag at their latest event time, ``as_of``."""
    user_details = events.withColumnsRenamed(EVENT_COLUMN_RENAMES).select(
        *USERS.columns, is_play().alias("is_play"), col("ts").alias("as_of")
    )
    return get_latest_rows(user_details, "user_id", "as_of")


def build_users_dimension(events: DataFrame) -> DataFrame:
    """Build the users dimension from each user's latest event, if it is a play.

    Other users are omitted. Tied latest plays with different attributes produce multiple rows.
    """
    return last_events(events).where("is_play").drop("is_play")


def get_latest_plays(events: DataFrame) -> DataFrame:
    """Return exactly one row per listener, with the attributes of their latest play at ``as_of``."""
    plays = user_plays(events).withColumnsRenamed(
        {**EVENT_COLUMN_RENAMES, "ts": "as_of"}
    )
    order_cols = ["as_of", "level", "first_name", "last_name", "gender"]
    return max_row_per_key(
        plays.select(*USERS.columns, "as_of"), ["user_id"], order_cols
    )


def build_songs_dimension(songs: DataFrame) -> DataFrame:
    """Build the songs dimension from catalog rows with song and artist ids, keeping duplicates."""
    return songs.where(SONGS.is_complete()).select(*SONGS.columns)


def extract_artist_details(songs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the artist attributes of each catalog row, using the song's year as ``as_of``."""
    renamed = songs.withColumnsRenamed({**ARTIST_COLUMN_RENAMES, "year": "as_of"})
    return renamed.select(*ARTISTS.columns, "as_of", *extra_cols)


def build_artists_dimension(songs: DataFrame) -> DataFrame:
    """Build the artists dimension from the distinct attributes in each artist's latest song year."""
    return get_latest_rows(extract_artist_details(songs), "artist_id", "as_of")


def build_time_dimension(
    fact: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the time dimension: calendar parts for each distinct start time not in ``existing``."""
    times = fact.select("start_time").distinct()
    if existing is not None:
        times = times.join(existing, "start_time", "left_anti")
    return times.withColumns(calendar_parts("start_time"))


def attributes(table: Table, rows: DataFrame) -> DataFrame:
    """Select a dimension's wide table columns, taking the minimum row per key as keys can repeat."""
    key = table.primary_key
    return min_row_per_key(rows.select(*table.columns), [key]).selectExpr(
        key, *_ATTRIBUTES[table]
    )


def with_attributes(plays: DataFrame, table: Table, rows: DataFrame) -> DataFrame:
    """Broadcast join a dimension's ``attributes`` to the plays, which are never shuffled."""
    return chunked_broadcast_join(
        plays, attributes(table, rows), table.primary_key, like=rows
    )


def build_enriched_fact_rows(
    events: DataFrame, catalog: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build ``fact_rows`` with song and artist ``attributes``, enriching the catalog before joining plays."""
    tracks = key_by_track(catalog.where(SONGS.is_complete()), "song_id", "artist_id")
    enriched = tracks.join(attributes(SONGS, songs), "song_id", "left")
    join_artists = plan_lookup_join(
        enriched, artists, ["artist_id"], "left", sample_from=tracks
    )
    enriched = join_artists(attributes(ARTISTS, artists))
    return _join_catalog(all_plays(events), materialize(enriched)).where(
        SONGPLAYS.is_complete()
    )


def build_wide_rows(enriched_plays: DataFrame, users: DataFrame) -> DataFrame:
    """Build the wide table from fact rows already enriched with song and artist ``attributes``.

    Keys missing from a dimension yield nulls. Time attributes are derived from the start time.
    """
    wide = with_attributes(
        enriched_plays.drop("session_id", "location", "user_agent"), USERS, users
    )
    attribute_cols = [
        column.split()[-1] for columns in _ATTRIBUTES.values() for column in columns
    ]
    with_calendar = wide.withColumns(calendar_parts("start_time"))
    return with_calendar.select(*WIDE_PLAY_COLUMNS, *attribute_cols, "hour", "weekday")
