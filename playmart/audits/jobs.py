"""Audit job entry points. Each job reads a data directory and returns its findings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playmart.audits import completeness, constraints, feeds, matches
from playmart.audits.profile import (
    count_column_changes,
    measure_key_skew,
    profile_table,
)
from playmart.functions.calendar import start_time
from playmart.loads.star import (
    LOOKUP_DIMENSIONS,
    get_current_fact,
    build_missing_tables,
    rebuild_and_publish,
)
from playmart.operators.bags import union_all
from playmart.operators.ranking import get_latest_rows
from playmart.plans import star, updates
from playmart.plans.fact import StagedFact
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING, STAR, USERS
from playmart.sources.delivery import Delivery
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.results import publish_table
from playmart.sources.staging import read_events, read_songs, read_staging, read_table


def load_error_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the log lines that a load would reject, with the reason, so they can be repaired."""
    errors = feeds.rejected_lines(Delivery.at(spark, data_dir))
    return publish_table("load_errors", errors.hint("rebalance"), warehouse_dir)


def log_file_manifest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a manifest of delivered log files with loaded, rejected and late line counts."""
    manifest = feeds.build_file_manifest(Delivery.at(spark, data_dir))
    return publish_table("log_file_manifest", manifest, warehouse_dir)


def song_truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report song values that a load truncates to the column width, with their original lengths."""
    return feeds.find_truncated_values(Delivery.at(spark, data_dir).song_files)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift that fixed schemas miss: added keys, missing keys and type changes."""
    return feeds.detect_schema_drift(Delivery.at(spark, data_dir))


def arrival_delays(
    spark: SparkSession, data_dir: str, wait_hours: Sequence[int] = feeds.WAIT_HOURS
) -> DataFrame:
    """Report log completeness per lateness threshold, to decide when to finalize daily metrics."""
    return feeds.compute_arrival_delays(Delivery.at(spark, data_dir), wait_hours)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the song upsert, counting the staged values it would change, fill or set to null."""
    delivered = updates.deduplicate_delivered_songs(
        Delivery.at(spark, data_dir).good_songs()
    )
    return count_column_changes(
        read_songs(spark, data_dir), delivered, SONGS.primary_key
    )


def not_null_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load songplays and songs with NOT NULL enforced, and report nulls in required columns.

    No rows are quarantined: one violation rejects the entire insert, leaving that table unchanged.
    """
    events, songs = read_staging(spark, data_dir)
    inserts = {
        SONGPLAYS: constraints.build_weighted_fact_candidates(events, songs),
        SONGS: songs.selectExpr("*", "1 AS n"),
    }
    findings, valid_tables = [], []
    for table, candidates in inserts.items():
        n_rows, nulls = constraints.count_nulls(table, candidates)
        is_valid = not any(nulls.values())
        findings += [
            (table.name, name, n_rows, n_null, is_valid)
            for name, n_null in nulls.items()
        ]
        valid_tables += [table] * is_valid

    if valid_tables:
        rebuild_and_publish(spark, data_dir, warehouse_dir, *valid_tables)
    return create_arrow_dataframe(
        spark,
        findings,
        "table_name string, column_name string, n_candidates bigint, n_null bigint, "
        "insert_allowed boolean",
    )


def quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched plays quarantined for NOT NULL violations, with their null columns."""
    candidates = star.fact_candidates(*read_staging(spark, data_dir))
    return constraints.find_not_null_violations(SONGPLAYS, candidates)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in users, songs and artists, where uniqueness is unenforced."""
    events, songs = read_staging(spark, data_dir)
    dimensions = {
        USERS: star.build_users_dimension(events),
        SONGS: star.build_songs_dimension(songs),
        ARTISTS: star.build_artists_dimension(songs),
    }
    return union_all(
        constraints.find_duplicate_keys(table, rows)
        for table, rows in dimensions.items()
    )


def orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users and artists that have plays but no matching dimension row."""
    events, songs = read_staging(spark, data_dir)
    dimensions = {
        USERS: star.build_users_dimension(events),
        ARTISTS: star.build_artists_dimension(songs),
    }
    event_cols = [expr("userid AS user_id"), start_time("ts").alias("start_time")]
    plays = StagedFact.of(events, songs).rows(event_cols, ["artist_id"])
    return constraints.find_orphan_keys(plays, dimensions)


def star_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the post-load primary key and referential integrity checks on the stored star schema."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, *STAR)
    return constraints.check_integrity({table: warehouse.read(table) for table in STAR})


def overlong_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check star schema strings against declared widths, which older staged data may exceed."""
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, *LOOKUP_DIMENSIONS)
    tables = {
        SONGPLAYS: get_current_fact(warehouse),
        **{t: warehouse.read(t) for t in LOOKUP_DIMENSIONS},
    }
    stats = union_all(
        constraints.width_overruns(table, rows) for table, rows in tables.items()
    )
    return stats.select("table_name", "column_name", "width", "max_bytes", "n_too_long")


def star_width_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish star schema strings that exceed their column width, and report which tables pass.

    Values are written to ``width_violations`` with their column and key. Star tables are unchanged.
    """
    tables = (SONGPLAYS, *LOOKUP_DIMENSIONS)
    warehouse = build_missing_tables(spark, data_dir, warehouse_dir, *tables)
    table_dfs = list(map(warehouse.read, tables))
    violations = union_all(map(constraints.values_beyond_width, tables, table_dfs))
    publish_table("width_violations", violations.hint("rebalance"), warehouse.root)
    return union_all(map(constraints.width_overruns, tables, table_dfs))


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest events, which determine their rows, if any, in the users table."""
    events = read_events(spark, data_dir)
    user_events = events.selectExpr(
        "userid AS user_id", "ts AS last_ts", "page", "level"
    )
    return get_latest_rows(user_events, "user_id", "last_ts")


def latest_row_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source song rows for each artist's name and location, to trace bad values."""
    songs = read_songs(spark, data_dir)
    artist_songs = songs.select(
        "artist_id", "year", "song_id", "artist_name", "artist_location"
    )
    return get_latest_rows(artist_songs, "artist_id", "year")


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracks dropped from the fact table for lack of a catalog match, with likely causes."""
    return matches.find_unmatched_tracks(*read_staging(spark, data_dir))


def ambiguous_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog entries that share a title and artist name, and the resulting join fan-out."""
    return matches.find_ambiguous_tracks(*read_staging(spark, data_dir))


def play_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged plays with fact rows by day: unmatched, fan-out and quarantined counts."""
    return matches.reconcile_plays(*read_staging(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: null count, distinct count, value range and string length."""
    return union_all(
        profile_table(table, read_table(spark, data_dir, table)) for table in STAGING
    )


def distribution_key_skew(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("song_id", "artist_id", "user_id", "session_id", "location"),
) -> DataFrame:
    """Measure the fact table's data skew for each candidate distribution key."""
    return measure_key_skew(star.fact_rows(*read_staging(spark, data_dir)), keys)


def retried_events(
    spark: SparkSession, data_dir: str, within_seconds: int = completeness.RETRY_SECONDS
) -> DataFrame:
    """Report events that an app resent with a new timestamp, which exact deduplication misses."""
    return completeness.find_retried_events(
        read_events(spark, data_dir), within_seconds
    )


def lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing events per day, based on gaps in each session's sequence numbers."""
    return completeness.count_missing_events(read_events(spark, data_dir))


def daily_volume_check(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 3, 31),
    alarm_factor: float = completeness.ALERT_FACTOR,
) -> DataFrame:
    """Compare daily event counts with their baseline to detect missing or duplicate loads."""
    events = read_events(spark, data_dir)
    return completeness.check_daily_volumes(events, first_day, last_day, alarm_factor)
