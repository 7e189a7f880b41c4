"""Audits of raw feed data that loads reject, truncate or silently ignore."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    struct,
    when,
)

from playmart.functions import json_values
from playmart.functions.calendar import HOUR_MS, to_epoch_ms
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import ensure_parallelism
from playmart.schemas import REJECTED_LINES, STAGING_EVENTS, STAGING_SONGS
from playmart.sources import feeds, json_files
from playmart.sources.delivery import Delivery
from playmart.sources.scratch import materialize

LATE_AFTER_HOURS = 48
WAIT_HOURS = (1, 6, 12, 24, 48, 96, 168, 336)


def rejected_lines(delivery: Delivery) -> DataFrame:
    """Return log lines that cannot be loaded, with the reason and the first failing column."""
    parse_results = delivery.parsed_lines().drop(*STAGING_EVENTS.columns)
    return json_files.select_numbered(parse_results, feeds.is_bad()).select(
        *REJECTED_LINES.columns
    )


def build_file_manifest(
    delivery: Delivery, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Return blank, invalid, valid and late line counts and the event time range per log file."""
    valid_ts = when(feeds.is_good(), col("ts"))
    late_cutoff = to_epoch_ms("delivered_at") - late_after_hours * HOUR_MS
    by_file = delivery.parsed_lines().groupBy("file_path")
    return by_file.agg(
        count("*").alias("n_lines"),
        count_if(feeds.is_blank()).alias("n_blank"),
        count_if(feeds.is_bad()).alias("n_bad"),
        count_if(feeds.is_good()).alias("n_good"),
        count_if(valid_ts < late_cutoff).alias("n_late"),
        F.min(valid_ts).alias("min_ts"),
        F.max(valid_ts).alias("max_ts"),
    )


def compute_arrival_delays(
    delivery: Delivery, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Count on-time and late events for each lateness threshold in ``wait_hours``.

    Events without a timestamp are excluded. ``in_time_share`` is null if no events remain.
    """
    events = delivery.good_events().where("ts IS NOT NULL")
    with_arrival = events.withColumn("arrival", to_epoch_ms("delivered_at"))
    count_exprs = ", ".join(
        f"struct({hours} AS wait_hours, count_if(ts < arrival - {hours * HOUR_MS}) AS n_late)"
        for hours in wait_hours
    )
    totals = with_arrival.selectExpr(
        "count(*) AS n_events", f"array({count_exprs}) AS outcomes"
    )
    return totals.select("n_events", inline("outcomes")).selectExpr(
        "wait_hours",
        "n_events - n_late AS n_in_time",
        "n_late",
        "try_divide(n_events - n_late, n_events) AS in_time_share",
    )


def find_truncated_values(song_files: DataFrame) -> DataFrame:
    """Find strings in valid song files that exceed their column width, with the truncated value."""
    untruncated = feeds.parse_song_files(song_files, cut=False).where(feeds.is_good())
    text_structs = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.width).alias("width"),
            col(field.name).alias("text"),
        )
        for field in STAGING_SONGS.fields
        if field.width
    ]
    values = untruncated.select("file_path", inline(array(*text_structs)))
    return values.where(length("text") > col("width")).select(
        "file_path",
        "column_name",
        length("text").alias("n_chars"),
        octet_length("text").alias("n_bytes"),
        left("text", "width").alias("kept_text"),
    )


def detect_schema_drift(delivery: Delivery) -> DataFrame:
    """Report each feed's top-level keys, their JSON types and whether they map to a column."""
    lines = delivery.log_lines.selectExpr(
        "'events' AS feed", "delivered_at", "line_text AS text"
    )
    songs = delivery.song_files.selectExpr(
        "'songs' AS feed", "delivered_at", "file_text AS text"
    )
    type_counts = _count_types(ensure_parallelism(lines.union(songs), "text"))
    key_counts = materialize(
        type_counts.groupBy("feed", "json_key").agg(
            F.sum("n").alias("n_present"),
            expr("sum(IF(type = 'STRING', n, 0)) AS n_string"),
            expr("sum(IF(type RLIKE '^(BIGINT|DECIMAL|DOUBLE)', n, 0)) AS n_number"),
            expr("sum(IF(type = 'VOID', n, 0)) AS n_null"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
    )

    key = col("json_key")
    totals = key_counts.where(key.isNull()).select(
        "feed", col("n_present").alias("n_objects")
    )
    event_keys = [feeds.get_path_steps(path)[0] for path in delivery.log_keys]
    is_mapped_event_key = when(col("feed") == "events", key.isin(event_keys))
    return lookup_join(key_counts.where(key.isNotNull()), totals, ["feed"]).select(
        "feed",
        "json_key",
        is_mapped_event_key.otherwise(key.isin(STAGING_SONGS.columns)).alias(
            "is_bound"
        ),
        "n_string",
        "n_number",
        "n_null",
        expr("n_present - n_string - n_number - n_null").alias("n_other"),
        expr("n_objects - n_present").alias("n_missing"),
        "first_delivered_at",
    )


def _count_types(raw_json: DataFrame) -> DataFrame:
    """Count JSON objects by feed, key and value type. Duplicate keys in an object count once.

    Each object also emits one null-key entry, whose count is the feed's total number of objects.
    """
    parsed = raw_json.withColumn(
        "entries", map_entries(json_values.parse_variant_map("text"))
    )
    objects = parsed.selectExpr(
        "*", "size(array_distinct(entries.key)) < size(entries) AS repeats"
    )
    entries = objects.selectExpr(
        "*", "posexplode(entries || array(NULL)) AS (place, entry)"
    )
    is_first = "NOT repeats OR entry IS NULL OR array_position(entries.key, entry.key) = place + 1"
    by_type = entries.where(is_first).groupBy(
        "feed",
        expr("entry.key AS json_key"),
        expr("schema_of_variant(entry.value) AS type"),
    )
    return by_type.agg(
        count("*").alias("n"), F.min("delivered_at").alias("delivered_at")
    )
