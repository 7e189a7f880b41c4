"""Detect recordings that appear in the catalog under multiple song IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from playmart.functions.text import canonicalize_name
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.plans.plays import TRACK_KEY, key_by_track, filter_not_null
from playmart.sources.scratch import materialize

TOLERANCE_SECONDS = 2.0


def find_duplicate_songs(
    songs: DataFrame, tolerance_seconds: float = TOLERANCE_SECONDS
) -> DataFrame:
    """Map each duplicate ``song_id`` to its ``canonical_id``, the lowest ID for that recording.

    Entries are duplicates if their canonical titles and artist names match and their durations
    are within the tolerance, directly or transitively. Durations are grouped into bins as wide
    as the tolerance, and adjacent bins are compared to avoid a pairwise comparison of entries.
    """
    if tolerance_seconds <= 0:
        raise ValueError("the tolerance must be positive")
    bin_key = [*TRACK_KEY, "slot"]
    valid_songs = key_by_track(
        filter_not_null(songs, "song_id", "duration"), "song_id", "duration"
    )
    key_exprs = {name: canonicalize_name(name) for name in TRACK_KEY}
    key_exprs["slot"] = floor(col("duration") / tolerance_seconds)
    binned_songs = materialize(valid_songs.withColumns(key_exprs))
    bins = materialize(
        binned_songs.groupBy(*bin_key).agg(
            F.min("song_id").alias("hub"),
            F.min("duration").alias("shortest"),
            F.max("duration").alias("longest"),
        )
    )

    intra_bin_edges = lookup_join(binned_songs, bins, bin_key).select("song_id", "hub")
    next_bins = bins.selectExpr(
        *TRACK_KEY, "try_subtract(slot, 1) AS slot", "struct(hub, shortest) AS up"
    )
    connected_bins = bins.join(next_bins, bin_key).where(
        expr("up.shortest - longest") <= tolerance_seconds
    )
    components = connected_components(
        intra_bin_edges.union(connected_bins.select("up.hub", "hub"))
    )
    return components.toDF("song_id", "canonical_id")
