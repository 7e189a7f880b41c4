"""Entry points for the graph analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs import artists, songs
from playmart.plans.fact import read_fact
from playmart.sources.staging import read_events, read_songs


def song_transitions(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the most likely successors of each song within a session."""
    return songs.get_top_successors(read_events(spark, data_dir), limit)


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs by PageRank on the song transition graph."""
    return songs.compute_pagerank(read_events(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return each artist's most similar artists by session overlap."""
    return artists.find_related_artists(read_fact(spark, data_dir), limit)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists by shared sessions as a proxy for genres, which the catalog lacks."""
    return artists.detect_artist_communities(read_fact(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group potential duplicate artist ids, linked directly or transitively by shared names."""
    return artists.resolve_artist_identities(read_songs(spark, data_dir))
