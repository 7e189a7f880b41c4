"""Artist similarity, community detection and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, try_divide

from playmart.functions.text import normalize_text
from playmart.graphs.neighbours import neighbour_links
from playmart.operators.communities import detect_communities
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.set_similarity import find_most_similar
from playmart.plans.fact import Fact
from playmart.plans.plays import SESSION_KEY, filter_not_null
from playmart.sources.scratch import materialize


def find_related_artists(fact: Fact, limit: int = 10) -> DataFrame:
    """Return each artist's most similar artists by session overlap (at least two sessions)."""
    session = struct(*SESSION_KEY).alias("item")
    plays = fact.where("session_id IS NOT NULL").rows([session], ["artist_id"])
    related = find_most_similar(
        plays.selectExpr("artist_id AS owner", "item").distinct(), limit
    )
    return related.selectExpr(
        "owner AS artist_id",
        "other AS related_artist_id",
        "place",
        "n_shared",
        "similarity",
    )


def detect_artist_communities(fact: Fact) -> DataFrame:
    """Assign each artist played in a session to a community based on co-occurrence.

    ``community_id`` is the id of the highest-degree member. ``inside_share`` is the fraction of
    an artist's edges within its community, or null if the artist never co-occurs with another.
    """
    plays = fact.where("session_id IS NOT NULL").rows(
        [*SESSION_KEY, "ts"], ["artist_id"]
    )
    first_plays = plays.groupBy(*SESSION_KEY, "artist_id").agg(F.min("ts").alias("ts"))
    members = detect_communities(
        materialize(neighbour_links(first_plays, "artist_id", reach=2))
    )
    communities = members.groupBy("community").agg(
        F.max(struct("degree", "node"))["node"].alias("community_id"),
        count("*").alias("community_size"),
    )
    return lookup_join(members, communities, ["community"]).select(
        expr("node AS artist_id"),
        "community_id",
        "community_size",
        try_divide("inside", "degree").alias("inside_share"),
    )


def resolve_artist_identities(songs: DataFrame) -> DataFrame:
    """Group artist ids that are transitively linked by a shared lowercased, trimmed name.

    Each id is linked to the minimum id for each of its names, which yields the same connected
    components as linking every pair of ids that share a name.
    """
    artist_names = filter_not_null(songs, "artist_id").select(
        "artist_id", normalize_text("artist_name").alias("name")
    )
    artist_names = materialize(artist_names.distinct())
    min_ids = (
        artist_names.where("name != ''")
        .groupBy("name")
        .agg(F.min("artist_id").alias("hub"))
    )
    roots = connected_components(
        lookup_join(artist_names, min_ids, ["name"]).select("artist_id", "hub")
    )

    artists = (
        artist_names.selectExpr("artist_id AS node")
        .distinct()
        .join(roots, "node", "left")
    )
    grouped = artists.selectExpr(
        "node AS artist_id", "coalesce(root, node) AS group_id"
    )
    sizes = roots.groupBy(expr("root AS group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    with_sizes = lookup_join(grouped, sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("artist_id", "group_id", "group_size")
