"""Song-to-song transitions within listening sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from playmart.functions.calendar import HOUR_MS, slot
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import encode_keys
from playmart.operators.pagerank import pagerank
from playmart.operators.ranking import top_n_per_group
from playmart.operators.sequences import with_previous
from playmart.operators.sizing import apply_per_key
from playmart.plans.plays import SESSION_KEY, TRACK_KEY, all_plays, filter_not_null
from playmart.sources.scratch import materialize

NEXT_TRACK = ["next_artist", "next_song"]


def count_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions from each track to each other track as ``n_transitions``."""
    return _aggregate_transitions(_get_session_plays(events), TRACK_KEY)


def _get_session_plays(events: DataFrame) -> DataFrame:
    columns = [*SESSION_KEY, "ts", *TRACK_KEY]
    return filter_not_null(all_plays(events), *columns).select(*columns)


def _aggregate_transitions(plays: DataFrame, track_cols: Sequence[str]) -> DataFrame:
    """Count transitions in stored ``plays``, using ``track_cols`` as the track key."""

    def add_previous_play(df: DataFrame) -> DataFrame:
        return with_previous(
            df.distinct(), SESSION_KEY, slot("ts", HOUR_MS), ["ts", *track_cols]
        )

    pairs = apply_per_key(plays, SESSION_KEY, add_previous_play).selectExpr(
        *(f"previous.{name}" for name in track_cols),
        *(f"{name} AS next_{name}" for name in track_cols),
    )
    transitions = pairs.where(
        " OR ".join(f"{name} != next_{name}" for name in track_cols)
    )
    return transitions.groupBy(*transitions.columns).agg(
        count("*").alias("n_transitions")
    )


def get_top_successors(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return each track's most frequent successors with their transition probabilities."""
    transitions = materialize(count_transitions(events))
    outgoing_totals = transitions.groupBy(*TRACK_KEY).agg(
        F.sum("n_transitions").alias("n_leaving")
    )
    top_successors = top_n_per_group(
        transitions, TRACK_KEY, [desc("n_transitions"), *NEXT_TRACK], limit
    )
    probability = expr("n_transitions / n_leaving AS probability")
    return top_successors.join(outgoing_totals, TRACK_KEY).select(
        *TRACK_KEY, "place", *NEXT_TRACK, "n_transitions", probability
    )


def compute_pagerank(events: DataFrame) -> DataFrame:
    """Compute each track's PageRank on the transition graph, accurate to within 0.1 percent."""
    plays, tracks = encode_keys(_get_session_plays(events), TRACK_KEY, "node")
    transitions = _aggregate_transitions(materialize(plays), ["node"])
    edges = materialize(transitions.toDF("source", "target", "weight"))
    nodes = materialize(edges.selectExpr("stack(2, source, target) AS node").distinct())
    return tracks.join(pagerank(nodes, edges), "node").select(*TRACK_KEY, "score")
