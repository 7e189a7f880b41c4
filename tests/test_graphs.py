"""Tests for graph algorithms against exact solutions and synthetic graphs of known structure."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from playmart.graphs import artists, jobs
from playmart.operators.communities import detect_communities
from playmart.operators.components import connected_components
from playmart.operators.pagerank import pagerank
from playmart.plans.fact import StagedFact
from playmart.sources.literals import create_arrow_dataframe
from tests.genres import generate_genre_data, get_true_genre
from tests.support import assert_rows, defined, event, rows_of, song, staged


def solve_stationary_distribution(edges: list[tuple]) -> dict:
    """Compute reference PageRank scores by solving the random walk's linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions, teleport))
    )


def test_pagerank_handles_hub_rank_sink_chain_and_dangling_node(big_spark):
    edges = [(node, 0, 1 + node % 3) for node in range(1, 60)]
    edges += [(0, 60, 1), (60, 61, 1), (61, 60, 1), (0, 62, 2)]
    edges += [(node, node + 1, 1) for node in range(62, 99)]
    edges_df = create_arrow_dataframe(
        big_spark, edges, "source bigint, target bigint, weight bigint"
    )
    scores = dict(rows_of(pagerank(big_spark.range(100).toDF("node"), edges_df)))
    assert scores == pytest.approx(solve_stationary_distribution(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_flow_rank_matches_pagerank_of_track_transitions(spark, awkward):
    columns = ("artist", "song", "next_artist", "next_song")
    transitions = rows_of(defined(awkward, "track_transitions"), *columns)
    expected = solve_stationary_distribution(
        [(row[:2], row[2:], 1) for row in transitions]
    )
    scores = {row[:2]: row[2] for row in rows_of(jobs.song_flow_rank(spark, awkward))}
    assert scores == pytest.approx(expected, rel=1e-3)


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = Random(1).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 500)),
        (900, 900),
        (201, 500),
    ]
    roots_df = connected_components(
        create_arrow_dataframe(spark, edges, "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in range(201, 501)
    ]
    assert_rows(roots_df, expected)


def test_community_detection_recovers_ground_truth_genres(spark):
    events, songs = generate_genre_data()
    events += [
        event(artist="Solo", userid=-1),
        event(artist="Unheard", session_id=None),
    ]
    songs += [song(artist_id=name, artist_name=name) for name in ("Solo", "Unheard")]
    rows = rows_of(
        artists.detect_artist_communities(StagedFact.of(*staged(spark, events, songs)))
    )

    rows.remove(("Solo", "Solo", 1, None))
    assert len(rows) == len({row["artist_id"] for row in songs}) - 2
    sizes = Counter(community for _, community, _, _ in rows)
    assert len(sizes) == len({get_true_genre(artist) for artist, *_ in rows})
    for artist, community, size, intra_community_share in rows:
        assert get_true_genre(artist) == get_true_genre(community)
        assert size == sizes[community] and intra_community_share > 0.5


def test_community_detection_raises_if_not_converged(spark):
    ring = [
        (node, (node + step) % 40, abs(step))
        for node in range(40)
        for step in (-1, 0, 1)
    ]
    with pytest.raises(RuntimeError, match="not settled after 1 sweeps"):
        detect_communities(
            create_arrow_dataframe(spark, ring, "node int, other int, weight int"),
            max_sweeps=1,
        )
