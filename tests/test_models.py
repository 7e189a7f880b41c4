"""Test the models on held-out data and synthetic patterns, and check for temporal data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from playmart.models import embeddings, forecast
from playmart.plans.fact import read_fact
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import materialize
from tests.genres import generate_genre_data
from tests.support import assert_rows, data_folder, defined, ms, published, rows_of

MARCH = ms("2025-03-01")


@pytest.fixture(scope="module")
def sample(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def genres(tmp_path_factory) -> str:
    return data_folder(tmp_path_factory.mktemp("genres"), *generate_genre_data())


def quality(spark, warehouse_dir) -> dict[str, float]:
    return dict(row[2:] for row in published(spark, warehouse_dir)["model_quality"])


def split_songs_by_user(data_dir: str) -> tuple[dict, dict]:
    """Split each user's played songs into train (before March) and test (March onward) sets."""
    train_songs = defaultdict(set)
    test_songs = defaultdict(set)
    for user_id, song_id, ts in rows_of(
        defined(data_dir, "matched_plays"), "userid", "song_id", "ts"
    ):
        (train_songs if ts < MARCH else test_songs)[user_id].add(song_id)
    return train_songs, test_songs


def assert_full_lists(
    recommendations: list[tuple], train_songs: dict, top_k: int
) -> None:
    known_songs = set().union(*train_songs.values())
    recs_by_user = defaultdict(list)
    for user_id, *entry in sorted(recommendations):
        recs_by_user[user_id].append(entry)
    assert recs_by_user.keys() == {
        user_id for user_id, played in train_songs.items() if played != known_songs
    }
    for user_id, entries in recs_by_user.items():
        ranks, songs, scores = zip(*entries)
        assert ranks == tuple(
            range(1, min(top_k, len(known_songs) - len(train_songs[user_id])) + 1)
        )
        assert len(set(songs) & known_songs - train_songs[user_id]) == len(songs)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )


def levels_by_user(data_dir: str, month: date) -> dict[int, set]:
    levels = defaultdict(set)
    for user_id, level, month_start in rows_of(
        defined(data_dir, "plays"), "userid", "level", "month_start"
    ):
        if month_start == month:
            levels[user_id].add(level)
    return dict(levels)


def assert_min_auc(
    predictions: list[tuple], expected_labels: dict, metrics: dict, min_auc: float
) -> None:
    assert_rows(
        [(user_id, label) for user_id, _, label in predictions], expected_labels.items()
    )
    _, probabilities, labels = map(np.array, zip(*predictions))
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    auc = (
        np.sign(np.subtract.outer(probabilities[labels], probabilities[~labels])).mean()
        + 1
    ) / 2
    assert metrics == pytest.approx({"area_under_roc": auc})
    assert auc >= min_auc


def test_forecast_uses_full_weekly_history(spark):
    rows = [("steady", week, 2) for week in range(-1, 31)] + [
        ("old", 13, 1000),
        ("new", 0, 5),
    ]
    weekly_df = create_arrow_dataframe(
        spark, rows, "artist_id string, weeks_ago long, n_plays long"
    )
    decayed_plays = 1000 * 0.5**12 / sum(0.5**age for age in range(30))
    forecast_df = forecast.forecast(
        weekly_df, forecast.Smoothing(decay=0.5, offset=0.0)
    )
    assert_rows(forecast_df, [("steady", 2, 2.0, 2), ("old", 0, decayed_plays, 0)])


def test_next_song_recommendations_beat_popularity_baseline(spark, sample):
    embeddings_df = materialize(
        embeddings.build_song_embeddings(
            read_fact(spark, sample).where(f"ts < {MARCH}")
        )
    )
    song_ids, vectors, n_neighbours = map(np.array, zip(*rows_of(embeddings_df)))
    song_index = {song_id: i for i, song_id in enumerate(song_ids)}
    prior = np.log1p(n_neighbours)

    def predict_next_songs(song_id: str) -> set[str]:
        scores = (
            vectors @ vectors[song_index[song_id]]
            + embeddings.POPULARITY_WEIGHT * prior
        )
        scores[song_index[song_id]] = -np.inf
        return set(song_ids[scores.argpartition(-10)[-10:]])

    plays = rows_of(
        defined(sample, "matched_plays"), "userid", "session_id", "ts", "song_id"
    )
    top_songs = [
        song_id
        for song_id, _ in Counter(p[3] for p in plays if p[2] < MARCH).most_common(11)
    ]
    assert dict(
        rows_of(embeddings.recommend_next_songs(embeddings_df, top_songs[:1]))
    ).keys() == predict_next_songs(top_songs[0])

    test_plays = sorted(
        {play for play in plays if play[1] is not None and play[2] >= MARCH}
    )
    transitions = [
        (a[3], b[3]) for a, b in pairwise(test_plays) if a[:2] == b[:2] and a[3] != b[3]
    ]
    transitions = [
        (seed, target) for seed, target in transitions[::5] if seed in song_index
    ]
    baseline_hits = sum(
        target in [song_id for song_id in top_songs if song_id != seed][:10]
        for seed, target in transitions
    )
    assert (
        sum(target in predict_next_songs(seed) for seed, target in transitions)
        > 1.2 * baseline_hits
    )
