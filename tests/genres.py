"""Synthetic listening data with ground-truth genres that the ML jobs should recover."""

from __future__ import annotations

from itertools import product
from random import Random

from tests.support import event, ms, song

N_GENRES = 4


def get_true_genre(identifier: str) -> int:
    """Return the ground-truth genre encoded in a song ID or artist ID."""
    return int(identifier[1])


def generate_genre_data(n_users: int = 120) -> tuple[list[dict], list[dict]]:
    """Generate events and songs. 90% of a user's plays are drawn from a genre set by their ID."""
    rng = Random(5)
    songs = [
        song(
            song_id=f"S{g}{a}{s}",
            title=f"T{s}",
            artist_id=f"A{g}{a}",
            artist_name=f"N{g}{a}",
        )
        for g, a, s in product(range(N_GENRES), range(8), range(5))
    ]
    events = []
    for user_id, session_id, event_index in product(
        range(n_users), range(2), range(12)
    ):
        preferred_songs = [
            row for row in songs if get_true_genre(row["song_id"]) == user_id % N_GENRES
        ]
        played_song = rng.choice(preferred_songs if rng.random() < 0.9 else songs)
        ts = ms("2025-02-01") + session_id * 86_400_000 + event_index * 600_000
        track = {"artist": played_song["artist_name"], "song": played_song["title"]}
        events.append(event(userid=user_id, session_id=session_id, ts=ts, **track))
    return events, songs
