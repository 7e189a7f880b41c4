"""A small synthetic dataset of edge cases: nulls, ties, duplicates, skew and malformed records."""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta
from random import Random

from tests.support import as_line, log_file, ms, song_file

NAMES = ["Ann", "ann", " Ann ", "Bo", "Çé", "Ж", "", "Ａ", "🎵", "Dee", "Eve"]
TITLES = [
    "Tune",
    "TUNE",
    "Tune ",
    "Tuna",
    "Café",
    "夜の歌",
    "",
    "a",
    "Long Song",
    "Long Sog",
    "🎵🎵",
]
TIMES = [
    -86_400_001,
    -1500,
    -999,
    0,
    999,
    ms("2024-12-28T18:00"),
    ms("2025-01-04T06:00"),
]

# Deliberately malformed synthetic log lines.
MALFORMED_LINES = ["", "  ", "not json", '{"ts": 1', "[{}]", "null"]
MALFORMED_LINES += ['{"ts": 1.5}', '{"level": "trial"}']


def _inject_nulls(rng: Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _generate_songs(rng: Random, n: int) -> list[dict]:
    rows = [
        {
            "num_songs": 1,
            "artist_id": f"A{rng.randrange(18)}",
            "artist_latitude": rng.choice([-90.0, -0.5, 0.0, 45.0, 90.0, 91.0]),
            "artist_longitude": rng.choice([-180.0, -10.0, 179.9, 180.0, 200.0]),
            "artist_location": rng.choice(["", "North", "South"]),
            "artist_name": rng.choice(NAMES),
            "song_id": f"S{rng.randrange(70)}",
            "title": rng.choice(TITLES),
            "duration": rng.choice([90.0, 99.5, 100.5, 110.0, 300.0]),
            "year": rng.choice([None, 0, -5, 1999, 2000, 2000, 2024]),
        }
        for _ in range(n)
    ]
    rows = [_inject_nulls(rng, row) for row in rows]
    return rows + rng.choices(rows, k=n // 8)


def _generate_events(
    rng: Random, n_sessions: int, first_day: str, n_days: int
) -> list[dict]:
    rows = []
    for _ in range(n_sessions):
        user_id = 2**53 + 1 if rng.random() < 0.33 else rng.randrange(25)
        session_id = rng.randrange(40)
        ts = ms(first_day) + rng.randrange(n_days * 48) * 1_800_000 - 200_000
        ts = rng.choice(TIMES) if rng.random() < 0.06 else ts
        for event_index in range(rng.randrange(1, 14)):
            unicode_form = rng.choice(["NFC", "NFC", "NFD"])
            title = unicodedata.normalize(unicode_form, rng.choice(TITLES))
            row = {
                "artist": rng.choice(NAMES + ["Nobody"]),
                "auth": "Logged In",
                "firstname": rng.choice(["Al", "Al", ""]),
                "gender": rng.choice("FFMX"),
                "iteminsession": event_index // 2,
                "lastname": "Z",
                "length": rng.choice(
                    [0.0, 0.5, 1.0, 100.0, 100.0, 99.9, 200.0, 200_000.0]
                ),
                "level": rng.choice(["free", "free", "paid", "Paid"]),
                "location": rng.choice(["", "Here", "here", "There"]),
                "method": "PUT",
                "page": rng.choice(["NextSong"] * 6 + ["Home", "Plans", "nextsong"]),
                "registration": 5,
                "session_id": session_id,
                "song": title,
                "status": 200,
                "ts": ts,
                "useragent": rng.choice(['"app"', "web"]),
                "userid": user_id,
            }
            rows.append(_inject_nulls(rng, row))
            ts += rng.choice([0, 0, 1, 400, 50_000, 100_000, 1_800_000, 1_800_001])
    rows += rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the ``events``, ``songs``, ``lines`` and ``files`` arguments for ``data_folder``."""
    rng = Random(seed)
    events = _generate_events(rng, 260, "2024-12-20", 100)
    songs = _generate_songs(rng, 70)

    def sample_arrival_time() -> datetime:
        return datetime(2025, 4, 1) + rng.choice([0, 1, 7, 8, 14]) * timedelta(days=1)

    log_records = (
        _generate_events(rng, 70, "2025-03-20", 25)
        + rng.sample(events, 60)
        + MALFORMED_LINES
    )
    rng.shuffle(log_records)
    lines = log_file([" "], "logs/2025/04/blank.json")
    for index in range(6):
        path = f"logs/2025/04/{index}.json"
        lines += log_file(
            map(as_line, log_records[index::6]), path, sample_arrival_time()
        )

    song_records = _generate_songs(rng, 40) + [
        songs[0] | {"title": "é" * 201, "song_id": "S" * 26},
        " \n",
    ]
    delays = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(seconds=1.5),
    ]
    files = [
        song_file(
            record,
            f"songs/{index % 3}/{index}.json",
            sample_arrival_time() + rng.choice(delays),
        )
        for index, record in enumerate(song_records)
    ]
    return {"events": events, "songs": songs, "lines": lines, "files": files}
