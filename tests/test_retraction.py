"""Test that retracting a day's delivery matches a load without its files. All records are synthetic."""

from datetime import date, datetime

import pytest

from playmart.loads import jobs, retraction
from playmart.session import run_concurrently
from playmart.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_rows,
    data_folder,
    event,
    sort_rows,
    log_file,
    ms,
    published,
    song,
    song_file,
    stopping_at,
)

FAULTY_DELIVERED_AT = datetime(2025, 4, 24, 23, 59, 59)
NEXT_DELIVERED_AT = datetime(2025, 4, 25)
LATER_EVENT_TS = ms("2025-02-01")

RETAINED_LINES = log_file(
    [event(), event(), event(userid=None), event(userid=2, song="Air", ts=5000), "{"],
    at=NEXT_DELIVERED_AT,
)
FAULTY_LINES = log_file(
    [event(), event(), event(userid=None), event(ts=LATER_EVENT_TS, level="paid"), "["],
    "logs/b",
    FAULTY_DELIVERED_AT,
)
RETAINED_FILES = [song_file(song())]
FAULTY_FILES = [
    song_file(
        song(song_id="S2", title="Air", year=2001, artist_location="x"),
        "songs/b",
        FAULTY_DELIVERED_AT,
    ),
    song_file(song(song_id=None), "songs/c", FAULTY_DELIVERED_AT),
]


def test_retraction_removes_only_target_delivery_and_preserves_keys(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(retraction, "KEYS_PER_BLOCK", 2)
    lines = RETAINED_LINES + FAULTY_LINES
    files = RETAINED_FILES + FAULTY_FILES
    expected_warehouse_dir = str(tmp_path / "w")
    full_data_dir = data_folder(tmp_path / "whole", lines=lines, files=files)
    retained_data_dir = data_folder(
        tmp_path / "without", lines=RETAINED_LINES, files=RETAINED_FILES
    )
    run_concurrently(
        spark,
        lambda: jobs.initial_load(spark, full_data_dir, warehouse_dir),
        lambda: jobs.initial_load(spark, retained_data_dir, expected_warehouse_dir),
    )
    before = published(spark, warehouse_dir)
    version = Warehouse(spark, warehouse_dir).version

    with stopping_at("staging_songs"), pytest.raises(Stopped):
        jobs.retract_delivery(spark, warehouse_dir, FAULTY_DELIVERED_AT.date())
    assert Warehouse(spark, warehouse_dir).version == version

    assert_rows(
        jobs.retract_delivery(spark, warehouse_dir, FAULTY_DELIVERED_AT.date()),
        [
            ("staging_events", 8, 4, 4, 0),
            ("staging_songs", 3, 1, 2, 0),
            ("songplays", 6, 2, 4, 0),
            ("users", 2, 2, 1, 1),
            ("songs", 2, 1, 1, 0),
            ("artists", 1, 1, 1, 1),
            ("time", 3, 1, 2, 0),
        ],
    )
    after = published(spark, warehouse_dir)
    expected = published(spark, expected_warehouse_dir)
    assert set(after["songplays"]) < set(before["songplays"])
    for tables in (after, expected):
        tables["songplays"] = sort_rows(row[1:] for row in tables["songplays"])
        del tables["loaded_logs"], tables["loaded_song_files"]
    assert after == expected

    jobs.retract_delivery(spark, warehouse_dir, FAULTY_DELIVERED_AT.date())
    assert Warehouse(spark, warehouse_dir).version == version + 1


def test_retraction_raises_for_rows_without_lineage(spark, tmp_path, warehouse_dir):
    jobs.artists_dim(spark, data_folder(tmp_path, songs=[song()]), warehouse_dir)
    with pytest.raises(ValueError, match="initial load"):
        jobs.retract_delivery(spark, warehouse_dir, date(2025, 4, 2))
