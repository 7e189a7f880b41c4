"""Tests for the initial load from raw JSON: error limits, atomic publishing and failure recovery.

The corrupt records are synthetic.
"""

import pytest

from playmart.loads import jobs
from playmart.loads.initial import LoadRun, LoadRejectedError
from playmart.reports.jobs import top_songs
from playmart.sources.delivery import Delivery
from playmart.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_rows,
    event,
    log_file,
    published,
    raw_folder,
    rows_of,
    song,
    song_file,
    stopping_at,
)

EVENTS = [event(userid=user, ts=1000 * user) for user in range(1, 9)] + [
    event(userid=None)
]
FILES = [
    song_file(song()),
    song_file(song(song_id=None, title="Other"), "songs/B/b.json"),
]
EXPECTED_COUNTS = [
    ("staging_events", 9, 8, 1),
    ("staging_songs", 2, 1, 0),
    ("songplays", 8, 8, 1),
    ("users", 8, 8, 0),
    ("songs", 1, 1, 1),
    ("artists", 1, 1, 0),
    ("time", 8, 8, 0),
]


@pytest.fixture
def delivery_dir(tmp_path):
    return raw_folder(tmp_path / "delivery", log_file([*EVENTS, "", "{"]), FILES)


def test_loads_warehouse_from_separate_source_paths(spark, delivery_dir, warehouse_dir):
    relative_paths = {"logs": "logs", "path_list": "log_paths.json", "songs": "songs"}
    source_paths = {
        name: f"{delivery_dir}/{path}" for name, path in relative_paths.items()
    }
    counts = jobs.initial_load(spark, warehouse_dir, warehouse_dir, **source_paths)
    assert_rows(counts, [(*row, True) for row in EXPECTED_COUNTS])
    assert rows_of(top_songs(spark, warehouse_dir)) == [("S1", 1, "Tune", 8, 8)]


def test_249_bad_lines_are_tolerated(spark, tmp_path, warehouse_dir):
    raw_dir = raw_folder(
        tmp_path / "delivery", log_file([event(), *["{"] * 249, "", " "])
    )
    jobs.load_staging_events(spark, raw_dir, warehouse_dir)
    tables = published(spark, warehouse_dir)
    assert (len(tables["staging_events"]), len(tables["rejected_lines"])) == (1, 249)


def test_250_bad_lines_block_publishing(spark, tmp_path, warehouse_dir):
    raw_dir = raw_folder(tmp_path / "delivery", log_file([event(), *["{"] * 250]))
    with pytest.warns(LoadRejectedError, match="250 bad records"):
        assert jobs.load_staging_events(spark, raw_dir, warehouse_dir).count() == 1
    assert published(spark, warehouse_dir) == {}


def test_one_bad_song_file_blocks_publishing_until_fixed(
    spark, tmp_path, delivery_dir, warehouse_dir
):
    jobs.initial_load(spark, delivery_dir, warehouse_dir)
    before = published(spark, warehouse_dir)

    raw_dir = raw_folder(
        tmp_path / "next", log_file([event()]), [song_file('{"year": "x"}')]
    )
    with pytest.warns(LoadRejectedError, match="songs/a.json"):
        counts = jobs.initial_load(spark, raw_dir, warehouse_dir)
    assert rows_of(counts, "published") == [(False,)] * 7
    assert published(spark, warehouse_dir) == before

    (tmp_path / "next/songs/a.json").write_text('{"year": "1"}')
    counts = jobs.initial_load(spark, raw_dir, warehouse_dir)
    assert ("staging_songs", 1, 0, 0, True) in rows_of(counts)
    after = published(spark, warehouse_dir)
    assert after["songplays"] == after["rejected_lines"] == []


def test_failed_load_resumes_from_first_incomplete_table(
    spark, delivery_dir, warehouse_dir
):
    def create_run() -> LoadRun:
        return LoadRun(Delivery.at(spark, delivery_dir), warehouse_dir)

    with stopping_at("users"), pytest.raises(Stopped):
        create_run().run()
    assert published(spark, warehouse_dir) == {}

    resumed_run = create_run()
    completed_tables = dict(resumed_run.progress.tables)
    steps = [
        (row[0], i, 1 if i <= 3 else 2, row[1])
        for i, row in enumerate(EXPECTED_COUNTS, 1)
    ]
    assert_rows(resumed_run.run().steps(), steps)
    warehouse = Warehouse(spark, warehouse_dir)
    assert (
        "songplays" in completed_tables
        and completed_tables.items() <= warehouse.tables.items()
    )

    assert_rows(create_run().run().steps(), steps)
    assert Warehouse(spark, warehouse_dir).version == warehouse.version


def test_failed_load_restarts_if_delivery_changed(
    spark, tmp_path, delivery_dir, warehouse_dir
):
    with stopping_at("songplays"), pytest.raises(Stopped):
        jobs.initial_load(spark, delivery_dir, warehouse_dir)
    raw_folder(tmp_path / "delivery", log_file([event(userid=9)], "logs/more.json"))
    counts = jobs.initial_load(spark, delivery_dir, warehouse_dir)
    assert ("songplays", 9, 9, 1, True) in rows_of(counts)


def test_reloads_same_delivery_after_reset(spark, delivery_dir, warehouse_dir):
    jobs.initial_load(spark, delivery_dir, warehouse_dir)
    before = published(spark, warehouse_dir)
    jobs.reset_warehouse(spark, warehouse_dir)
    jobs.initial_load(spark, delivery_dir, warehouse_dir)
    after = published(spark, warehouse_dir)

    # Surrogate keys restart at 0, but their assignment to plays is nondeterministic.
    old_plays = before.pop("songplays")
    new_plays = after.pop("songplays")
    assert sorted(play[0] for play in new_plays) == list(range(8))
    assert sorted(play[1:] for play in new_plays) == sorted(
        play[1:] for play in old_plays
    )
    assert after == before
