"""Tests that processing a backlog of synthetic deliveries neither drops nor duplicates plays."""

import pytest

from playmart.loads import jobs
from tests.support import (
    Stopped,
    assert_rows,
    data_folder,
    event,
    log_file,
    published,
    song,
    song_file,
    stopping_at,
)


def test_plays_stay_pending_until_song_has_both_ids(spark, tmp_path, warehouse_dir):
    pending = event(song="Air", ts=1000)
    unmatched = event(song=None, ts=2000)
    history = [event(ts=3000), pending, pending, unmatched, unmatched]
    data_dir = data_folder(
        tmp_path / "staged", history, [song(), song(title="Air", song_id=None)]
    )
    first_dir = data_folder(
        tmp_path / "first", lines=log_file([pending, event(ts=9000, page="Home"), "{"])
    )
    second_dir = data_folder(
        tmp_path / "second",
        lines=log_file(
            [pending, event(ts=3000), event(ts=8000, level="paid")], "logs/b.json"
        ),
        files=[song_file(song(title="Air", song_id="S2"))],
    )
    jobs.build_star_schema(spark, data_dir, warehouse_dir)
    with stopping_at("staging_songs"), pytest.raises(Stopped):
        jobs.catch_up_deliveries(spark, warehouse_dir, [first_dir, second_dir])

    report = jobs.catch_up_deliveries(spark, warehouse_dir, [first_dir, second_dir])
    assert_rows(report, [(1, 1, 1, 1, 1, 1, 5), (2, 3, 1, 2, 1, 3, 2)])
    tables = published(spark, warehouse_dir)
    assert sorted(play[0] for play in tables["songplays"]) == [0, 1, 2]
    assert tables["users"] == [(1, None, None, None, "free")]
    assert [line[:3] for line in tables["rejected_lines"]] == [
        ("logs/2025/04/a.json", 3, "malformed")
    ]

    jobs.catch_up_deliveries(spark, warehouse_dir, [first_dir])
    assert published(spark, warehouse_dir) == tables
