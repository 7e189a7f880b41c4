"""Test that successive jobs on a warehouse never lose or duplicate rows. Invalid lines are synthetic."""

import gzip
import os
from datetime import datetime

from playmart.loads import jobs
from playmart.schemas import STAGING_EVENTS
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse
from playmart.streaming import jobs as streams
from tests.support import (
    add_rows,
    as_line,
    data_folder,
    event,
    log_file,
    published,
    raw_folder,
    rows_of,
    song,
    song_file,
)

NEW_SONG = song(song_id="S2", title="New")


def stored(spark, warehouse_dir: str, table: str, *columns: str) -> list[tuple]:
    return rows_of(Warehouse(spark, warehouse_dir).tables[table].read(spark), *columns)


def listeners(spark, warehouse_dir: str) -> list[int]:
    """Return each fact row's user ID, asserting keys are unique and start times exist in `time`."""
    plays = stored(
        spark, warehouse_dir, "songplays", "user_id", "songplay_id", "start_time"
    )
    assert len({songplay_id for _, songplay_id, _ in plays}) == len(plays)
    assert {play[2:] for play in plays} <= set(
        stored(spark, warehouse_dir, "time", "start_time")
    )
    return [user_id for user_id, *_ in plays]


def test_reloads_modified_file_with_unchanged_size(spark, tmp_path, warehouse_dir):
    for user_id, level in ((1, "free"), (2, "paid")):
        data_dir = raw_folder(
            tmp_path / "raw", log_file([event(userid=user_id, level=level)])
        )
        loaded_df = jobs.load_staging_events(spark, data_dir, warehouse_dir)
        assert rows_of(loaded_df, "userid", "level") == [(user_id, level)]


def test_reapplies_delivery_dropped_by_rebuild(spark, tmp_path, warehouse_dir):
    lines = log_file([event(userid=2, song="New")])
    data_dir = data_folder(tmp_path, [event()], [song()], lines, [song_file(NEW_SONG)])
    jobs.full_refresh(spark, data_dir, warehouse_dir)
    jobs.build_star_schema(spark, data_dir, warehouse_dir)
    assert listeners(spark, warehouse_dir) == [1]
    jobs.incremental_load(spark, data_dir, warehouse_dir)
    assert listeners(spark, warehouse_dir) == [1, 2]


def test_reset_clears_all_derived_state(spark, tmp_path, warehouse_dir):
    def run_jobs(data_dir: str) -> tuple:
        in_range_df = jobs.plays_in_time_range(
            spark, data_dir, warehouse_dir, datetime(1970, 1, 1)
        )
        return (
            in_range_df.count(),
            streams.stream_songplays(spark, data_dir, warehouse_dir).count(),
            rows_of(streams.stream_users_dim(spark, data_dir, warehouse_dir), "level"),
            streams.stream_load_events(spark, data_dir, warehouse_dir).count(),
        )

    data_dir = data_folder(
        tmp_path / "data", [event(ts=1)], [song()], log_file([event()])
    )
    assert run_jobs(data_dir) == (1, 1, [("free",)], 1)
    jobs.reset_warehouse(spark, warehouse_dir)
    add_rows(
        tmp_path / "data", STAGING_EVENTS, [event(ts=2), event(ts=3, level="paid")]
    )
    assert run_jobs(data_dir) == (3, 3, [("paid",)], 1)


def test_mixed_loads_upserts_and_streams_write_each_play_exactly_once(
    spark, tmp_path, warehouse_dir
):
    def create_play(user_id: int, title: str = "Tune") -> dict:
        return event(userid=user_id, ts=1000 * user_id, song=title)

    def write_delivery(name: str, lines=(), songs=()) -> str:
        files = [
            song_file(record, f"songs/{name}{i}.json") for i, record in enumerate(songs)
        ]
        return data_folder(
            tmp_path / name, lines=log_file(lines, f"logs/{name}.json"), files=files
        )

    def run_and_get_user_ids(job, data_dir: str) -> list[int]:
        job(spark, data_dir, warehouse_dir)
        return listeners(spark, warehouse_dir)

    history_dir = data_folder(
        tmp_path / "history", [create_play(1), create_play(2, "New")], [song()]
    )
    first_delivery = write_delivery("first", songs=[NEW_SONG, "{"])
    second_delivery = write_delivery(
        "second", [create_play(3, "New"), create_play(4, "Newer"), create_play(1), "{"]
    )
    third_delivery = write_delivery(
        "third", [create_play(5)], [song(song_id="S3", title="Newer")]
    )

    jobs.reset_warehouse(spark, warehouse_dir)
    assert run_and_get_user_ids(jobs.build_star_schema, history_dir) == [1]
    assert run_and_get_user_ids(jobs.upsert_songs, first_delivery) == [1]
    assert run_and_get_user_ids(jobs.merge_songplays, second_delivery) == [1, 3]
    assert run_and_get_user_ids(streams.stream_load_events, third_delivery) == [1, 3]
    assert run_and_get_user_ids(jobs.incremental_load, third_delivery) == [1, 3, 4, 5]
    assert run_and_get_user_ids(jobs.backfill_late_songs, third_delivery) == [
        1,
        2,
        3,
        4,
        5,
    ]
    add_rows(tmp_path / "history", STAGING_EVENTS, [create_play(6)])
    assert run_and_get_user_ids(streams.stream_songplays, history_dir) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]

    users_df = streams.stream_users_dim(spark, history_dir, warehouse_dir)
    assert rows_of(users_df, "user_id") == list(zip(range(1, 7)))
    assert stored(spark, warehouse_dir, "rejected_lines", "line_no") == [(4,)]
    assert stored(spark, warehouse_dir, "rejected_files", "file_path") == [
        ("songs/first1.json",)
    ]


def test_incremental_load_does_not_open_already_loaded_files(
    spark, tmp_path, warehouse_dir
):
    data_dir = raw_folder(tmp_path / "raw", files=[song_file(song())])
    old_log_path = tmp_path / "raw/logs/old.json.gz"

    def write_log_with_fixed_mtime(content: bytes) -> None:
        old_log_path.write_bytes(content)
        os.utime(old_log_path, (0, 1_000_000))

    write_log_with_fixed_mtime(gzip.compress(as_line(event()).encode()))
    jobs.initial_load(spark, data_dir, warehouse_dir)
    write_log_with_fixed_mtime(b"reading this as gzip would fail")
    raw_folder(tmp_path / "raw", log_file([event(userid=2)]))
    jobs.incremental_load(spark, data_dir, warehouse_dir)
    assert listeners(spark, warehouse_dir) == [1, 2]


def test_erased_user_is_purged_from_rejected_lines_and_not_reloaded(
    spark, tmp_path, warehouse_dir
):
    erased_user_event = event(userid=2, firstname="Secret")
    invalid_event = erased_user_event | {"level": "trial"}
    lines = log_file(
        [invalid_event, as_line(erased_user_event)[:90], event(level="trial")]
    )
    data_dir = data_folder(
        tmp_path / "data", [event(), erased_user_event], [song()], lines
    )
    jobs.upsert_users(spark, data_dir, warehouse_dir)
    create_arrow_dataframe(spark, [(2,)], "user_id bigint").write.parquet(
        str(tmp_path / "requests")
    )
    jobs.erase_users(spark, warehouse_dir, str(tmp_path / "requests"))
    assert stored(spark, warehouse_dir, "rejected_lines", "line_no") == [(2,), (3,)]
    assert "Secret" not in str(published(spark, warehouse_dir))

    late_data_dir = raw_folder(
        tmp_path / "late", log_file([erased_user_event | {"ts": 5}, invalid_event, "{"])
    )
    jobs.build_star_schema(spark, data_dir, warehouse_dir)
    jobs.incremental_load(spark, late_data_dir, warehouse_dir)
    streams.stream_users_dim(spark, data_dir, warehouse_dir)
    assert rows_of(
        jobs.user_level_history(spark, data_dir, warehouse_dir), "user_id"
    ) == [(1,)]
    assert listeners(spark, warehouse_dir) == [1]
    assert stored(spark, warehouse_dir, "rejected_lines", "line_no") == [(3,)]
    assert "Secret" not in str(published(spark, warehouse_dir))
