"""Streaming output is independent of batch boundaries, arrival order, failures and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from playmart.schemas import LOG_LINES, SONG_FILES, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.warehouse import Warehouse
from playmart.streaming import jobs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    add_rows,
    assert_rows,
    assert_same_table,
    data_folder,
    defined,
    event,
    log_file,
    ms,
    published,
    raw_folder,
    rows_of,
    song,
    song_file,
    stopping_at,
)

# Maps each streaming job to the last table it writes.
STREAMS = {
    "stream_load_events": "rejected_lines",
    "stream_dedupe_events": "distinct_events",
    "stream_late_song_join": "joined_plays",
    "stream_songplays": "time",
    "stream_users_dim": "users",
    "stream_hourly_plays": "hourly_plays",
    "stream_artist_chart": "artist_chart",
    "stream_listening_spells": "listening_spells",
}
HALF_HOUR_MS = 1_800_000


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_restart_match_reference(
    spark, tmp_path, warehouse_dir, name
):
    tables = generate_edge_case_tables(seed=2)
    job = getattr(jobs, name)
    folder = data_folder(tmp_path, songs=tables["songs"])

    def run_batch(row_slice: slice):
        for table, key in (
            (STAGING_EVENTS, "events"),
            (LOG_LINES, "lines"),
            (SONG_FILES, "files"),
        ):
            add_rows(tmp_path, table, tables[key][row_slice])
        return job(spark, folder, warehouse_dir)

    run_batch(slice(12, None, 2))
    with stopping_at(STREAMS[name]), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_batch(slice(13, None, 2))
    result_df = run_batch(slice(12))

    if name == "stream_songplays":
        stored = published(spark, warehouse_dir)
        assert sorted(play[0] for play in stored["songplays"]) == list(
            range(result_df.count())
        )
        assert stored["time"] == rows_of(defined(folder, "time_dim"))
        assert (
            len(stored["quarantined_songplays"])
            == defined(folder, "quarantined_plays").num_rows
        )
        result_df = result_df.drop("songplay_id")
        name = "fact_rows"
    assert_same_table(result_df, defined(folder, name))


def test_skips_replay_of_already_published_batch(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    folder = data_folder(tmp_path, [event()], [song()])
    original_publish = Warehouse.publish

    def publish_then_fail(warehouse):
        original_publish(warehouse)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Warehouse, "publish", publish_then_fail)
        jobs.stream_songplays(spark, folder, warehouse_dir)
    assert jobs.stream_songplays(spark, folder, warehouse_dir).count() == 1


def test_stream_compacts_small_files_periodically(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr("playmart.streaming.runner.BATCHES_PER_COMPACTION", 2)
    for ts in (1, 2):
        folder = data_folder(tmp_path, [event(ts=ts)])
        events_df = jobs.stream_dedupe_events(spark, folder, warehouse_dir)
    assert rows_of(events_df, "ts") == [(1,), (2,)] and len(events_df.inputFiles()) == 1


def test_stream_restart_fails_without_checkpoint(spark, tmp_path, warehouse_dir):
    folder = data_folder(tmp_path, [event()])
    jobs.stream_dedupe_events(spark, folder, warehouse_dir)
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    copy_dir = shutil.copytree(
        warehouse_dir, tmp_path / "copy", ignore=ignore_checkpoints
    )
    with pytest.raises(FileNotFoundError, match="_streams"):
        jobs.stream_dedupe_events(spark, folder, str(copy_dir))


def test_running_stream_picks_up_catalog_updates(spark, tmp_path, warehouse_dir):
    def wait_for_batch(batch_number: int) -> None:
        deadline = time.monotonic() + 120
        while Warehouse(spark, warehouse_dir).version < batch_number:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    folder = data_folder(tmp_path / "data", [event(song="New")], [song()])
    data_folder(
        tmp_path / "next",
        [event(song="New", userid=2)],
        [song(song_id="S2", title="New")],
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_songplays, spark, folder, warehouse_dir, "1 second"
        )
        try:
            wait_for_batch(1)
            for table in (STAGING_SONGS, STAGING_EVENTS):
                # Hard-link the file so it appears atomically, as a running stream requires.
                (new_file,) = (tmp_path / "next" / f"{table.name}.parquet").iterdir()
                os.link(
                    new_file, tmp_path / "data" / new_file.parent.name / new_file.name
                )
            wait_for_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows_of(future.result(), "user_id", "song_id") == [(2, "S2")]


def test_older_play_does_not_restore_deleted_user(spark, tmp_path, warehouse_dir):
    folder = data_folder(tmp_path)
    steps = [
        (event(ts=1), ["free"]),
        (event(ts=3, page="Home"), []),
        (event(ts=2), []),
        (event(ts=3, level="paid"), ["paid"]),
    ]
    for incoming_event, expected_levels in steps:
        add_rows(tmp_path, STAGING_EVENTS, [incoming_event])
        users_df = jobs.stream_users_dim(spark, folder, warehouse_dir)
        assert_rows(users_df.select("level"), zip(expected_levels))


def test_late_play_merges_session_windows_across_midnight(
    spark, tmp_path, warehouse_dir
):
    midnight = ms("2025-01-02")
    times = [
        midnight - HALF_HOUR_MS,
        midnight + HALF_HOUR_MS,
        midnight + 2 * HALF_HOUR_MS + 1,
    ]
    folder = data_folder(tmp_path, [event(ts=ts) for ts in times])
    assert jobs.stream_listening_spells(spark, folder, warehouse_dir).count() == 3

    add_rows(tmp_path, STAGING_EVENTS, [event(ts=midnight)])
    sessions_df = jobs.stream_listening_spells(spark, folder, warehouse_dir)
    assert_rows(sessions_df, [(1, times[0], times[1], 3), (1, times[2], times[2], 1)])


def test_stages_raw_log_files_incrementally(spark, tmp_path, warehouse_dir):
    folder = raw_folder(tmp_path / "raw", log_file([event(ts=1)]))
    jobs.stream_load_events(spark, folder, warehouse_dir)
    # The second line is deliberately truncated JSON.
    raw_folder(
        tmp_path / "raw", log_file(["", '{"ts":', event(ts=2)], "logs/2025/05/b.json")
    )

    staged_df = jobs.stream_load_events(spark, folder, warehouse_dir)
    assert rows_of(staged_df, "ts", "line_no") == [(1, 1), (2, 3)]
    (rejected,) = published(spark, warehouse_dir)["rejected_lines"]
    assert rejected[0].endswith("logs/2025/05/b.json") and rejected[1:3] == (
        2,
        "malformed",
    )


def test_raw_play_joins_song_files_up_to_seven_days_late(
    spark, tmp_path, warehouse_dir
):
    def set_arrival_time(path: str, offset: timedelta):
        os.utime(
            tmp_path / "raw" / path,
            (0, ms("2025-04-01") / 1000 + offset.total_seconds()),
        )

    folder = raw_folder(tmp_path / "raw", log_file(["", event()], "logs/a.json"))
    set_arrival_time("logs/a.json", timedelta(0))
    assert jobs.stream_late_song_join(spark, folder, warehouse_dir).count() == 0

    for song_id, delay in {
        "S1": timedelta(days=7),
        "S2": timedelta(days=7, seconds=1),
    }.items():
        path = f"songs/{song_id}.json"
        raw_folder(tmp_path / "raw", files=[song_file(song(song_id=song_id), path)])
        set_arrival_time(path, delay)
    joined_df = jobs.stream_late_song_join(spark, folder, warehouse_dir)
    assert rows_of(joined_df, "line_no", "song_id", "wait_seconds") == [
        (2, "S1", 7 * 86_400)
    ]


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, warehouse_dir):
    folder = raw_folder(tmp_path / "raw", log_file([event(ts=1)]))
    jobs.stream_load_events(spark, folder, warehouse_dir)
    raw_folder(tmp_path / "raw", log_file([event(ts=2)], "logs/old.json"))
    os.utime(tmp_path / "raw/logs/old.json", (0, ms("2020-01-01") / 1000))
    assert rows_of(jobs.stream_load_events(spark, folder, warehouse_dir), "ts") == [
        (1,),
        (2,),
    ]
