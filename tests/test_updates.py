"""Updates to a populated warehouse are idempotent, and a failed run leaves its tables intact."""

from datetime import date

import pytest

from playmart.loads import jobs
from playmart.loads.daily_summary import DAILY_SUMMARY
from playmart.reports.jobs import top_songs
from playmart.schemas import SONGPLAYS
from playmart.sources.layout import parse_partition_label
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_rows,
    data_folder,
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

DAY_1, DAY_2, DAY_3 = (ms(f"2025-01-0{day}") for day in (1, 2, 3))
LATE_SONG = song(song_id="S2", title="Late", year=2001, artist_location="North")
STAGED_EVENTS = [
    event(ts=DAY_1),
    event(ts=DAY_2),
    event(userid=2, ts=DAY_1, song="Late"),
]
DELIVERED_EVENTS = [
    event(ts=DAY_1),
    event(ts=DAY_2 + 5000, level="paid"),
    event(userid=3, ts=DAY_3, song="Late"),
    event(userid=3, ts=DAY_3, song="Later"),
    event(userid=None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("data")
    return data_folder(
        folder,
        STAGED_EVENTS,
        [song()],
        log_file(DELIVERED_EVENTS),
        [song_file(LATE_SONG)],
    )


@pytest.mark.parametrize(
    ("job", "changed_table"),
    [
        (jobs.incremental_load, "users"),
        (jobs.full_refresh, "time"),
        (jobs.upsert_users, "users"),
        (jobs.upsert_songs, "songs"),
        (jobs.upsert_artists, "artists"),
        (jobs.merge_songplays, "time"),
        (jobs.backfill_late_songs, "songplays"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_job_is_atomic_and_idempotent(
    spark, data_dir, warehouse_dir, job, changed_table
):
    def read_validated_snapshot() -> dict:
        tables = published(spark, warehouse_dir)
        plays = tables["songplays"]
        assert sorted(play[0] for play in plays) == list(range(len(plays)))
        assert sorted({play[1] for play in plays}) == sorted(
            row[0] for row in tables["time"]
        )
        return tables | {"songplays": sorted(play[1:] for play in plays)}

    jobs.build_star_schema(spark, data_dir, warehouse_dir)
    before = read_validated_snapshot()
    with stopping_at(changed_table), pytest.raises(Stopped):
        job(spark, data_dir, warehouse_dir)
    assert read_validated_snapshot() == before

    job(spark, data_dir, warehouse_dir)
    after = read_validated_snapshot()
    assert after[changed_table] != before[changed_table]
    job(spark, data_dir, warehouse_dir)
    assert read_validated_snapshot() == after


def test_late_event_does_not_overwrite_newer_user_record(
    spark, tmp_path, data_dir, warehouse_dir
):
    jobs.upsert_users(spark, data_dir, warehouse_dir)
    lines = log_file([event(ts=DAY_2 + 1), event(userid=2, ts=DAY_1, level=None)])
    users_df = jobs.upsert_users(
        spark, data_folder(tmp_path / "next", lines=lines), warehouse_dir
    )
    expected = [(1, "paid", "kept"), (2, None, "replaced"), (3, "free", "kept")]
    assert_rows(users_df.select("user_id", "level", "action"), expected)


def test_merge_preserves_existing_plays_and_surrogate_keys(
    spark, data_dir, warehouse_dir
):
    existing = rows_of(jobs.songplays_fact(spark, data_dir, warehouse_dir))
    appended = rows_of(jobs.merge_songplays(spark, data_dir, warehouse_dir))
    assert sorted(play[0] for play in appended) == [2, 3]
    assert_rows(published(spark, warehouse_dir)["songplays"], existing + appended)


def test_retains_unmatched_plays_across_deliveries_until_song_arrives(
    spark, tmp_path, data_dir, warehouse_dir
):
    jobs.incremental_load(spark, data_dir, warehouse_dir)
    backfilled_df = jobs.backfill_late_songs(spark, data_dir, warehouse_dir)
    assert rows_of(backfilled_df, "user_id", "song_id") == [(2, "S2")]
    assert len(published(spark, warehouse_dir)["waiting_plays"]) == 1

    later_dir = raw_folder(
        tmp_path / "later", files=[song_file(song(song_id="S3", title="Later"))]
    )
    backfilled_df = jobs.backfill_late_songs(spark, later_dir, warehouse_dir)
    assert rows_of(backfilled_df, "user_id", "song_id") == [(3, "S3")]
    assert published(spark, warehouse_dir)["waiting_plays"] == []


def test_unmatched_play_resent_with_its_song_is_not_duplicated(
    spark, tmp_path, warehouse_dir
):
    play = event(song="Late")
    folder = data_folder(
        tmp_path, [play], [song()], log_file([play]), [song_file(LATE_SONG)]
    )
    jobs.incremental_load(spark, folder, warehouse_dir)
    jobs.backfill_late_songs(spark, folder, warehouse_dir)
    assert len(published(spark, warehouse_dir)["songplays"]) == 1


def test_incremental_load_ingests_only_new_raw_files(spark, tmp_path, warehouse_dir):
    folder = raw_folder(tmp_path / "raw", log_file(STAGED_EVENTS), [song_file(song())])
    jobs.initial_load(spark, folder, warehouse_dir)
    raw_folder(tmp_path / "raw", log_file([event(ts=DAY_3), "", "{"], "logs/new.json"))

    changes_df = jobs.incremental_load(spark, folder, warehouse_dir)
    assert ("songplays", 2, 3, 1, 0) in rows_of(changes_df)
    tables = published(spark, warehouse_dir)
    assert len(tables["staging_events"]) == len(STAGED_EVENTS) + 1
    assert [row[1:3] for row in tables["rejected_lines"]] == [(3, "malformed")]


def test_rewrites_only_daily_partitions_with_new_plays(
    spark, tmp_path, data_dir, warehouse_dir
):
    def get_partition_folders() -> set[str]:
        return set(Warehouse(spark, warehouse_dir).stored(DAILY_SUMMARY).folders)

    jobs.restate_late_days(
        spark, data_folder(tmp_path / "history", STAGED_EVENTS), warehouse_dir
    )
    before = get_partition_folders()
    changes_df = jobs.restate_late_days(spark, data_dir, warehouse_dir)
    assert_rows(
        changes_df, [(date(2025, 1, 2), 1, 1, 2, 1), (date(2025, 1, 3), 0, 0, 2, 1)]
    )
    after = get_partition_folders()
    assert {parse_partition_label(folder) for folder in before & after} == {
        "2025-01-01"
    }

    assert jobs.restate_late_days(spark, data_dir, warehouse_dir).count() == 0
    assert get_partition_folders() == after


def test_warehouse_reports_exclude_resent_events(spark, data_dir, warehouse_dir):
    jobs.incremental_load(spark, data_dir, warehouse_dir)
    assert_rows(
        top_songs(spark, warehouse_dir),
        [("S1", 1, "Tune", 3, 1), ("S2", 2, "Late", 1, 1)],
    )


def test_user_erasure_covers_all_tables_and_skips_unaffected_months(
    spark, tmp_path, warehouse_dir
):
    events = [
        *STAGED_EVENTS,
        event(userid=2, ts=ms("2025-02-01")),
        event(userid=2, ts=None),
    ]
    folder = data_folder(tmp_path, [*events, event(userid=None)], [song()])
    jobs.incremental_load(spark, folder, warehouse_dir)
    january_folder, _ = Warehouse(spark, warehouse_dir).stored(SONGPLAYS).folders
    requests_dir = str(tmp_path / "requests")
    create_arrow_dataframe(
        spark, zip([2, 2, 99, None]), "user_id bigint"
    ).write.parquet(requests_dir)

    expected = [("staging_events", 6, 3), ("songplays", 3, 1), ("users", 2, 1)]
    expected += [
        ("quarantined_songplays", 2, 1),
        ("waiting_plays", 1, 1),
        ("rejected_lines", 0, 0),
    ]
    assert_rows(jobs.erase_users(spark, warehouse_dir, requests_dir), expected)
    after_erasure = Warehouse(spark, warehouse_dir)
    assert after_erasure.stored(SONGPLAYS).folders == (january_folder,)

    jobs.erase_users(spark, warehouse_dir, requests_dir)
    assert Warehouse(spark, warehouse_dir).version == after_erasure.version
