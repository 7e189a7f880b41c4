"""Tests for loading deliveries with the query plans used for large tables, on synthetic plays."""

from random import Random

import pyarrow.parquet as pq
import pytest

from playmart.loads import jobs, staging, star
from playmart.operators import joins, sizing
from playmart.plans.plays import user_plays
from playmart.plans.star import fact_candidates, find_unmatched_plays
from playmart.schemas import (
    PLAY_COLUMNS,
    QUARANTINED_SONGPLAYS,
    SONGPLAYS,
    WAITING_PLAYS,
)
from playmart.sources import layout
from playmart.sources.delivery import Delivery
from playmart.sources.scratch import materialize
from playmart.sources.staging import read_staging
from playmart.sources.warehouse import Warehouse
from tests.support import (
    assert_same_table,
    data_folder,
    defined,
    event,
    log_file,
    ms,
    published,
    rows_of,
    settings,
    count_shuffled_rows,
    song,
    song_file,
    stages_run,
)

N_PLAYS = 6000


@pytest.fixture(autouse=True)
def all_input_is_large(monkeypatch):
    for module in (sizing, star):
        monkeypatch.setattr(module, "SPREAD_BYTES", 0)


@pytest.fixture(scope="module")
def wide(tmp_path_factory) -> str:
    """Write plays with 200 incompressible bytes each. A third are unmatched; a few are resent."""
    rng = Random(3)

    def make_play(i: int) -> dict:
        ts = ms("2025-01-31") + rng.randrange(10**8)
        user_agent = rng.randbytes(100).hex()
        return event(artist=f"N{i % 60}", userid=i // 20, ts=ts, useragent=user_agent)

    plays = [make_play(i) for i in range(2 * N_PLAYS)]
    songs = [
        song(song_id=f"S{i}", artist_id=f"A{i}", artist_name=f"N{i}") for i in range(41)
    ]
    new_plays = [plays[i] for i in range(N_PLAYS, 2 * N_PLAYS) if i % 60 < 42]
    lines = log_file([*new_plays, *new_plays[:42], *plays[:60]])
    files = [song_file(songs[40])]
    return data_folder(
        tmp_path_factory.mktemp("wide"), plays[:N_PLAYS], songs[:40], lines, files
    )


def sum_shuffle_bytes(stages) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def override_broadcast_threshold(spark, threshold: str):
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})


def test_incremental_load_does_not_shuffle_plays(spark, wide):
    with override_broadcast_threshold(spark, "100k"), stages_run(spark) as stages:
        report = jobs.incremental_load(spark, wide)
    assert_same_table(report, defined(wide, "incremental_load"))
    assert sum_shuffle_bytes(stages) < 100 * N_PLAYS


@pytest.mark.parametrize("files_per_task", [2, 1])
def test_plays_are_shuffled_only_above_max_files_per_task(
    spark, wide, warehouse_dir, monkeypatch, files_per_task
):
    monkeypatch.setattr(layout, "MAX_FILES_PER_TASK", files_per_task)
    with stages_run(spark) as stages:
        fact_df = jobs.songplays_fact(spark, wide, warehouse_dir)
    expected = rows_of(defined(wide, "fact_rows"), *PLAY_COLUMNS)
    assert (len(expected) in count_shuffled_rows(stages)) == (files_per_task == 1)
    assert rows_of(fact_df, *PLAY_COLUMNS) == expected
    assert sorted(key for (key,) in rows_of(fact_df, "songplay_id")) == list(
        range(len(expected))
    )

    assert len(fact_df.inputFiles()) == 2 * SONGPLAYS.buckets
    for path in fact_df.inputFiles():
        times = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read()["start_time"]
            .to_pylist()
        )
        assert times == sorted(times)
    joined_df = jobs.colocated_song_join(spark, wide, warehouse_dir)
    assert_same_table(joined_df, defined(wide, "colocated_song_join"))


@pytest.mark.parametrize("limit", ["10m", "1k", "-1"])
def test_song_join_populates_fact_quarantine_and_waiting_tables(spark, awkward, limit):
    with override_broadcast_threshold(spark, limit):
        warehouse = star.build_missing_tables(
            spark, awkward, None, SONGPLAYS, list_waiting=True
        )
    events, songs = read_staging(spark, awkward)
    expected = {
        SONGPLAYS: fact_candidates(events, songs).where(SONGPLAYS.is_complete()),
        QUARANTINED_SONGPLAYS: fact_candidates(events, songs).where(
            ~SONGPLAYS.is_complete()
        ),
        WAITING_PLAYS: find_unmatched_plays(user_plays(events), songs).select(
            *WAITING_PLAYS.columns
        ),
    }
    for table, expected_df in expected.items():
        assert (
            rows_of(warehouse.read(table), *expected_df.columns)
            == rows_of(expected_df)
            != []
        )


@pytest.mark.parametrize(
    ("limit", "at_least"), [("10m", 2898), ("512", 2500), ("-1", 0)]
)
def test_duplicate_and_existing_keys_are_not_classified_as_unique(
    spark, limit, at_least
):
    df = materialize(spark.range(3050).selectExpr("nullif(id % 3000, 7) AS key", "id"))
    existing_df = materialize(
        spark.range(2948, 9000).selectExpr("nullif(id, 8000) AS key")
    )
    with override_broadcast_threshold(spark, limit):
        unique, possible_duplicates, existing_candidates = map(
            rows_of, joins.split_off_unique(df, existing_df, ["key"])
        )
    assert sorted(row_id for _, row_id in unique + possible_duplicates) == list(
        range(3050)
    )
    assert len(unique) >= at_least and all(50 <= key < 2948 for key, _ in unique)
    assert {key for (key,) in existing_candidates} >= {None, *range(2948, 3000)}


def test_merge_appends_new_plays_once_without_shuffling_them(
    spark, wide, warehouse_dir
):
    with override_broadcast_threshold(spark, "100k"):
        with stages_run(spark) as stages:
            appended = jobs.merge_songplays(spark, wide, warehouse_dir)
        tables = published(spark, warehouse_dir)
        assert jobs.merge_songplays(spark, wide, warehouse_dir).isEmpty()
    assert published(spark, warehouse_dir) == tables
    assert rows_of(appended, *PLAY_COLUMNS) == rows_of(
        defined(wide, "merged_plays"), *PLAY_COLUMNS
    )
    assert sorted(play[0] for play in tables["songplays"]) == list(
        range(len(tables["songplays"]))
    )
    assert sum_shuffle_bytes(stages) < 100 * N_PLAYS


def test_first_delivery_writes_events_once(spark, wide):
    delivery = Delivery.at(spark, wide)
    with stages_run(spark) as stages:
        events = staging.stage_events(Warehouse(spark), delivery)
    n_lines = delivery.log_lines.count()
    assert events.count() == n_lines
    assert sum(stage.outputRecords() for stage in stages) < 1.1 * n_lines


def test_backfill_does_not_shuffle_waiting_plays(spark, wide, warehouse_dir):
    with override_broadcast_threshold(spark, "100k"):
        with stages_run(spark) as stages:
            backfilled_df = jobs.backfill_late_songs(spark, wide, warehouse_dir)
        assert jobs.backfill_late_songs(spark, wide, warehouse_dir).isEmpty()
    assert_same_table(backfilled_df, defined(wide, "backfill_late_songs"))
    unmatched_df = read_staging(spark, wide)[0].where("int(substr(artist, 2)) > 40")
    waiting_df = Warehouse(spark, warehouse_dir).read(WAITING_PLAYS)
    assert rows_of(waiting_df) == rows_of(unmatched_df, *WAITING_PLAYS.columns)
    assert (
        backfilled_df.count() == N_PLAYS / 60
        and sum_shuffle_bytes(stages) < 40 * N_PLAYS
    )
