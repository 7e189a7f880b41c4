"""Test the star schema rules with handwritten inputs and expected results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from playmart.audits import jobs as audits
from playmart.loads import jobs
from playmart.plans import star
from playmart.schemas import SONGPLAYS
from playmart.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    data_folder,
    event,
    published,
    rows_of,
    song,
    staged,
)


def test_fact_includes_only_plays_with_exact_title_and_artist_match(spark):
    mismatches = [{"page": "Home"}, {"page": None}, {"song": "tune"}, {"song": "Tune "}]
    mismatches += [{"artist": "Bo"}, {"song": None}]
    events = [
        event(userid=1, length=None),
        *(event(userid=2, **overrides) for overrides in mismatches),
    ]
    fact_df = star.fact_rows(*staged(spark, events, [song(), song(title=None)]))
    assert rows_of(fact_df, "user_id", "song_id") == [(1, "S1")]


def test_fact_join_fans_out_on_duplicates_from_either_side(spark):
    songs = [song(), song(), song(song_id="S2")]
    fact_df = star.fact_rows(*staged(spark, [event(), event()], songs))
    assert rows_of(fact_df, "song_id") == [("S1",)] * 4 + [("S2",)] * 2


def test_time_dimension_has_one_row_per_second_truncated_toward_zero(spark):
    fact_df = star.fact_rows(
        *staged(spark, [event(ts=ts) for ts in (1000, 1999, -1500)])
    )
    assert_rows(
        star.build_time_dimension(fact_df),
        [
            (datetime(1970, 1, 1, 0, 0, 1), 0, 1, 1, 1, 1970, 1),
            (datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 1),
        ],
    )


@pytest.mark.parametrize(
    ("events", "levels"),
    [
        ([event(ts=1), event(ts=2, level="paid"), event(ts=None)], ["paid"]),
        ([event(ts=5), event(ts=5, level="paid")], ["free", "paid"]),
        ([event(ts=5), event(ts=5, song="Other")], ["free"]),
        ([event(ts=5), event(ts=5, page="Home", level="paid")], ["free"]),
        ([event(ts=1), event(ts=2, page="Home")], []),
        ([event(userid=None), event(ts=None)], []),
    ],
    ids=[
        "latest",
        "tie",
        "same details",
        "tie with no play",
        "last is no play",
        "unknown",
    ],
)
def test_users_dimension_uses_latest_event_only_if_it_is_a_play(spark, events, levels):
    users_df = star.build_users_dimension(staged(spark, events)[0])
    assert [level for (level,) in rows_of(users_df, "level")] == levels


def test_artists_dimension_uses_songs_from_latest_year(spark):
    songs = [
        song(year=1999, artist_location="Old"),
        *(song(artist_location=location) for location in ("New", "New", "", None)),
        song(artist_id="A2", year=None),
        song(artist_id="A3", year=0, song_id=None),
        song(artist_id=None),
    ]
    artists_df = star.build_artists_dimension(staged(spark, songs=songs)[1]).select(
        "artist_id", "location"
    )
    assert_rows(artists_df, [("A1", "New"), ("A1", ""), ("A1", None), ("A3", None)])


def test_not_null_violations_are_quarantined(spark, tmp_path, warehouse_dir):
    events = [event(), event(userid=None), event(ts=None)]
    data_dir = data_folder(tmp_path, events, [song(), song(), song(song_id=None)])
    expected = [("songplays", 2, 2, 7), ("songs", 2, 1, 1)]
    expected += [(name, 1, 1, 0) for name in ("users", "artists", "time")]
    for _ in range(2):
        assert_rows(jobs.build_star_schema(spark, data_dir, warehouse_dir), expected)


def test_strict_insert_rejects_whole_batch_and_leaves_table_unchanged(
    spark, tmp_path, warehouse_dir
):
    valid_data_dir = data_folder(tmp_path / "clean", [event()], [song()])
    audit_df = audits.not_null_violations(spark, valid_data_dir, warehouse_dir)
    assert rows_of(audit_df, "insert_allowed") == [(True,)] * 6
    before = published(spark, warehouse_dir)

    events = [event(), event(), event(userid=None)]
    invalid_data_dir = data_folder(
        tmp_path / "dirty", events, [song(), song(song_id="S2", title="New")]
    )
    audit_df = audits.not_null_violations(spark, invalid_data_dir, warehouse_dir)
    assert_rows(audit_df.where("n_null > 0"), [("songplays", "user_id", 3, 1, False)])
    after = published(spark, warehouse_dir)
    assert after["songplays"] == before["songplays"] and len(after["songplays"]) == 1
    assert len(after["songs"]) == 2


def test_integrity_check_detects_duplicate_keys_and_orphaned_rows(
    spark, tmp_path, warehouse_dir
):
    data_dir = data_folder(tmp_path, [event(), event(ts=10**13, page="Home")], [song()])
    assert (
        audits.star_integrity(spark, data_dir, warehouse_dir).where("is_sound").count()
        == 5
    )

    warehouse = Warehouse(spark, warehouse_dir)
    next_day = expr("start_time + INTERVAL 1 DAY")
    fact_df = warehouse.read(SONGPLAYS, hidden=True)
    warehouse.append(SONGPLAYS, fact_df.withColumn("start_time", next_day))
    warehouse.publish()
    audit_df = audits.star_integrity(spark, data_dir, warehouse_dir).where(
        "NOT is_sound"
    )
    assert_rows(audit_df, [("songplays", 1, 0, 0, False), ("time", 0, 1, 1, False)])
