"""Test that reports return the same results from the warehouse fact table and the staging tables."""

import pytest

from playmart.loads.jobs import plays_in_time_range, songplays_fact
from playmart.reports import jobs as reports
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    data_folder,
    defined,
    event,
    get_executed_plan,
    song,
)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    """Build the data and warehouse directories, using whole seconds to match the fact's precision."""
    tables = generate_edge_case_tables()
    events = [
        row | {"ts": row["ts"] and row["ts"] // 1000 * 1000} for row in tables["events"]
    ]
    # Two rows share the same (song_id, artist_id); the play matches the one that sorts last.
    songs = [*tables["songs"], song(song_id="Z", title="Alpha", artist_latitude=0.0)]
    songs += [
        song(song_id="Z", title="Zed", artist_latitude=50.0, artist_longitude=50.0)
    ]
    events += [event(song="Zed")]
    data_dir = data_folder(tmp_path_factory.mktemp("data"), events, songs)
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    songplays_fact(spark, data_dir, warehouse_dir)
    return data_dir, warehouse_dir


@pytest.mark.parametrize(
    "name",
    [
        "top_songs",
        "top_artists",
        "artist_trend",
        "artist_origin_map",
        "top_songs_by_location",
        "listening_frequency",
        "catalog_coverage",
        "royalty_shares",
    ],
)
def test_warehouse_report_matches_reference_query(big_spark, folders, name):
    data_dir, warehouse_dir = folders
    assert_same_table(
        getattr(reports, name)(big_spark, warehouse_dir), defined(data_dir, name)
    )


def test_id_based_report_scans_only_fact_table(spark, folders):
    chart_df = reports.weekly_song_chart(spark, folders[1])
    assert all("/songplays/" in path for path in chart_df.inputFiles())
    assert "Join" not in get_executed_plan(chart_df)


def test_time_range_query_prunes_monthly_fact_partitions(spark, folders):
    plays_df = plays_in_time_range(spark, *folders)
    partitions = {path.split("/")[-2] for path in plays_df.inputFiles()}
    assert partitions == {"part=2024-12-01", "part=2025-01-01"}
    assert_same_table(plays_df, defined(folders[0], "plays_in_time_range"))
