"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from playmart.plans import star
from playmart.reports import jobs as reports
from playmart.sources.staging import read_events, read_staging
from tests.support import get_executed_plan, settings


@pytest.fixture
def folder(spark, samples):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield str(samples / "sf0.001")


def test_page_filter_is_pushed_down_and_columns_are_pruned(spark, folder):
    plan = get_executed_plan(
        star.build_time_dimension(star.fact_rows(*read_staging(spark, folder)))
    )
    assert "EqualTo(page,NextSong)" in plan
    assert (
        "struct<artist:string,page:string,song:string,ts:bigint,userid:bigint>" in plan
    )


def test_users_dimension_uses_single_scan_and_partial_aggregation(spark, folder):
    plan = get_executed_plan(star.build_users_dimension(read_events(spark, folder)))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "partial_max" in plan.rpartition("Exchange")[2]


def test_small_dimensions_are_broadcast_without_shuffling_fact(spark, folder):
    events_df, songs_df = read_staging(spark, folder)
    enriched_df = star.build_enriched_fact_rows(
        events_df,
        songs_df,
        star.build_songs_dimension(songs_df),
        star.build_artists_dimension(songs_df),
    )
    plan = get_executed_plan(
        star.build_wide_rows(enriched_df, star.build_users_dimension(events_df))
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2
    assert "Exchange" not in plan.partition("FileScan")[0]


@pytest.mark.parametrize(
    "job",
    [reports.artist_trend, reports.play_concentration, reports.return_gap_percentiles],
    ids=lambda job: job.__name__,
)
def test_ranking_avoids_single_partition_python_udfs_and_cross_joins(
    spark, folder, job
):
    plan = get_executed_plan(job(spark, folder))
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)
