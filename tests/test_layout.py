"""Tests for shuffle-free fact joins at any scale: bucketing, hot keys and broadcast dimensions."""

import re
from datetime import date

import pytest
from pyspark.errors import ParseException

from playmart.loads import jobs
from playmart.loads.star import build_wide_fact
from playmart.operators import joins
from playmart.reports.jobs import artist_audiences, listening_by_decade, query_warehouse
from playmart.schemas import SONGPLAYS, SONGS, TIME
from playmart.sources import layout
from playmart.sources.warehouse import Warehouse
from playmart.streaming.jobs import stream_songplays
from tests.support import (
    assert_same_table,
    data_folder,
    defined,
    event,
    get_executed_plan,
    settings,
    song,
)


@pytest.fixture(scope="module")
def folders(big_spark, samples, tmp_path_factory) -> tuple[str, str]:
    """Return the paths of a skewed sample (top song: 4% of plays) and its 64-bucket star schema."""
    data_dir = str(samples / "sf0.01")
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    jobs.reset_warehouse(big_spark, warehouse_dir, buckets=64)
    jobs.build_star_schema(big_spark, data_dir, warehouse_dir)
    return data_dir, warehouse_dir


def get_scanned_months(df) -> set[str]:
    return set(re.findall(r"part=(\d+-\d+)", " ".join(df.inputFiles())))


def test_song_join_uses_buckets_and_broadcasts_hot_keys(big_spark, folders):
    result = jobs.colocated_song_join(big_spark, *folders)
    assert_same_table(result, defined(folders[0], "colocated_song_join"))
    bucketed_plan, _, hot_key_plan = get_executed_plan(result).partition(
        "BroadcastHashJoin"
    )
    assert (
        bucketed_plan.count("Bucketed: true") == 2 and "64 out of 64" in bucketed_plan
    )
    assert "Exchange" not in bucketed_plan
    assert (
        "partial_count"
        in hot_key_plan.partition("Exchange")[2].partition("FileScan")[0]
    )


def test_wide_fact_does_not_shuffle_stored_fact_table(big_spark, folders):
    wide_df = build_wide_fact(Warehouse(big_spark, folders[1]))
    assert_same_table(wide_df, defined(folders[0], "songplays_wide"))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", get_executed_plan(wide_df)
    )
    assert shuffle_inputs and all("partial_min" in node for node in shuffle_inputs)


def test_large_dimension_is_broadcast_in_chunks(big_spark, monkeypatch):
    plans, materialize = [], joins.materialize

    def materialize_spy(df, *split_by):
        plans.append(get_executed_plan(df))
        return materialize(df, *split_by)

    monkeypatch.setattr(joins, "SLICE_BYTES", 1000)
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    fact_df = big_spark.range(600).selectExpr("nullif(id % 120, 7) AS key", "id")
    dim_df = big_spark.range(100).selectExpr("id AS key", "-id AS value")
    joined_df = joins.chunked_broadcast_join(fact_df, dim_df, "key", like=dim_df)
    assert set(joined_df.collect()) == set(
        fact_df.join(dim_df, "key", "left").collect()
    )
    assert "".join(plans).count("BroadcastHashJoin") == 3 and "Shuffle" not in "".join(
        plans
    )


def test_sql_prunes_month_partitions_and_uses_bucketed_join(big_spark, folders):
    with settings(big_spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_executed_plan(
            listening_by_decade(big_spark, *folders, since=date(2025, 3, 1))
        )
    bucketed_plan = plan.split("SortMergeJoin")[1]
    assert (
        bucketed_plan.count("Bucketed: true") == 2 and "Exchange" not in bucketed_plan
    )
    assert set(re.findall(r"part=([\d-]+)", plan)) == {"2025-03-01"}

    all_plays_df = query_warehouse(big_spark, folders[1], "SELECT * FROM songplays")
    assert all_plays_df.count() == defined(folders[0], "fact_rows").num_rows


def test_plain_sql_on_full_fact_uses_bucketed_join_and_partition_pruning(
    big_spark, folders
):
    result = artist_audiences(big_spark, *folders)
    assert_same_table(result, defined(folders[0], "artist_audiences"))
    plan = get_executed_plan(result)
    join_plan = re.search(
        r"SortMergeJoin \[song_id.*?playmart_songs_.*?\n", plan, re.DOTALL
    )[0]
    assert join_plan.count("Bucketed: true") == 2 and "Exchange" not in join_plan
    assert get_scanned_months(result) == {"2025-01", "2025-02"}


@pytest.mark.parametrize(
    ("condition", "months"),
    [
        ("start_time >= '2025-01-01' AND start_time < DATE '2025-02-01'", {"2025-01"}),
        ("start_time BETWEEN '2025-01-31' AND '2025-02-01'", {"2025-01", "2025-02"}),
        (
            "start_time = '2025-01-09' OR '2025-03-09' = start_time",
            {"2025-01", "2025-03"},
        ),
        ("start_time > '2999-01-01'", set()),
        ("start_time > '2999-01-01' OR level = 'paid'", None),
        (
            "start_time >= '2025-03-01' AND user_id > (SELECT avg(user_id) FROM songplays)",
            None,
        ),
    ],
)
def test_prunes_only_partitions_unused_by_any_scan(
    big_spark, folders, condition, months
):
    sql = f"SELECT songplay_id FROM songplays WHERE {condition};"
    result = query_warehouse(big_spark, folders[1], sql)
    fact_df = Warehouse(big_spark, folders[1]).read(SONGPLAYS)
    assert get_scanned_months(result) == (
        get_scanned_months(fact_df) if months is None else months
    )
    unpruned_df = big_spark.sql(
        sql.replace("FROM songplays", "FROM {whole}"), whole=fact_df
    )
    assert sorted(result.collect()) == sorted(unpruned_df.collect())


def test_ad_hoc_sql_exposes_declared_columns_and_is_read_only(big_spark, folders):
    plays_df = query_warehouse(big_spark, folders[1], "SELECT * FROM songplays -- all")
    assert plays_df.columns == SONGPLAYS.columns
    for statement in ("INSERT INTO songs SELECT * FROM songs", "DROP VIEW songs"):
        with pytest.raises(ParseException):
            query_warehouse(big_spark, folders[1], statement)


def test_month_filter_is_pushed_down_to_time_table_scan(big_spark, folders):
    times = Warehouse(big_spark, folders[1]).read(TIME)
    january = times.where(layout.in_months("start_time", ["2025-01-01"]))
    assert "GreaterThanOrEqual(start_time,2025-01-01" in get_executed_plan(january)
    assert (
        january.where("month = 1").count()
        == times.where("year = 2025 AND month = 1").count()
    )


@pytest.mark.parametrize("fill_fact", [jobs.songplays_fact, stream_songplays])
def test_fact_and_songs_bucket_counts_stay_in_sync(
    spark, tmp_path, warehouse_dir, monkeypatch, fill_fact
):
    def get_bucket_counts() -> set[int]:
        warehouse = Warehouse(spark, warehouse_dir)
        assert warehouse.read(SONGS).count() == 1
        return {warehouse.stored(table).table.buckets for table in (SONGPLAYS, SONGS)}

    monkeypatch.setattr(layout, "BYTES_PER_BUCKET", 1000)
    data_dir = data_folder(tmp_path, [event(ts=ts) for ts in range(3000)], [song()])
    jobs.songs_dim(spark, data_dir, warehouse_dir)
    assert get_bucket_counts() == {8}
    fill_fact(spark, data_dir, warehouse_dir)
    (n_buckets,) = get_bucket_counts()
    jobs.songs_dim(spark, data_dir, warehouse_dir)
    assert n_buckets > 8 and get_bucket_counts() == {n_buckets}
