"""Tests for warehouse publishing, table layouts, maintenance and the shared scratch directory."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart.audits.jobs import star_width_violations
from playmart.loads import jobs
from playmart.schemas import SONGPLAYS, STAGING, STAR, Field, Table, fields
from playmart.session import run_concurrently
from playmart.sources import layout, scratch
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse, WriteConflict
from tests.support import (
    assert_rows,
    data_folder,
    event,
    get_executed_plan,
    published,
    rows_of,
    settings,
    song,
)

LEFT_TABLE = Table("left", (Field("id", "int", required=True), Field("name", "string")))
RIGHT_TABLE = Table("right", LEFT_TABLE.fields)
PARTITIONED_TABLE = Table(
    "split", fields(id="int", name="string"), partition="id div 10"
)


def rows(spark, *row_ids):
    return create_arrow_dataframe(
        spark, [("x", row_id) for row_id in row_ids], "name string, id int"
    )


def ids(spark, warehouse_dir) -> dict[str, list]:
    tables = published(spark, warehouse_dir)
    return {name: [row[0] for row in table] for name, table in tables.items()}


def list_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_publish_is_atomic_for_readers(spark, warehouse_dir):
    writer = Warehouse(spark, warehouse_dir)
    writer.replace(LEFT_TABLE, rows(spark, 1))
    writer.publish()
    snapshot_df = Warehouse(spark, warehouse_dir).read(LEFT_TABLE)

    writer.replace(LEFT_TABLE, rows(spark, 2))
    writer.append(LEFT_TABLE, rows(spark, 3))
    writer.append(RIGHT_TABLE, rows(spark, 4))
    assert ids(spark, warehouse_dir) == {"left": [1]}
    writer.publish()
    assert ids(spark, warehouse_dir) == {"left": [2, 3], "right": [4]}
    assert rows_of(snapshot_df) == [(1, "x")]


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse_dir):
    writer_a, writer_b, writer_c = (Warehouse(spark, warehouse_dir) for _ in range(3))
    writer_a.append(LEFT_TABLE, rows(spark, 1))
    writer_b.append(RIGHT_TABLE, rows(spark, 2))
    writer_c.append(LEFT_TABLE, rows(spark, 3))
    writer_a.publish()
    writer_b.publish()
    with pytest.raises(WriteConflict, match="left"):
        writer_c.publish()
    assert ids(spark, warehouse_dir) == {"left": [1], "right": [2]}


def test_resolves_latest_version_after_each_publish(spark):
    writer = Warehouse(spark)
    for version in range(1, 20):
        writer.notes["count"] = version
        writer.publish()
        assert Warehouse(spark, writer.root).notes == {"count": version}


def test_null_in_required_column_fails_entire_write(spark):
    warehouse = Warehouse(spark)
    with pytest.raises(Exception, match="left.id must not be null"):
        warehouse.append(LEFT_TABLE, rows(spark, 1, None))
    assert LEFT_TABLE not in warehouse


def test_partitions_are_read_and_overwritten_independently(spark):
    warehouse = Warehouse(spark)
    before = warehouse.replace(PARTITIONED_TABLE, rows(spark, 1, 11, 12, None))
    assert (
        layout.collect_partition_labels(
            PARTITIONED_TABLE, warehouse.read(PARTITIONED_TABLE)
        )
        == before.partitions
    )

    warehouse.replace_partitions(PARTITIONED_TABLE, ["1"], rows(spark, 13))
    assert_rows(warehouse.read(PARTITIONED_TABLE).select("id"), [(1,), (13,), (None,)])
    assert rows_of(warehouse.read(PARTITIONED_TABLE, ["1"]), "id") == [(13,)]
    assert (
        len(set(before.folders) & set(warehouse.stored(PARTITIONED_TABLE).folders)) == 2
    )

    warehouse.replace(
        Table(PARTITIONED_TABLE.name, PARTITIONED_TABLE.fields), rows(spark, 11)
    )
    with pytest.raises(ValueError, match="not stored in partitions"):
        warehouse.replace_partitions(PARTITIONED_TABLE, ["1"], rows(spark, 13))


def test_large_partition_is_written_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr("playmart.operators.sizing.SPREAD_BYTES", 0)
    skewed_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "1 AS id", "'x' AS name"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        stored = Warehouse(spark).replace(PARTITIONED_TABLE, skewed_df)
    assert len(stored.folders) == 1 and len(stored.read(spark).inputFiles()) == 8


def test_copied_warehouse_reads_from_new_location(spark, tmp_path, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(PARTITIONED_TABLE, rows(spark, 1, 11))
    warehouse.publish()
    copied_df = Warehouse(
        spark, str(shutil.copytree(warehouse_dir, tmp_path / "copy"))
    ).read(PARTITIONED_TABLE)
    assert copied_df.count() == 2
    assert all(
        path.is_relative_to(tmp_path / "copy") for path in list_input_files(copied_df)
    )


def test_compaction_merges_folders_and_preserves_rows(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in ([1, 11], [2], [3]):
        warehouse.append(PARTITIONED_TABLE, rows(spark, *batch))
        warehouse.append(LEFT_TABLE, rows(spark, *batch))
    warehouse.publish()
    before = ids(spark, warehouse_dir)
    assert jobs.unused_folders(spark, warehouse_dir).count() == 0

    version = warehouse.version
    noop_report_df = jobs.compact_warehouse(spark, warehouse_dir, target_file_bytes=1)
    assert noop_report_df.where("files_before = files_after").count() == 2
    assert Warehouse(spark, warehouse_dir).version == version
    report_df = jobs.compact_warehouse(spark, warehouse_dir).drop(
        "n_keys", "files_before"
    )
    assert_rows(report_df, [("left", 4, 0, 1), ("split", 4, 0, 2)])
    assert ids(spark, warehouse_dir) == before

    Path(warehouse_dir, "exports", "report").mkdir(parents=True)
    unused = [
        folder for (folder,) in rows_of(jobs.unused_folders(spark, warehouse_dir))
    ]
    assert (
        len(unused) == 6 and sum(folder.endswith("/part=0") for folder in unused) == 1
    )


def test_strings_exceeding_column_width_are_reported_not_truncated(
    spark, tmp_path, warehouse_dir
):
    folder = data_folder(tmp_path, [event(userid=7, level="trial")], [song()])
    star_width_violations(spark, folder, warehouse_dir)
    tables = published(spark, warehouse_dir)
    assert tables["users"] == [(7, None, None, None, "trial")]
    assert tables["width_violations"] == [
        ("songplays", "0", 7, "level", 4, "trial"),
        ("users", "7", 7, "level", 4, "trial"),
    ]


def test_reset_truncates_only_staging_and_star_tables(spark, awkward, warehouse_dir):
    jobs.songs_dim(spark, awkward, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(LEFT_TABLE, rows(spark, 1))
    warehouse.publish()

    for _ in range(2):
        table_metadata = rows_of(jobs.reset_warehouse(spark, warehouse_dir))
        assert (
            "songplays",
            9,
            "songplay_id",
            "song_id",
            "start_time",
            0,
        ) in table_metadata
        assert ("users", 5, "user_id", "all", None, 0) in table_metadata
    assert ids(spark, warehouse_dir) == {"left": [1]} | {
        t.name: [] for t in (*STAGING, *STAR)
    }
    assert Warehouse(spark, warehouse_dir).stored(SONGPLAYS).table == SONGPLAYS
    table_metadata = rows_of(jobs.describe_warehouse(spark, warehouse_dir))
    assert ("left", 2, None, None, None, 1) in table_metadata


def test_fact_and_songs_join_without_shuffle(big_spark, awkward):
    plan = get_executed_plan(jobs.colocated_song_join(big_spark, awkward))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_time_range_query_prunes_partitions_and_reads_sorted_files(spark, samples):
    start = datetime(2025, 1, 10, 12)
    end = datetime(2025, 1, 12)
    plays_df = jobs.plays_in_time_range(
        spark, str(samples / "sf0.01"), start=start, end=end
    )
    paths = list_input_files(plays_df)
    assert {path.parent.name for path in paths} == {
        "part=2025-01-10",
        "part=2025-01-11",
    }
    for path in paths:
        start_times = pq.ParquetFile(path).read()["start_time"].to_pylist()
        assert start_times == sorted(start_times)
    assert "GreaterThanOrEqual(start_time" in get_executed_plan(plays_df)


@pytest.mark.parametrize(
    ("n_bytes", "buckets"), [(0, 8), (2**40, 1024), (100 * 2**40, 2**14)]
)
def test_bucket_count_scales_with_data_size(n_bytes, buckets):
    assert layout.choose_bucket_count(n_bytes) == buckets


def test_temporary_intermediates_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_intermediates():
        (inner_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        inner_files = list_input_files(inner_df)
        assert all(path.exists() for path in inner_files)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in inner_files
    )
    assert inner_files and not any(path.exists() for path in inner_files)
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
