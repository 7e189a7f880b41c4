"""Tests that compaction merges small files atomically while preserving rows and table layout."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from playmart.loads.jobs import compact_warehouse
from playmart.schemas import Table, fields
from playmart.sources.warehouse import Warehouse
from tests.support import Stopped, published, stopping_at

BUCKETED_TABLE = Table(
    "plays",
    fields(id="bigint", song="string", at="bigint"),
    primary_key="id",
    distribution="song",
    buckets=2,
    hits=("0",),
    sort_key="at",
    partition="id % 2",
)
PLAIN_TABLE = Table("plain", fields(noise="bigint"))


def list_table_files(spark, root: str, table: Table) -> list[Path]:
    uris = Warehouse(spark, root).read(table).inputFiles()
    return [Path(unquote(urlparse(uri).path)) for uri in uris]


def test_compacts_to_one_sorted_file_per_partition_and_bucket(spark, tmp_path):
    root = str(tmp_path / "a warehouse_1")
    warehouse = Warehouse(spark, root)
    for start in (0, 30, 30):
        ids = spark.range(start, start + 30)
        warehouse.append(
            BUCKETED_TABLE, ids.selectExpr("id", "string(id % 5) song", "hash(id) at")
        )
    warehouse.publish()
    snapshot = published(spark, root)
    n_files = len(list_table_files(spark, root, BUCKETED_TABLE))

    with stopping_at("plays"), pytest.raises(Stopped):
        compact_warehouse(spark, root)
    assert published(spark, root) == snapshot

    report = compact_warehouse(spark, root).collect()
    files = list_table_files(spark, root, BUCKETED_TABLE)
    assert (
        report == [("plays", 90, 60, 0, n_files, len(files))]
        and 3 * len(files) == n_files
    )
    assert published(spark, root) == snapshot
    files_per_bucket = Counter(
        (f.parts[-4], f.parts[-2], re.search(r"_(\d+)", f.name)[1]) for f in files
    )
    assert set(files_per_bucket.values()) == {1}
    for file in files:
        content = pq.ParquetFile(file).read().to_pydict()
        assert content["at"] == sorted(content["at"])
        assert {song == "0" for song in content["song"]} == {
            file.parts[-4] == "hit_plays"
        }

    version = Warehouse(spark, root).version
    compact_warehouse(spark, root)
    assert Warehouse(spark, root).version == version


def test_compaction_respects_target_file_size(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    for n_rows, n_files in ((20_000, 1), (20_000, 10)):
        ids = spark.range(0, n_rows, 1, n_files)
        warehouse.append(PLAIN_TABLE, ids.selectExpr("xxhash64(id) AS noise"))
    warehouse.publish()
    largest_file = max(
        list_table_files(spark, warehouse_dir, PLAIN_TABLE),
        key=lambda file: file.stat().st_size,
    )

    report = compact_warehouse(spark, warehouse_dir, target_file_bytes=60_000)
    assert report.collect() == [("plain", 40_000, 0, 0, 11, 4)]
    files = list_table_files(spark, warehouse_dir, PLAIN_TABLE)
    assert largest_file in files
    assert all(
        30_000 <= file.stat().st_size < 90_000 for file in files if file != largest_file
    )
    with pytest.raises(ValueError, match="no table other"):
        compact_warehouse(spark, warehouse_dir, tables=["other"])
