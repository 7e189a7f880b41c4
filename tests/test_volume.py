"""Shuffle volume and task sizing tests for the expensive jobs. All play data is synthetic."""

from random import Random

import numpy as np
import pytest

from playmart.loads import jobs as loads
from playmart.models import embeddings
from playmart.operators import joins, link_sums, sizing
from playmart.operators.pagerank import pagerank
from playmart.plans.fact import read_fact
from playmart.reports.jobs import session_summary
from playmart.schemas import Table, fields
from playmart.sources.scratch import materialize
from playmart.sources.staging import read_events
from playmart.sources.warehouse import Warehouse
from playmart.streaming import ingest
from tests.support import (
    assert_same_table,
    data_folder,
    defined,
    event,
    log_file,
    ms,
    rows_of,
    settings,
    count_shuffled_rows,
    song,
    song_file,
    stages_run,
)

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "2k"}
N_PLAYS = 6000


def catalog(song_numbers) -> list[dict]:
    return [
        song(song_id=f"S{n}", artist_id=f"A{n}", artist_name=f"N{n}")
        for n in song_numbers
    ]


def generate_plays(song_numbers, since: str = "2025-01-06") -> list[dict]:
    """Generate play events for the given songs, one minute apart, with 20 plays per user."""
    return [
        event(artist=f"N{n}", userid=index // 20, ts=ms(since) + 60_000 * index)
        for index, n in enumerate(song_numbers)
    ]


@pytest.fixture(scope="module")
def mixed(tmp_path_factory) -> str:
    """Create a data folder with plays sampled uniformly, so any song can follow any other."""
    plays = generate_plays(Random(1).choices(range(300), k=N_PLAYS))
    return data_folder(tmp_path_factory.mktemp("mixed"), plays, catalog(range(300)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_long_tail_join_shuffles_only_infrequent_keys(spark, how):
    key_expr = "nullif(IF(id % 10 = 0, id, id % 20), 3) AS key"
    skewed_df = materialize(spark.range(9000).selectExpr(key_expr, "id"))
    dim_df = materialize(
        spark.range(800).selectExpr("nullif(id div 2 * 2, 4) AS key", "id AS no")
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), stages_run(spark) as stages:
        joined_rows = rows_of(joins.long_tail_join(skewed_df, dim_df, ["key"], how))
    assert joined_rows == rows_of(skewed_df.join(dim_df, "key", how))
    assert sum(count_shuffled_rows(stages)) < 3000


def test_apply_per_key_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 10_000)
    key_expr = "IF(id % 3 = 0, NULL, id % 1000) AS key"
    skewed_df = materialize(
        spark.range(30_000).selectExpr(key_expr, "id % 15000 AS value")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), stages_run(
        spark
    ) as stages:
        distinct_rows = rows_of(
            sizing.apply_per_key(skewed_df, ["key"], lambda df: df.distinct())
        )
    assert distinct_rows == rows_of(skewed_df.distinct())
    assert sorted(count_shuffled_rows(stages))[-2:] == [10_000, 20_000]


def test_link_sums_match_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(link_sums, "NODES_PER_CHUNK", 7)
    monkeypatch.setattr(link_sums, "BLOCK_BYTES", 1000)
    links_df = spark.range(400).selectExpr(
        "id % 47 AS node", "id * id % 50 AS other", "id / 8 weight"
    )
    vectors_df = spark.range(50).selectExpr(
        "id AS node", "array(float(id), 1F) AS vector"
    )
    expected = np.zeros((47, 2))
    for node, neighbor, weight in links_df.collect():
        expected[node] += (weight * neighbor, weight)
    sums_df = link_sums.plan_link_sums(links_df, 50, 400, 2)(vectors_df)
    assert sorted(sums_df.collect()) == list(enumerate(expected.tolist()))


def test_song_vectors_are_not_shuffled_once_per_task(big_spark, mixed):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(big_spark, many_partitions_conf), stages_run(big_spark) as stages:
        assert (
            len(embeddings.build_song_embeddings(read_fact(big_spark, mixed)).collect())
            == 300
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 3_000_000


def test_pagerank_does_not_reshuffle_edges_each_iteration(big_spark):
    pairs_df = big_spark.range(100 * 100).selectExpr(
        "id div 100 AS source", "id % 100 AS target"
    )
    edges_df = materialize(
        pairs_df.selectExpr("*", "IF(target = source div 2, 200, 1) AS weight")
    )
    with stages_run(big_spark) as stages:
        scores = dict(pagerank(big_spark.range(100).toDF("node"), edges_df).collect())
    assert sum(scores.values()) == pytest.approx(1)
    assert sum(n >= 100 * 100 for n in count_shuffled_rows(stages)) == 2


@pytest.fixture(scope="module")
def popular(tmp_path_factory) -> str:
    """Create a data folder with a few hot songs and a long tail. The catalog omits odd song IDs."""
    rng = Random(2)
    song_numbers = [
        rng.randrange(20 if rng.random() < 0.9 else 600) for _ in range(N_PLAYS)
    ]
    lines = log_file(generate_plays(song_numbers[:1000], since="2025-01-06T00:00:30"))
    files = [
        song_file(row, f"songs/{row['song_id']}.json") for row in catalog([1, 101])
    ]
    folder = tmp_path_factory.mktemp("popular")
    return data_folder(
        folder, generate_plays(song_numbers), catalog(range(0, 3000, 2)), lines, files
    )


def test_catch_up_does_not_shuffle_all_staged_plays(spark, popular, warehouse_dir):
    loads.build_star_schema(spark, popular, warehouse_dir)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), stages_run(spark) as stages:
        (row_counts,) = loads.catch_up_deliveries(
            spark, warehouse_dir, [popular]
        ).collect()
    assert row_counts.n_songplays + row_counts.n_waiting == N_PLAYS + 1000
    assert max(count_shuffled_rows(stages)) < N_PLAYS


def test_prefilter_handles_key_set_too_large_to_broadcast(spark):
    stored_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = materialize(stored_df.where("nvl(key, 0) % 50 = 0"))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        candidate_rows = set(
            rows_of(joins.prefilter_by_keys(stored_df, keys_df, "key"))
        )
    assert candidate_rows >= set(rows_of(keys_df)) and len(candidate_rows) < 4000


def test_full_refresh_compares_old_and_new_plays_without_full_shuffle(spark, tmp_path):
    plays = [
        event(artist=f"N{i % 300}", userid=i % 50, session_id=i) for i in range(N_PLAYS)
    ]
    lines = log_file([*plays[:9], *generate_plays([7] * 500, since="2025-04-01")])
    files = [song_file(song(song_id="S5", title="Renamed"))]
    folder = data_folder(tmp_path, plays, catalog(range(300)), lines, files)
    report_df = loads.full_refresh(spark, folder)
    with stages_run(spark) as stages:
        assert_same_table(report_df, defined(folder, "full_refresh"))
    assert sum(count_shuffled_rows(stages)) < N_PLAYS / 2


def test_compaction_does_not_reshuffle_rows_for_validation(spark, warehouse_dir):
    table = Table(
        "plays", fields(id="bigint", song="string"), distribution="song", buckets=2
    )
    warehouse = Warehouse(spark, warehouse_dir)
    for start in (0, 1):
        ids_df = spark.range(start, N_PLAYS, 2)
        warehouse.append(table, ids_df.selectExpr("id", "string(id % 101) AS song"))
    warehouse.publish()
    with stages_run(spark) as stages:
        report = rows_of(loads.compact_warehouse(spark, warehouse_dir))
    assert report == [("plays", N_PLAYS, 0, 0, 4, 2)]
    assert sum(count_shuffled_rows(stages)) < 1.1 * N_PLAYS


def test_session_summary_uses_single_shuffle(spark, mixed, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2000)
    monkeypatch.setattr(sizing, "SAMPLE_FRACTION", 1.0)
    summary_df = session_summary(spark, mixed)
    with stages_run(spark) as stages:
        assert_same_table(summary_df, defined(mixed, "session_summary"))
    assert sum(count_shuffled_rows(stages)) == N_PLAYS
    assert max(stage.numTasks() for stage in stages) > 20


def test_deduplication_parallelism_scales_with_batch_size(spark, mixed, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2000)
    monkeypatch.setattr(sizing, "SAMPLE_FRACTION", 1.0)
    warehouse = Warehouse(spark)
    events_df = read_events(spark, mixed)
    for batch_df in (events_df.union(events_df).where("userid < 200"), events_df):
        with stages_run(spark) as stages:
            ingest.keep_first_copies(warehouse, batch_df)
        assert max(stage.numTasks() for stage in stages) > 40
    assert rows_of(warehouse.read(ingest.DISTINCT_EVENTS)) == rows_of(events_df)


def test_incremental_load_does_not_shuffle_full_history(spark, popular, warehouse_dir):
    loads.build_star_schema(spark, popular, warehouse_dir)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), stages_run(spark) as stages:
        report_df = loads.incremental_load(spark, popular, warehouse_dir)
    assert_same_table(report_df, defined(popular, "incremental_load"))
    assert max(count_shuffled_rows(stages)) < N_PLAYS


def test_merge_shuffles_only_matched_plays_and_long_tail(spark, popular):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), stages_run(spark) as stages:
        keys = sorted(
            row.songplay_id for row in loads.merge_songplays(spark, popular).collect()
        )
    n_existing = defined(popular, "fact_rows").num_rows
    assert keys and keys == list(range(n_existing, n_existing + len(keys)))
    assert max(count_shuffled_rows(stages)) < N_PLAYS


def test_late_song_backfill_does_not_shuffle_all_plays(spark, popular):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), stages_run(spark) as stages:
        backfilled_df = loads.backfill_late_songs(spark, popular)
    assert_same_table(backfilled_df, defined(popular, "backfill_late_songs"))
    assert backfilled_df.count() and max(count_shuffled_rows(stages)) < N_PLAYS
