"""Test the operators against brute-force Python results and check their handling of key skew."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from playmart.operators import bags, joins, numbering, ranking, sequences, sizing
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import materialize
from tests.support import assert_rows, get_executed_plan, rows_of, settings


def create_skewed_df(spark, n_rows=60_000):
    """Create a DataFrame where about a third of the rows have key 0 and one has a null key."""
    key_expr = (
        "CASE WHEN id = 1 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id % 1000 END AS key"
    )
    return spark.range(n_rows).selectExpr(key_expr, "id")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        rows_of(df.select("*", spark_partition_id().alias("task")), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(big_spark, how):
    skewed_df = create_skewed_df(big_spark, 9000)
    lookup_rows = [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (5000, "e")]
    lookup_df = create_arrow_dataframe(
        big_spark, lookup_rows, "key bigint, value string"
    )
    assert joins.find_hot_keys(skewed_df, ["key"])
    assert_rows(
        joins.lookup_join(skewed_df, lookup_df, ["key"], how),
        rows_of(skewed_df.join(lookup_df, "key", how)),
    )


def test_lookup_join_spreads_hot_key_across_partitions(big_spark):
    skewed_df = create_skewed_df(big_spark)
    lookup_df = big_spark.range(1000).toDF("key")
    with settings(big_spark, {"spark.sql.adaptive.enabled": "false"}):
        assert largest_task_share(skewed_df.join(lookup_df, "key")) > 1 / 3
        assert (
            largest_task_share(joins.lookup_join(skewed_df, lookup_df, ["key"])) < 1 / 4
        )


def test_lookup_join_respects_broadcast_threshold(spark):
    skewed_df = create_skewed_df(spark, 3000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert sizing.get_broadcast_threshold(spark) == 1024
        small_join_df, large_join_df = (
            joins.lookup_join(skewed_df, spark.range(n).toDF("key"), ["key"])
            for n in (9, 900)
        )
        assert "SortMergeJoin" not in get_executed_plan(small_join_df)
        assert "SortMergeJoin" in get_executed_plan(large_join_df)


def test_row_comparisons_are_null_safe(spark):
    old_df = create_arrow_dataframe(
        spark, [(1, None), (2, "a"), (2, "a"), (4, "")], "a int, b string"
    )
    new_df = create_arrow_dataframe(
        spark, [(1, None), (2, "a"), (4, None), (4, None)], "a int, b string"
    )
    assert_rows(bags.find_new_rows(new_df, old_df), [(4, None)])
    assert_rows(joins.null_safe_anti_join(new_df, old_df, ["a", "b"]), [(4, None)] * 2)
    assert_rows(joins.null_safe_anti_join(new_df, old_df, ["b"]), [])
    assert_rows(bags.compare_rows(old_df, new_df), [(4, 4, 2, 2)])


def test_row_numbers_follow_sort_order_across_files(spark):
    small_files_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.files.maxRecordsPerFile": "100",
    }
    with settings(spark, small_files_conf):
        numbered_df = numbering.number_in_order(
            create_skewed_df(spark, 3000).drop("id"), ["key"], "no", first=5
        )
    keys = sorted(
        key
        for (key,) in rows_of(create_skewed_df(spark, 3000), "key")
        if key is not None
    )
    assert_rows(numbered_df, enumerate([None, *keys], 5))


def test_row_numbers_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stands for a lost executor")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    materialized_df = materialize(
        inject_task_failures(spark.range(0, 500, numPartitions=2))
    )
    numbered_df, next_number = numbering.number_rows(materialized_df, "no")
    assert_rows(materialize(inject_task_failures(numbered_df)), rows_of(numbered_df))
    assert sorted(row_number for (row_number,) in rows_of(numbered_df, "no")) == list(
        range(500)
    )
    assert next_number == 500


def test_ranking_selects_latest_max_min_and_top_rows(spark):
    rows = [
        (1, 5, "b"),
        (1, 5, None),
        (1, 5, "b"),
        (1, 3, "a"),
        (2, None, "c"),
        (None, 1, "d"),
    ]
    df = create_arrow_dataframe(spark, rows, "key int, version int, name string")
    single_row_groups = [(2, None, "c"), (None, 1, "d")]
    assert_rows(
        ranking.get_latest_rows(df, "key", "version"), [(1, 5, "b"), (1, 5, None)]
    )
    assert_rows(
        ranking.max_row_per_key(df, ["key"], ["version"]),
        [(1, 5, "b"), *single_row_groups],
    )
    assert_rows(
        ranking.min_row_per_key(df, ["key"], ["name"]),
        [(1, 3, "a"), *single_row_groups],
    )
    assert rows_of(ranking.top_n_overall(df, [desc("name")], 1)) == [(None, 1, "d", 1)]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        ranking.top_n_per_group(create_skewed_df(spark, 100), ["key"], ["id"], 3)
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.fixture(scope="module")
def series():
    """Return dense, sparse and single-value series by key, each distinct and sorted ascending."""
    rng = Random(1)
    return {
        key: sorted(rng.sample(range(-200, 200), n))
        for key, n in enumerate((150, 12, 1))
    }


def create_series_df(spark, series, copies=1):
    rows = [
        (key, ts) for key, timestamps in series.items() for ts in timestamps
    ] * copies
    return create_arrow_dataframe(
        spark, Random(2).sample(rows, len(rows)), "key int, at bigint"
    )


def time_bucket_expr():
    return floor(col("at") / 10)


def test_finds_previous_rows_across_buckets(spark, series):
    df = create_series_df(spark, series)
    previous_df = sequences.with_previous(df, ["key"], time_bucket_expr(), ["at"])
    preceding_df = sequences.with_preceding(
        df, ["key"], time_bucket_expr(), ["at"], "at", 3
    )
    expected_lags = [
        (k, ts, timestamps[:i][::-1])
        for k, timestamps in series.items()
        for i, ts in enumerate(timestamps)
    ]
    assert_rows(
        previous_df,
        [(k, ts, {"at": lags[0]} if lags else None) for k, ts, lags in expected_lags],
    )
    assert_rows(preceding_df, [(k, ts, lags[:3]) for k, ts, lags in expected_lags])


def test_next_greater_value_skips_ties(spark, series):
    result_df = sequences.with_next_greater(
        create_series_df(spark, series, 2), ["key"], time_bucket_expr(), "at", "up"
    )
    expected = [
        (key, *pair)
        for key, timestamps in series.items()
        for pair in zip(timestamps, [*timestamps[1:], None])
    ]
    assert_rows(result_df, expected * 2)


def test_running_totals_accumulate_across_buckets(spark, series):
    df = create_series_df(spark, series)
    result_df = sequences.with_running_total(
        df, ["key"], time_bucket_expr(), "at", col("at"), "total"
    )
    expected = [
        (key, *pair)
        for key, values in series.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_rows(result_df, expected)


def test_selects_nearest_candidate_and_ranks_null_distances_last(spark):
    rng = Random(3)
    values = [None, *(step / 2 for step in range(-60, 60))]
    candidates = [(i % 3, rng.choice(values), rng.randrange(99)) for i in range(40)]
    candidates += [(3, None, 8), (3, None, 7)]
    queries = [(key, target) for key in range(5) for target in values]

    def find_nearest(key, target):
        distances = [
            (float("inf") if None in (target, value) else abs(value - target), choice)
            for candidate_key, value, choice in candidates
            if candidate_key == key
        ]
        return key, target, min(distances)[1] if distances else None

    queries_df = create_arrow_dataframe(spark, queries, "key int, at double")
    candidates_df = create_arrow_dataframe(
        spark, candidates, "key int, at double, choice int"
    )
    result_df = sequences.with_nearest(
        queries_df, candidates_df, ["key"], time_bucket_expr(), "at", "choice"
    )
    assert_rows(result_df, [find_nearest(*row) for row in queries])


def test_large_highly_compressed_table_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(30_000_000).selectExpr("7L AS key", "repeat('x', 80) AS text")
    )
    assert sizing.is_estimated_broadcastable(lookup_df) and not sizing.is_broadcastable(
        lookup_df
    )
    joined_df = joins.lookup_join(create_skewed_df(spark), lookup_df, ["key"], "left")
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_number_of_hot_keys_is_not_capped(spark):
    df = spark.range(6_000_000).selectExpr("id % 1200 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(joins.find_hot_keys(df, ["key"])) == 1200
