"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from playmart.plans.fact import StagedFact
from playmart.sketches import jobs, listeners, plays
from tests.support import defined, event, rows_of, run_sql, settings, staged


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward, samples) -> str:
    return awkward if request.param == "awkward" else str(samples / request.param)


def test_estimated_listeners_are_within_five_percent(spark, folder):
    exact_counts = {
        row[:2]: row[2:] for row in rows_of(defined(folder, "exact_artist_listeners"))
    }
    estimated_counts = {
        row[:2]: row[2:] for row in rows_of(jobs.approx_artist_listeners(spark, folder))
    }
    assert estimated_counts.keys() == exact_counts.keys()
    for key, (n_plays, n_listeners) in exact_counts.items():
        assert estimated_counts[key][0] == n_plays
        assert abs(estimated_counts[key][1] - n_listeners) <= max(0.05 * n_listeners, 2)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    single_play_df, songs_df = staged(spark, [event(ts=0)])
    events_df = single_play_df.drop("userid").selectExpr(
        "*", "explode(sequence(1L, 300000L)) AS userid"
    )
    sketches_df = listeners.build_daily_listener_sketches(
        StagedFact.of(events_df, songs_df)
    )
    assert len(sketches_df.first().listeners) < 17 * 2**10
    estimates = dict(
        rows_of(
            listeners.estimate_listeners_by_period(sketches_df),
            "period",
            "est_listeners",
        )
    )
    assert estimates == pytest.approx({"1970-01": 300_000, "all": 300_000}, rel=0.03)


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[tuple, int]) -> None:
    total = sum(exact_counts.values())
    assert {row[:2] for row in actual} >= {
        track for track, n in exact_counts.items() if n >= total / 1000
    }
    for artist, title, estimate, total_plays in actual:
        assert total_plays == total
        assert (
            exact_counts[artist, title]
            >= total / 2000
            >= abs(estimate - exact_counts[artist, title])
        )


def test_finds_all_heavy_hitter_songs(spark, folder):
    counts_sql = """SELECT artist, song, count(*) FROM staging_events
                WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in rows_of(run_sql(folder, counts_sql))}
    assert_heavy_hitters(rows_of(jobs.approx_heavy_songs(spark, folder)), exact_counts)


def test_finds_heavy_hitters_when_titles_far_outnumber_counters(spark):
    title_expr = "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 ELSE id END) AS song"
    events_df = spark.range(300_000).selectExpr(
        "'NextSong' AS page", "'\"' AS artist", title_expr
    )
    exact_counts = {
        row[:2]: row[2] for row in rows_of(events_df.groupBy("artist", "song").count())
    }
    # These settings leave most shuffle partitions empty.
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_conf):
        actual = rows_of(plays.find_heavy_hitter_songs(events_df))
    assert len(actual) == 2
    assert_heavy_hitters(actual, exact_counts)


def test_session_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sessions_sql = """SELECT min(ts) AS start, max(ts) - min(ts) AS duration FROM staging_events
                  WHERE userid IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
                  GROUP BY userid, session_id"""
    durations_by_week = defaultdict(list)
    for start, duration in rows_of(run_sql(folder, sessions_sql)):
        day = date(1970, 1, 1) + timedelta(start // 86_400_000)
        durations_by_week[day - timedelta(day.weekday())].append(duration)

    actual = rows_of(jobs.approx_session_quantiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (week, len(durations)) for week, durations in durations_by_week.items()
    }
    for week, n_sessions, *estimates in actual:
        durations = sorted(durations_by_week[week])
        for per_mille, estimate in zip((500, 900, 990), estimates):
            min_rank, max_rank = (
                math.ceil((per_mille + tolerance) * n_sessions / 1000)
                for tolerance in (-5, 5)
            )
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_similar_listeners_have_full_precision_and_high_recall(spark, folder):
    true_pairs = set(rows_of(defined(folder, "exact_similar_listeners")))
    actual = rows_of(jobs.approx_similar_listeners(spark, folder))
    assert len(set(actual)) == len(actual) and set(actual) <= true_pairs
    assert len(true_pairs) - len(actual) <= math.ceil(len(true_pairs) / 10)
