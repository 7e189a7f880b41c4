"""Test similarity joins against an all-pairs comparison, with and without oversized groups."""

from collections import defaultdict
from functools import cache
from itertools import permutations
from random import Random

import pytest

from playmart.operators import set_similarity
from playmart.operators.edit_distance import find_close_pairs
from playmart.operators.set_similarity import find_most_similar, find_similar_pairs
from playmart.sources.literals import create_arrow_dataframe
from tests.support import assert_rows, rows_of


@cache
def edits(first: str, second: str) -> int:
    if not first or not second:
        return len(first) + len(second)
    substitution_cost = edits(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost, edits(first[1:], second) + 1, edits(first, second[1:]) + 1
    )


@pytest.mark.parametrize("crowded", [3, 1000])
def test_finds_all_pairs_within_edit_distance_two(spark, crowded):
    rng = Random(crowded)

    def generate_keyed_strings(n: int) -> list[tuple]:
        lengths = (rng.randrange(9) for _ in range(n))
        return [(rng.randrange(2), "".join(rng.choices("aB 🎵", k=k))) for k in lengths]

    queries = generate_keyed_strings(120)
    texts = generate_keyed_strings(200)
    result_df = find_close_pairs(
        create_arrow_dataframe(spark, queries, "key int, query string"),
        create_arrow_dataframe(spark, texts, "key int, text string"),
        *("key", "query", "text"),
        crowded=crowded,
    )
    pair_distances = {
        (query_key, a, b, edits(a, b))
        for query_key, a in queries
        for text_key, b in texts
        if query_key == text_key
    }
    assert_rows(result_df, [pair for pair in pair_distances if pair[-1] <= 2])


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Return clustered item sets with two near-universal items and an owner spanning all clusters."""
    rng = Random(4)
    clusters = [rng.sample(range(2, 90), 14) for _ in range(8)]
    sampled_items = [
        rng.sample(rng.choice(clusters), rng.randrange(15)) for _ in range(70)
    ]
    item_sets = [{0, 1, *items} for items in sampled_items] + [
        set(range(90)),
        {0},
        {200},
    ]
    return dict(enumerate(item_sets + item_sets[:3]))


def create_membership_df(spark, sets):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return create_arrow_dataframe(spark, rows, "owner int, item int")


def compute_jaccard_pairs(sets) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in permutations(sets, 2)
    ]


def compute_top_k_pairs(sets, limit: int) -> list[tuple]:
    pairs_by_owner = defaultdict(list)
    for pair in sorted(
        compute_jaccard_pairs(sets), key=lambda pair: (-pair[3], pair[1])
    ):
        pairs_by_owner[pair[0]] += [pair] * (pair[2] >= 2)
    return [
        (*pair, rank)
        for pairs in pairs_by_owner.values()
        for rank, pair in enumerate(pairs[:limit], 1)
    ]


@pytest.mark.parametrize("crowded", [1, 8, 1000])
def test_top_k_is_exact_for_any_group_size_threshold(spark, sets, crowded):
    assert_rows(
        find_most_similar(create_membership_df(spark, sets), limit=4, crowded=crowded),
        compute_top_k_pairs(sets, 4),
    )


def test_frequent_items_generate_few_candidate_pairs(spark, monkeypatch):
    rng = Random(5)
    candidate_counts = []
    original_count_shared = set_similarity._count_shared
    sets = {
        owner: {item for item in range(16) if rng.random() < 0.5}
        for owner in range(500)
    }

    def count_shared_spy(pairs_df, membership_df):
        candidate_counts.append(pairs_df.count())
        return original_count_shared(pairs_df, membership_df)

    monkeypatch.setattr(set_similarity, "_count_shared", count_shared_spy)
    assert_rows(
        find_most_similar(create_membership_df(spark, sets), limit=10),
        compute_top_k_pairs(sets, 10),
    )
    assert sum(candidate_counts) < 100 * len(sets)


def test_similar_pairs_have_full_precision_and_high_recall_for_any_group_size_threshold(
    spark, sets
):
    eligible_sets = {owner: items for owner, items in sets.items() if len(items) >= 5}
    true_pairs = {
        pair
        for pair in compute_jaccard_pairs(eligible_sets)
        if pair[0] < pair[1] and pair[3] >= 0.5
    }
    actual = rows_of(
        find_similar_pairs(create_membership_df(spark, sets), min_size=5, crowded=1000)
    )
    assert len(set(actual)) == len(actual) and set(actual) <= true_pairs
    assert len(actual) >= 0.97 * len(true_pairs) > 50
    assert (
        rows_of(
            find_similar_pairs(create_membership_df(spark, sets), min_size=5, crowded=2)
        )
        == actual
    )
