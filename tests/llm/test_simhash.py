"""Test SimHash clustering against an all-pairs fingerprint comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playmart.llm import jobs, simhash
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows

ALL_BITS = 2**64 - 1


def compute_expected_simhash(text) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component (edges: Hamming distance <= 2)."""
    clusters = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in clusters else [root_id]
        while stack:
            clusters[doc_id := stack.pop()] = root_id
            unvisited = fingerprints.keys() - clusters.keys() - set(stack)
            stack += [
                n
                for n in unvisited
                if (fingerprints[n] ^ fingerprints[doc_id]).bit_count() <= 2
            ]
    return clusters


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É b\x1cc",
        "a b c d",
        "a a a a a a b",
        generate_text(Random(1), 70_000),
    ],
    ids=range(7),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) & ALL_BITS == compute_expected_simhash(
        text
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, 0x0F0F_FFFF_0000_1234])
def test_any_bit_difference_within_radius_is_ignored_by_some_mask(radius, fixed):
    masks = simhash.build_covering_masks(radius, fixed)
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask & fixed == fixed for mask in masks
    )
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert any(not mask & sum(bits) for mask in masks)


def test_sample_clusters_match_all_pairs_comparison(spark, samples):
    fingerprints = {
        r["doc_id"]: compute_expected_simhash(r["text"])
        for r in read_sample_rows(samples / "sf0.01", "documents")
    }
    clusters = compute_expected_clusters(fingerprints)
    assert len(set(clusters.values())) < len(fingerprints)
    assert_rows(
        jobs.duplicate_documents(spark, str(samples / "sf0.01")),
        [
            (doc_id, f"{value:016x}", clusters[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def test_splitting_oversized_buckets_preserves_clusters(spark, monkeypatch):
    rng = Random(2)
    fingerprints = {
        doc_id: sum(1 << bit for bit in rng.sample(range(28), 4))
        for doc_id in range(300)
    }
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle_size: int(text))
    docs = documents(
        spark, [(doc_id, str(value)) for doc_id, value in fingerprints.items()]
    )
    clusters = simhash.find_near_duplicate_groups(docs, max_bucket=4)
    assert_rows(
        clusters.select("doc_id", "component_id"),
        compute_expected_clusters(fingerprints).items(),
    )
    assert 20 < len(set(compute_expected_clusters(fingerprints).values())) < 200


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    long_text = generate_text(Random(3), 20_000)
    other_text = generate_text(Random(4), 50)
    rows = [
        (2, None),
        (1, ""),
        (None, " "),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} more"),
    ]
    rows += [(3, other_text), (None, "alone")]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [(2, 1), (1, 1), (None, 1), (3, 3), (3, 3), (4, 3), (3, 3), (None, None)]
    assert_rows(simhash.find_near_duplicate_groups(docs).drop("fingerprint"), expected)

    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, ""), (3, long_text), (3, other_text), (None, "alone")],
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
