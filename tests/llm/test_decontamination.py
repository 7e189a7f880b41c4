"""Test the suffix automaton against brute-force window matching, and contamination removal."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jobs
from playmart.llm.automaton import ItemAutomaton
from playmart.llm.decontamination import find_contamination, remove_contamination
from playmart.llm.definitions import CONTAMINATION_REPORT_SQL
from playmart.llm.sieve import may_contain_window
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import (
    documents,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_rows, assert_same_table, get_executed_plan, rows_of

ITEM_SCHEMA = "item_id long, text string"
WORDS = st.lists(st.sampled_from("abc"), max_size=12)


def find_expected_overlaps(
    words: list, items: list[tuple], window: int
) -> tuple[set[int], set[str]]:
    matched_positions, matched_ids = set(), set()
    for item_id, item in items:
        size = min(window, len(item))
        windows = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + size] in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return matched_positions, matched_ids


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(WORDS, max_size=5),
    st.text("abcd", max_size=30).map(list),
    st.integers(1, 6),
)
def test_automaton_matches_brute_force(texts, words, window):
    items = [(str(i), text) for i, text in enumerate(texts)]
    spans, matched_ids, _ = ItemAutomaton(items, window).scan(words)
    assert (
        {pos for span in spans for pos in range(*span)},
        matched_ids,
    ) == find_expected_overlaps(words, items, window)


def test_longest_match_can_exceed_window_size():
    automaton = ItemAutomaton([("1", "abcdefg"), ("2", "fgxy")], window=3)
    assert automaton.scan("zbcdefgxz") == ([(1, 8)], {"1", "2"}, 6)


def test_sample_report_matches_reference_sql_without_shuffle(spark, samples):
    sample_dir = samples / "sf0.01"
    expected = run_corpus_sql(
        sample_dir, CONTAMINATION_REPORT_SQL, "documents", "benchmark"
    )
    report = jobs.contamination_report(spark, str(sample_dir))
    assert_same_table(report, expected)
    assert any(
        expected["contaminated"].to_pylist()
    ) and "Exchange" not in get_executed_plan(report)


@pytest.mark.parametrize("part_bytes", [2**20, 30], ids=["one automaton", "several"])
def test_edge_case_rows_match_brute_force(spark, part_bytes):
    items = [
        (10, "a b c d e"),
        (9, "C, d; E f"),
        (9, "é x"),
        (None, "q"),
        (3, None),
        (4, "..."),
    ]
    items += [(5, "e f g h"), (5, "e f g h"), (6, "a b c")]
    rows = [(1, None), (1, ""), (None, "A-b c d e f g z É x é x"), (2, "q"), (2, "q")]
    rows += [(3, f"{generate_text(Random(1), 30_000)} f g h")]

    def tokenize(text):
        return (
            (text or "")
            .encode()
            .lower()
            .translate(bytes.maketrans(b",;.-", b"    "))
            .split()
        )

    def build_expected_row(doc_id, text):
        tokenized_items = [
            ("" if item_id is None else str(item_id), tokenize(item))
            for item_id, item in items
        ]
        matched_positions, matched_ids = find_expected_overlaps(
            tokenize(text), tokenized_items, 3
        )
        return (
            doc_id,
            len(tokenize(text)),
            len(matched_positions),
            sorted(matched_ids),
            "row",
        )

    docs = with_clashing_columns(documents(spark, rows))
    report = find_contamination(
        docs, create_arrow_dataframe(spark, items, ITEM_SCHEMA), 3, part_bytes
    )
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "row")
    assert_rows(report.select(*columns), [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize(
    "texts", [["a b c a b", "d d", "", "c c c"], [], [""]], ids=range(3)
)
def test_prefilter_selects_exactly_the_texts_with_a_matching_window(spark, texts):
    rng = Random(2)
    items = [(str(i), text.split()) for i, text in enumerate(texts)]
    rows = [(n, " ".join(rng.choices("abcd", k=n % 9))) for n in range(300)]
    is_candidate = may_contain_window(
        create_arrow_dataframe(spark, enumerate(texts), ITEM_SCHEMA), 3, bytes.split
    )
    expected = [
        row for row in rows if find_expected_overlaps(row[1].split(), items, 3)[0]
    ]
    assert_rows(documents(spark, rows).where(is_candidate), expected)


def test_redacts_passages_drops_benchmark_copies_and_preserves_clean_documents(spark):
    items = create_arrow_dataframe(
        spark, [(1, "one two three four"), (2, "é left right")], ITEM_SCHEMA
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, " One two,\n\nfour. "),
        (3, " One two,\n\nfour. "),
    ]
    rows = [
        *clean_rows,
        (4, "Some é left: ONE two three. right here"),
        (5, "one two three four five"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    cleaned = remove_contamination(docs, items, window=3)
    assert cleaned.columns == docs.columns
    assert_rows(
        cleaned.select("doc_id", "text"),
        [*clean_rows, (4, "Some é left: […]. right here")],
    )
    assert rows_of(find_contamination(cleaned, items, window=3), "n_hit") == [(0,)] * 5


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, [(1, "a b")])
    items = create_arrow_dataframe(spark, [(1, "a b")], ITEM_SCHEMA)
    assert rows_of(remove_contamination(docs, items.limit(0))) == [(1, "a b")]
    assert remove_contamination(docs.limit(0), items).collect() == []
