"""Test license scanning against a naive phrase search and on reworded notices."""

import re
from random import Random

import pytest

from playmart.llm import jobs
from playmart.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from playmart.llm.licenses import find_license_spans, scan_licenses
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, get_executed_plan, rows_of

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def compute_expected_matches(doc_id, text) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = {template.label: template.text.split() for template in BASE_PHRASES}
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first, last, labels


def test_sample_report_matches_naive_search_without_python_udfs(spark, samples):
    report = jobs.license_report(spark, str(samples / "sf0.01"))
    rows = read_sample_rows(samples / "sf0.01", "documents")
    assert_rows(
        rows_of(report, *BASE_COLUMNS),
        [compute_expected_matches(r["doc_id"], r["text"]) for r in rows],
    )
    assert not re.search("Python|Pandas|Arrow|NestedLoop", get_executed_plan(report))


def test_edge_case_rows_match_naive_search(spark):
    texts = [
        None,
        "",
        " .",
        "cc",
        "CC BY",
        "cc by cc by, cc cc by",
        "cc by",
        "ccby écc by",
    ]
    texts += [
        "All\nRIGHTS_reserved; GENERAL public license cc-by",
        "all rİghts reserved 🎵 x",
    ]
    texts += [f"cc by {generate_text(Random(1), 60_000)} general public license"]
    rows = [
        *enumerate(texts),
        (4, "CC BY"),
        (4, "x cc by"),
        (None, "cc by"),
        (None, None),
    ]
    report = scan_licenses(with_clashing_columns(documents(spark, rows))).toArrow()
    assert_rows(
        rows_of(report, *BASE_COLUMNS), [compute_expected_matches(*row) for row in rows]
    )
    assert set(rows_of(report, "labels", "score")) == {
        ("", 0.0),
        ("cc-by", 1.0),
        ("cc-by,gpl", 1.0),
        ("cc-by,gpl,reserved", 1.0),
    }


def test_neighbouring_diagonals_merge_into_one_verified_span(spark):
    words = [f"w{i}" for i in range(30)]
    texts = [
        ["x", *words],
        [*words[:10], "new", "words", *words[10:20], *words[21:]],
        [*words, *words],
        words[:15],
        [*words[:15], *["gap"] * 20, *words[15:]],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    spans = find_license_spans(docs, [LicenseTemplate("own", " ".join(words), 0.7)])
    assert_rows(
        spans.select("document.doc_id", "start_word", "end_word", "score"),
        [(0, 1, 31, 1.0), (1, 0, 31, 29 / 31), (2, 0, 30, 1.0), (2, 30, 60, 1.0)],
    )


def test_license_names_and_reworded_notices_extend_base_labels(spark):
    (bsd,) = (notice.text for notice in LICENSE_NOTICES if notice.label == "bsd")
    texts = [
        bsd.replace("are permitted", "are hereby permitted"),
        "Licensed under CC BY-NC 4.0.",
    ]
    report = scan_licenses(documents(spark, enumerate(texts)))
    assert rows_of(report, "base_labels", "labels") == [
        ("", "bsd"),
        ("cc-by", "cc-by,cc-by-nc"),
    ]


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        find_license_spans(documents(spark, []), [LicenseTemplate("blank", "...")])
