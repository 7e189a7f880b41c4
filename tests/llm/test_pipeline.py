"""Test that each pipeline stage handles its target documents and leaves clean ones unchanged."""

from random import Random

import pytest

import corpus_pipeline
from playmart.llm.tables import read_table
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import materialize
from tests.llm.support import LABEL_SCHEMA, generate_text, with_clashing_columns
from tests.support import assert_rows, rows_of

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = [*range(40), 300]
JUNK = [*range(40, 80), 301]
COPY, NEAR_COPY, LEAK, ITEM_COPY, LONG, BLANK = range(302, 308)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with toxic, low-quality, duplicate and contaminated documents."""
    rng = Random(1)
    texts = {doc_id: generate_text(rng, rng.randint(40, 120)) for doc_id in range(302)}
    texts |= {doc_id: f"{texts[doc_id]} Zorker zorkish." for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in JUNK}
    benchmark_text = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    texts |= {
        COPY: texts[100],
        NEAR_COPY: f"{long_text} Lo.",
        LONG: long_text,
        BLANK: None,
    }
    texts |= {
        LEAK: f"{generate_text(rng, 70)} {benchmark_text}",
        ITEM_COPY: benchmark_text,
        None: generate_text(rng, 80),
    }
    sources = dict.fromkeys(range(300), "web")
    rows = [
        (doc_id, text, "en", sources.get(doc_id), text and len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in [*range(300), BLANK]
    ]

    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_clashing_columns(
            create_arrow_dataframe(spark, [*rows, rows[200]], DOCUMENT_SCHEMA)
        ),
        "labels": create_arrow_dataframe(spark, labels, LABEL_SCHEMA),
        "benchmark": create_arrow_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_its_target_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    expected, expected_dtypes = docs.collect(), docs.dtypes
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, (TOXIC, [*JUNK, BLANK], [COPY, LONG], [ITEM_COPY])
    ):
        docs = materialize(stage(spark, docs, folder))
        expected = [row for row in expected if row.doc_id not in dropped_ids]
        if name == "near_duplicates":
            expected = list({row.doc_id: row for row in expected}.values())
        assert docs.dtypes == expected_dtypes
        assert_rows(docs.select("doc_id"), [(row.doc_id,) for row in expected])

    (changed,) = (row for row in docs.collect() if row not in expected)
    assert (
        changed.doc_id == LEAK
        and "[…]" in changed.text
        and changed.n_chars == len(changed.text)
    )
    first_pieces = pack(spark, docs, folder).where("piece = 0")
    assert rows_of(first_pieces, "doc_id") == rows_of(docs, "doc_id")


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
