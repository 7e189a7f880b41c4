"""Test quality scoring on held-out labels, and shrinkage on synthetic sites of known quality."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playmart.llm import jobs
from playmart.llm.quality import score_quality, parse_url_site
from playmart.llm.quality_model import fit_quality
from playmart.llm.tables import document_site, read_table
from playmart.llm.training import sample_labelled_docs
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import (
    LABEL_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, rows_of

EVIDENCE_SCHEMA = "id long, source string, lang string, evidence double"


def test_classifies_held_out_documents(spark, samples):
    docs, labels = (
        read_table(spark, str(samples / "sf0.1"), t) for t in ("documents", "labels")
    )
    model = fit_quality(docs, labels.where("doc_id % 2 = 0"), max_examples=1000)
    held_out = labels.where("doc_id % 2 = 1").selectExpr("doc_id", "quality AS truth")
    scored = score_quality(
        docs.join(held_out, "doc_id"), model.log_odds(), *document_site()
    )
    truth, quality = np.array(rows_of(scored.select("truth", "quality"))).T
    assert (quality[truth == 1] >= 0.5).mean() > 0.995 and (
        quality[truth == 0] < 0.5
    ).mean() > 0.95


def test_job_scores_every_document(spark, samples):
    scored = rows_of(
        jobs.quality_scores(spark, str(samples / "sf0.001")), "score", "keep"
    )
    assert len(scored) == 200 and {keep for _, keep in scored} == {True, False}
    assert all(0 <= score <= 1 and keep == (score >= 0.5) for score, keep in scored)


def test_site_priors_improve_accuracy_and_sparse_sites_shrink_toward_mean(big_spark):
    rng = np.random.default_rng(1)
    rates = 1 / (1 + np.exp(rng.normal(0, 2, (40, 1)) + rng.normal(0, 1.5, (40, 4))))
    hosts = rng.integers(-20, 40, 9000).clip(0)
    paths = rng.integers(4, size=9000)
    is_good = rng.random(9000) < rates[hosts, paths]
    evidence = 1.5 * rng.normal(1.5 * (is_good - 0.5))
    rows = list(zip(range(9000), map(str, hosts), map(str, paths), evidence.tolist()))
    for size in (1, 3, 200):
        rows += [(-size, f"poor {size}", "", -4.0)] * size

    df = create_arrow_dataframe(big_spark, rows, EVIDENCE_SCHEMA)
    scored = score_quality(df, col("evidence"), *document_site())
    rows_by_id = {row.id: row for row in scored.collect()}
    quality = np.array([rows_by_id[doc_id].quality for doc_id in range(9000)])
    assert ((quality > 0.5) == is_good).mean() > (
        (evidence > 0) == is_good
    ).mean() + 0.03
    global_mean = np.mean([1 / (1 + np.exp(-row[-1])) for row in rows])
    singleton_prior, sparse_prior, large_prior = (
        rows_by_id[-size].path_quality for size in (1, 3, 200)
    )
    assert (
        singleton_prior == pytest.approx(global_mean)
        and singleton_prior > sparse_prior > 4 * large_prior
    )


def test_scores_edge_case_rows_and_preserves_columns(big_spark):
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(80)]
    rows = [
        (doc_id, text.upper() if doc_id < 20 else text, "a", "en")
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id >= 20), None) for doc_id in range(80)] + [
        (None, 0, 0),
        (0, None, 0),
    ]
    long_text = generate_text(rng, 100_000)
    rows += [(90, None, "a", None), (90, "", "a", None), (None, long_text, None, None)]
    rows += [(91, long_text.upper(), "b", "en")] * 2
    df = create_arrow_dataframe(
        big_spark, rows, "doc_id long, text string, source string, lang string"
    )
    docs = with_clashing_columns(df)

    model = fit_quality(docs, create_arrow_dataframe(big_spark, labels, LABEL_SCHEMA))
    scored = (
        score_quality(docs, model.log_odds(), *document_site()).drop("text").collect()
    )
    assert len(scored) == len(rows) and {(row.host, row.row) for row in scored} == {
        ("host", "row")
    }
    rows_by_id = {row.doc_id: row for row in scored}
    assert all(
        0 <= row.quality == rows_by_id[row.doc_id].quality <= 1 for row in scored
    )
    assert rows_by_id[None].quality == pytest.approx(rows_by_id[None].text_quality)
    assert (
        rows_by_id[None].quality > 0.5 > rows_by_id[91].quality > rows_by_id[90].quality
    )


def test_empty_training_set_predicts_even_odds(spark):
    docs = documents(spark, [(1, "a")])
    site = (col("doc_id"), lit(None))
    log_odds = fit_quality(
        docs, create_arrow_dataframe(spark, [], LABEL_SCHEMA)
    ).log_odds()
    assert rows_of(score_quality(docs, log_odds, *site), "quality") == [(0.5,)]
    assert score_quality(docs.limit(0), log_odds, *site).collect() == []


def test_training_sample_is_bounded_and_drawn_from_existing_documents(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(8)] * 3)
    labels = create_arrow_dataframe(
        spark, [(doc_id, 1, 0) for doc_id in range(500)], LABEL_SCHEMA
    )
    texts = rows_of(sample_labelled_docs(docs, labels, "quality", 5), "text")
    assert len(texts) == len(set(texts)) == 5


def test_parses_url_into_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org/news/2020/a.html?x=1",
        "http://example.org/a",
        "::",
        None,
    ]
    sites = create_arrow_dataframe(spark, zip(urls), "url string").select(
        *parse_url_site(col("url"))
    )
    assert_rows(
        sites, [("example.org", "news"), ("example.org", ""), *[(None, None)] * 2]
    )
