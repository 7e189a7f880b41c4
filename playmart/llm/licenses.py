"""License detection by diagonal voting, using only built-in Spark functions.

Every word k-gram in a document is hashed and joined to the matching template k-grams. Each match
votes for its diagonal: the document position minus the template position. A verbatim copy puts
all votes on one diagonal, while each inserted or deleted word shifts later votes to an adjacent
one. Nearby diagonals are therefore merged into spans, and each span is scored against its template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from playmart.llm.texts import document_key, text_or_empty
from playmart.sources.literals import create_arrow_dataframe

# Broadcast templates up to this many k-grams (about 100 MB); use a sort-merge join above that.
MAX_BROADCAST_NGRAMS = 500_000

# A word is a run of ASCII letters, digits or non-ASCII characters.
_WORD_PATTERN = "[a-zA-Z0-9\u0080-\U0010ffff]+"
_TEMPLATE_SCHEMA = (
    "struct<number int, label string, is_base boolean, n_words int, gram_size int, drift int,"
    " min_score double>"
)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 6,
) -> DataFrame:
    """Find the spans in ``docs`` (``doc_id``, ``text``) that match a template, one row per match.

    Returns ``document`` (a struct with the ``doc_id``), ``label``, ``is_base``, ``start_word``
    (0-based), ``end_word`` (exclusive) and ``score``: the number of matched template words divided
    by the template length or the span length, whichever is greater. Duplicate rows produce their
    spans only once; null and empty texts produce none.

    Args:
        k: Number of words per n-gram. A shorter template is matched as a single n-gram.
        max_drift: Maximum number of words inserted or deleted at any one position in a span.
    """
    matches = _match_template_ngrams(docs, templates, k, max_drift)
    diagonals = matches.groupBy("document", "template", "diagonal").agg(
        collect_set("place").alias("places")
    )

    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    diagonal_gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    is_band_start = when(diagonal_gap <= col("template.drift"), 0).otherwise(1)
    bands = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.sum("opens").over(diagonal_window)
    )
    spans = bands.groupBy("document", "template", "band").agg(
        F.min(expr("diagonal + array_min(places)")).alias("start_word"),
        F.max(expr("diagonal + array_max(places) + template.gram_size")).alias(
            "end_word"
        ),
        flatten(collect_set("places")).alias("places"),
    )

    word_ranges = transform(
        "places", lambda pos: sequence(pos, pos + col("template.gram_size") - 1)
    )
    n_matched = F.size(array_distinct(flatten(word_ranges)))
    score = n_matched / greatest("template.n_words", expr("end_word - start_word"))
    matched_spans = spans.withColumn("score", score).where(
        "score >= template.min_score"
    )
    return matched_spans.select(
        "document",
        "template.label",
        "template.is_base",
        "start_word",
        "end_word",
        "score",
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Aggregate ``find_license_spans`` to one row per input row, including null or duplicate ids.

    Returns ``doc_id``, ``n_words``, the base phrase match count ``n_base``, the minimum and maximum
    start of those matches as ``first_word`` and ``last_word`` (null if none), the sorted,
    comma-separated ``base_labels`` and ``labels`` (empty if none), the highest ``score`` (0 if
    none) and the ``spans``. Null text is treated as empty. Other columns are ignored.
    """
    base_start = when(col("is_base"), col("start_word")).cast("long")
    span = struct("start_word", "end_word", "label", "score")
    match_summary = (
        find_license_spans(docs, templates)
        .groupBy("document")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            collect_set(when(col("is_base"), col("label"))).alias("base_labels"),
            collect_set("label").alias("labels"),
            F.max("score").alias("score"),
            collect_list(span).alias("spans"),
        )
    )
    n_words = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    word_counts = docs.select(
        document_key().alias("document"), n_words.alias("n_words")
    )
    return word_counts.join(match_summary, "document", "left").select(
        "document.doc_id",
        "n_words",
        coalesce("n_base", lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        concat_ws(",", sort_array("base_labels")).alias("base_labels"),
        concat_ws(",", sort_array("labels")).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
        coalesce(sort_array("spans"), array()).alias("spans"),
    )


def _match_template_ngrams(
    docs: DataFrame, templates: Sequence[LicenseTemplate], k: int, max_drift: int
) -> DataFrame:
    """Return the ``template``, position in it (``place``) and ``diagonal`` of each n-gram match."""
    rows = _build_template_ngrams(templates, k, max_drift)
    sizes = sorted({len(gram) for _, _, gram in rows}) or [k]
    template_grams = create_arrow_dataframe(
        docs.sparkSession,
        rows,
        f"template {_TEMPLATE_SCHEMA}, place int, gram array<string>",
    ).withColumn("gram", transform("gram", _safe_lower))
    template_grams = template_grams.withColumn(
        "gram_hash", _hash_ngram(col("gram"), lit(0), k)
    )
    template_grams = template_grams.hint(
        "broadcast" if len(rows) <= MAX_BROADCAST_NGRAMS else "merge"
    )

    words = regexp_extract_all(_safe_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    # Use a generator (inline) so Spark evaluates both values once per text rather than per word.
    tokenized = inline(
        array(struct(document_key().alias("document"), words.alias("words")))
    )
    positions = docs.select(tokenized).select(
        "*", posexplode("words").alias("position", "word")
    )
    hashes = array(
        *(_hash_ngram(col("words"), col("position"), size) for size in sizes)
    )
    doc_grams = positions.select(
        "document", "words", "position", explode(hashes).alias("run_hash")
    )

    join_condition = expr(
        "run_hash = gram_hash AND slice(words, position + 1, size(gram)) = gram"
    )
    diagonal = expr("position - place").alias("diagonal")
    return doc_grams.join(template_grams, join_condition).select(
        "document", "template", "place", diagonal
    )


def _safe_lower(text: Column) -> Column:
    """Lowercase text, replacing the Kelvin sign first so that it cannot become an ASCII "k"."""
    return lower(
        replace(text, lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}"))
    )


def _hash_ngram(words: Column, start: Column, size: int) -> Column:
    """Hash up to ``size`` words beginning at ``start``."""
    return xxhash64(*(get(words, start + i) for i in range(size)))


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate], k: int, max_drift: int
) -> list[tuple]:
    rows = []
    for template_id, template in enumerate(dict.fromkeys(templates)):
        words = re.findall(_WORD_PATTERN, template.text)
        if not words:
            raise ValueError(f"a template of {template.label} has no words")
        size = min(k, len(words))
        metadata = {
            "number": template_id,
            "label": template.label,
            "is_base": template in BASE_PHRASES,
            "n_words": len(words),
            "gram_size": size,
            "drift": min(max_drift, int((1 - template.min_score) * len(words))),
            "min_score": template.min_score,
        }
        rows += [
            (metadata, pos, words[pos : pos + size])
            for pos in range(len(words) - size + 1)
        ]
    return rows
