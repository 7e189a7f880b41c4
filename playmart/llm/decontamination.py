"""Benchmark decontamination: scan training documents with a suffix automaton of benchmark items.

Documents and items are normalized the same way: A-Z are lowercased, and non-alphanumeric ASCII
characters delimit words. The items are broadcast, so the corpus is scanned without a shuffle. A
benchmark too large for one automaton is split into parts, and parts after the first scan only the
documents that pass a prefilter built from their windows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from playmart.llm.automaton import ItemAutomaton, Span
from playmart.llm.sieve import may_contain_window
from playmart.llm.texts import map_text_batches, text_bytes, text_or_empty, unpack_row
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

# Replaces a removed span. It counts as a word, so the surrounding words cannot form a new n-gram.
REDACTION_MARKER = "[…]"

# A prefilter is about 1.3 times the size of its parts' text, and at most 4 times.
PARTS_PER_PREFILTER = 24

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SPANS_SCHEMA = (
    "array<struct<start_word int, end_word int, start_byte int, end_byte int>>"
)
_MATCH_SCHEMA = f"struct<n_words long, longest_match int, spans {_SPANS_SCHEMA}, item_ids array<string>>"


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, part_bytes: int = 2**21
) -> DataFrame:
    """Annotate ``docs`` with the overlap between ``text`` and ``items`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. These
    columns are added or overwritten: ``n_words``, ``spans`` (half-open word and byte ranges covered
    by matching windows), ``n_hit`` (number of words in the spans), ``item_ids`` (matching items,
    sorted as strings) and ``longest_match`` (length of the longest item n-gram ending in a window).

    Null texts have no words, an item without words matches nothing, a null ``item_id`` is treated
    as the empty string, and items that share an id count as one. Each row of ``docs`` is scanned
    independently and in full, so duplicate rows are preserved.

    Args:
        part_bytes: Bytes of item text per automaton. An automaton uses about 80 times this much
            memory.
    """
    matched = _with_matches(docs, items, window, part_bytes)
    match_cols = {name: col(name) for name in matched.columns if name != "row"}
    return unpack_row(matched, match_cols)


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    part_bytes: int = 2**21,
) -> DataFrame:
    """Replace each span that ``find_contamination`` finds in ``text`` with ``REDACTION_MARKER``.

    A document is dropped if spans cover more than ``max_coverage`` of its words. Clean rows,
    including those with null or empty text, and all other columns are returned unchanged.
    """
    matched = _with_matches(docs, items, window, part_bytes)
    filtered = matched.where(col("n_hit") <= max_coverage * col("n_words"))
    text = col("row.text")
    starts = array_prepend(col("spans.end_byte"), 0)
    ends = array_append(col("spans.start_byte"), octet_length(text))
    clean_segments = zip_with(
        starts, ends, lambda a, b: text.cast("binary").substr(a + 1, b - a)
    )
    redacted = array_join(clean_segments.cast("array<string>"), REDACTION_MARKER)
    return unpack_row(
        filtered, {"text": when(col("n_hit") > 0, redacted).otherwise(text)}
    )


def _with_matches(
    docs: DataFrame, items: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its matches across all benchmark parts."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = items.select(
        text_or_empty("item_id").alias("item_id"), text_bytes().alias("text")
    ).distinct()
    n_bytes = items.select(
        F.sum(expr("octet_length(item_id) + octet_length(text)"))
    ).first()[0]
    n_parts = math.ceil((n_bytes or 1) / part_bytes)
    part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
    first_part, *remaining_parts = (items.where(part_id == i) for i in range(n_parts))

    match = _match_items(first_part, window).alias("match")
    matched = docs.select(struct("*").alias("row"), match).select("row", "match.*")
    if remaining_parts:
        matched = _merge_matches(
            matched, docs, _scan_remaining_parts(docs, remaining_parts, window)
        )
    span_lengths = transform(
        "spans", lambda span: span["end_word"] - span["start_word"]
    )
    n_hit = aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )
    return matched.withColumn("n_hit", n_hit)


def _match_items(items: DataFrame, window: int) -> Column:
    """Match each row's ``text`` against one benchmark part."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in items.collect()]
    )

    def build_matcher() -> Callable[[pa.Array], list[tuple]]:
        automaton = ItemAutomaton(
            [(item_id, _split_words(text)) for item_id, text in broadcast_items.value],
            window,
        )

        def match(text: bytes) -> tuple:
            words = _split_words(text)
            spans, item_ids, longest_match = automaton.scan(words)
            return (
                len(words),
                longest_match,
                _add_byte_offsets(text, spans),
                sorted(item_ids),
            )

        return lambda texts: [match(text.as_py()) for text in texts]

    return map_text_batches(build_matcher, _MATCH_SCHEMA)


def _scan_remaining_parts(
    docs: DataFrame, parts: list[DataFrame], window: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``digest`` and ``match`` for the texts matching each benchmark part."""
    for start in range(0, len(parts), PARTS_PER_PREFILTER):
        batch = parts[start : start + PARTS_PER_PREFILTER]
        is_candidate = may_contain_window(
            reduce(DataFrame.union, batch), window, _split_words
        )
        candidates = materialize(docs.select("text").where(is_candidate).distinct())
        for items in batch:
            scanned = candidates.select(
                _text_digest(), _match_items(items, window).alias("match")
            )
            yield materialize(scanned.where("size(match.spans) > 0"))


def _text_digest(text: str = "text") -> Column:
    return sha2(text_bytes(text), 256).alias("digest")


def _merge_matches(
    matched: DataFrame, docs: DataFrame, part_matches: Iterator[DataFrame]
) -> DataFrame:
    """Merge the results of ``_scan_remaining_parts`` into ``matched``."""
    extra_matches = reduce(DataFrame.union, part_matches).groupBy("digest")
    extra_matches = extra_matches.agg(collect_set("match").alias("more"))
    keyed = matched.withColumn("digest", _text_digest("row.text"))
    joined = lookup_join(
        keyed,
        materialize(extra_matches),
        ["digest"],
        "left",
        docs.select(_text_digest()),
    )
    return joined.withColumn("more", coalesce("more", array())).select(
        "row",
        "n_words",
        greatest("longest_match", array_max("more.longest_match")).alias(
            "longest_match"
        ),
        _merge_span_array(concat("spans", flatten("more.spans"))).alias("spans"),
        sort_array(array_union("item_ids", flatten("more.item_ids"))).alias("item_ids"),
    )


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _add_byte_offsets(
    text: bytes, spans: list[Span]
) -> list[tuple[int, int, int, int]]:
    """Append the start and end byte offsets to each word span."""
    if not spans:
        return []
    offsets = [
        word.span()
        for word in re.finditer(b"[^ ]+", text.translate(_NORMALIZATION_TABLE))
    ]
    return [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
    ]


def _merge_span_array(spans: Column) -> Column:
    """Sort an array of spans and merge those that are overlapping or adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_span = last.withField("end_word", span.end_word).withField(
            "end_byte", span.end_byte
        )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        merged = when(span.end_word > last.end_word, extended).otherwise(acc)
        appended = array_append(acc, span)
        return when(span.start_word <= last.end_word, merged).otherwise(appended)

    return aggregate(sort_array(spans), array().cast(_SPANS_SCHEMA), merge_span)
