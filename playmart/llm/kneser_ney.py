"""Two interpolated Kneser-Ney word models, one per class, that back off to shared counts.

Words are predicted byte by byte, so the models recognise the stem of an unseen inflection in any
language. Each class has its own next-byte counts for every word prefix. The remaining probability
mass goes to lower-order byte n-grams, whose continuation counts are pooled across classes. Rare
terms are therefore smoothed equally in both classes and favour neither.

A *gram* is a 64-bit integer with the predicted byte in the low bits and the context, a hash of the
word prefix, in the high bits. Its *tail* holds the last ``BACKOFF_ORDER`` bytes, unhashed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, least, lit

from playmart.llm.texts import chunk_by_bytes, text_bytes

BACKOFF_ORDER = 4
DISCOUNT = 0.75
# Pseudo-count added to each per-class context total; its mass goes entirely to the shared model.
BACKOFF_STRENGTH = 20.0

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()


class NgramLevel(NamedTuple):
    """One n-gram order: discounted probabilities by gram and backoff weights by context."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of letters, lowercasing A-Z. Non-ASCII bytes count as letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def count_ngrams(examples: DataFrame, n_groups: int) -> DataFrame:
    """Return each ``gram`` and ``tail`` in the ``text`` column with its ``counts`` by ``group``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in range(n_groups):
                for texts in chunk_by_bytes(
                    batch["text"].filter(batch["group"].to_numpy() == group)
                ):
                    word_counts = Counter(chain.from_iterable(map(split_words, texts)))
                    grams, tails, word_idx = _extract_ngrams(list(word_counts))
                    counts = np.fromiter(word_counts.values(), np.int64)[word_idx]
                    yield pa.record_batch(
                        [grams, tails, np.full(len(grams), group), counts], columns
                    )

    columns = ["gram", "tail", "group", "n"]
    texts = examples.select(text_bytes().alias("text"), "group")
    partial_counts = texts.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in columns)
    )
    group_totals = (
        F.sum(expr(f"if(group = {group}, n, 0)")) for group in range(n_groups)
    )
    counts = array(
        *(least(total, lit(2**31 - 1)).cast("int") for total in group_totals)
    )
    return partial_counts.groupBy("gram", "tail").agg(counts.alias("counts"))


def fit_ngram_models(
    grams: np.ndarray, tails: np.ndarray, counts: np.ndarray
) -> list[NgramLevel]:
    """Fit the models on ``counts`` (one column per class) and return levels, lowest order first."""
    levels = [_build_level(*_sum_by_key(grams, counts)[:2], BACKOFF_STRENGTH)]
    pooled_counts = counts.sum(axis=1, keepdims=True)
    for order in range(BACKOFF_ORDER, 0, -1):
        tails, pooled_counts, _ = _sum_by_key(tails % 256**order, pooled_counts > 0)
        levels.append(_build_level(tails, pooled_counts, 0))
    return levels[::-1]


def log_likelihoods(levels: list[NgramLevel], words: list[bytes]) -> np.ndarray:
    """Return each word's log-probability, including its end marker, with one column per class."""
    grams, tails, word_idx = _extract_ngrams(words)
    tails, tail_idx = np.unique(tails, return_inverse=True)
    shared_probs = np.full((len(tails), 1), 1 / 256)
    for order, level in enumerate(levels[:-1], 1):
        shared_probs = _interpolate(level, tails % 256**order, shared_probs)
    grams, first_idx, gram_idx = np.unique(
        grams, return_index=True, return_inverse=True
    )
    probs = _interpolate(levels[-1], grams, shared_probs[tail_idx[first_idx]])
    return np.column_stack(
        [np.bincount(word_idx, log_probs[gram_idx]) for log_probs in np.log(probs).T]
    )


def _extract_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gram, tail and word index for each byte, including a space after each word."""
    data = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
    boundaries = np.append(0, np.flatnonzero(data == _SPACE) + 1)
    word_idx = np.arange(len(words)).repeat(np.diff(boundaries))
    word_start = boundaries[word_idx]
    position = np.arange(len(data)) - word_start

    byte_hashes = _mix_hash(position << 8 | data)
    prefix_sums = byte_hashes.cumsum() - byte_hashes
    tails = np.zeros_like(data)
    for lag in range(BACKOFF_ORDER):
        tails |= np.where(position >= lag, np.roll(data, lag), _SPACE) << 8 * lag
    return (prefix_sums - prefix_sums[word_start]) << 8 | data, tails, word_idx


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64)
    # Constants from the SplitMix64 generator.
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = mixed * np.uint64(multiplier)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def _build_level(
    grams: np.ndarray, counts: np.ndarray, pseudo_count: float
) -> NgramLevel:
    contexts, totals, context_idx = _sum_by_key(grams >> 8, counts)
    probs = (
        np.maximum(counts - DISCOUNT, 0)
        / np.maximum(totals + pseudo_count, 1)[context_idx]
    )
    backoffs = 1 - _sum_by_key(context_idx, probs)[1]
    return NgramLevel(
        grams, probs.astype(np.float32), contexts, backoffs.astype(np.float32)
    )


def _interpolate(
    level: NgramLevel, grams: np.ndarray, lower_order_probs: np.ndarray
) -> np.ndarray:
    probs = _lookup(level.grams, level.shares, grams, 0.0)
    return (
        probs
        + _lookup(level.contexts, level.backoffs, grams >> 8, 1.0) * lower_order_probs
    )


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    sums = np.column_stack(
        [np.bincount(key_idx, column, len(unique_keys)) for column in values.T]
    )
    return unique_keys, sums, key_idx


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full((len(query_keys), values.shape[1]), default)
    idx = keys.searchsorted(query_keys).clip(max=len(keys) - 1)
    return np.where((keys[idx] == query_keys)[:, None], values[idx], default)
