"""Hash-based prefilter for texts that may share an n-gram with a set of test items.

An n-gram hash takes eight bytes, about 1/60 of the memory the n-gram needs in an automaton. One
corpus scan can therefore prefilter for many automata, which only need to process the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from playmart.llm.texts import map_texts

# Any odd number with well-mixed bits works; this is 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def may_contain_window(
    items: DataFrame, window_size: int, tokenize: Callable[[bytes], list[bytes]]
) -> Column:
    """Flag each ``text`` sharing an n-gram with ``items``. Hash collisions give false positives.

    The hashes are collected and broadcast, so the caller must bound the size of ``items``.
    """

    def hash_item(text: bytes) -> tuple[int, list[int]]:
        words = tokenize(text)
        size = min(window_size, len(words))
        return size, _hash_ngrams(words, [size]).tolist()

    hashed_item = map_texts(hash_item, "struct<size int, hashes array<long>>")
    table = items.select(hashed_item.alias("item")).select("item.*").toArrow()
    sizes = pc.unique(table["size"]).to_pylist()
    hashes = np.unique(pc.list_flatten(table["hashes"]).to_numpy())
    broadcast_hashes = items.sparkSession.sparkContext.broadcast(hashes)

    def has_matching_hash(text: bytes) -> bool:
        item_hashes = broadcast_hashes.value
        text_hashes = _hash_ngrams(tokenize(text), sizes)
        return bool(
            (
                item_hashes.take(item_hashes.searchsorted(text_hashes), mode="clip")
                == text_hashes
            ).any()
        )

    return map_texts(has_matching_hash, "boolean")


def _hash_ngrams(words: Sequence[bytes], sizes: Collection[int]) -> np.ndarray:
    """Hash every word n-gram whose length is in ``sizes``."""
    word_hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    ngram_hashes = word_hashes
    selected_hashes = [word_hashes[:0]]
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            selected_hashes.append(ngram_hashes)
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[size:]
    return np.concatenate(selected_hashes).view(np.int64)
