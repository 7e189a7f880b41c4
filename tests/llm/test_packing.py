"""Test packing against sequential bin packing, and token IDs against the reference tokenizer."""

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import jobs
from playmart.llm.packing import assemble_sequences, pack_pieces, plan_packing
from playmart.llm.tables import default_tokenizer
from playmart.llm.tokens import Encoder, extract_bpe_vocabulary, tokenize_pieces
from playmart.sources.literals import create_arrow_dataframe
from tests.llm.support import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, rows_of


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def chunk_document(tokenizer: Tokenizer, doc_id, text, capacity: int) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    bounds = [(max(end - capacity, 0), end) for end in range(len(ids), 0, -capacity)][
        ::-1
    ]
    return [
        (doc_id, i, start, end - start, as_bytes(ids[start:end]))
        for i, (start, end) in enumerate(bounds)
    ]


def compute_expected_fill_sizes(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_sizes = []
    while large_lengths:
        fill_sizes.append(large_lengths.pop())
        if paired_length := max(
            (n for n in large_lengths if fill_sizes[-1] + n <= capacity), default=0
        ):
            large_lengths.remove(paired_length)
            fill_sizes[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (size for size in fill_sizes if size + length <= capacity), default=0
        ):
            fill_sizes.remove(best_fit)
        fill_sizes.append(best_fit + length)
    return sorted(fill_sizes)


def get_fill_sizes(placements) -> list[int]:
    """Return sorted token counts per sequence from (sequence, offset, length) rows, asserting no gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        sequences[sequence].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1]))
    return sorted(sum(pieces[-1]) for pieces in sequences.values())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_plan_matches_sequential_packing(counts):
    placements = [
        (sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, n_pieces, sequence, per_sequence, offset in plan_packing(
            counts, 24
        )
        for i in range(n_pieces)
    ]
    assert Counter(length for *_, length in placements) == counts
    assert get_fill_sizes(placements) == compute_expected_fill_sizes(
        list(Counter(counts).elements()), 24
    )


def test_plan_stays_small_for_a_trillion_pieces():
    counts = {length: 10**12 // (length + 200) for length in range(1, 2049)}
    plan = plan_packing(counts, 2048)
    assert (
        sum(step.n_pieces for step in plan) == sum(counts.values())
        and len(plan) < 20_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = Encoder(tokenizer_json, *extract_bpe_vocabulary(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = Random(1)
    parts = [*" \n\t\r\x00\x1c\x85  　.'s1²é́ж中🎵", "  ", "'ll", "the", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    for text in [*texts, "a<|endoftext|>b", " " * 20_000 + "x", "ab" * 10_000]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == as_bytes(ids)


def test_sample_is_chunked_and_packed_without_token_loss(spark, samples, tokenizer):
    docs = read_sample_rows(samples / "sf0.01", "documents")
    pieces = [
        p
        for doc in docs
        for p in chunk_document(tokenizer, doc["doc_id"], doc["text"], 2048)
    ]
    manifest = jobs.packing_manifest(spark, str(samples / "sf0.01")).toArrow()
    assert_rows(
        rows_of(manifest, "doc_id", "piece", "start", "length", "ids_crc32"),
        [(*piece, crc32(ids)) for *piece, ids in pieces],
    )
    fill_sizes = get_fill_sizes(rows_of(manifest, "sequence_id", "offset", "length"))
    assert fill_sizes == compute_expected_fill_sizes(
        [piece[3] for piece in pieces], 2048
    )


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (1, ""),
        (None, "a b"),
        (2, " a" * 15),
        (3, " a" * 16),
        (3, " a" * 16),
    ]
    rows += [(4, generate_text(Random(1), 20_000))]
    docs = with_clashing_columns(documents(spark, rows))
    packed = pack_pieces(tokenize_pieces(docs, default_tokenizer(), 16), 16)
    sequences = dict(rows_of(assemble_sequences(packed), "sequence_id", "ids"))
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed.collect()
    ]
    assert_rows(
        unpacked,
        [piece for row in rows for piece in chunk_document(tokenizer, *row, 16)],
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    def create_pieces(*lengths):
        rows = [(1, 0, length, -1) for length in lengths]
        df = create_arrow_dataframe(
            spark, rows, "doc_id long, piece int, length int, offset int"
        )
        return with_clashing_columns(df)

    packed = pack_pieces(create_pieces(*[4] * 5), 9).toArrow()
    assert get_fill_sizes(rows_of(packed, "sequence_id", "offset", "length")) == [
        4,
        8,
        8,
    ]
    assert set(rows_of(packed, "rank", "salt")) == {("rank", "salt")}
    assert pack_pieces(create_pieces()).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_pieces(0, 9, 10, None), 9)
