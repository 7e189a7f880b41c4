"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from playmart.llm.texts import chunk_by_bytes, text_bytes

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_LONG_RUNS = (b"\0" * 4096, b"\1" * 4096)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Only a document's first piece can be
    shorter than ``max_length``. A null or empty text yields just ``eos_id``. Rows are processed
    independently, even if their ids are null or duplicated. Other columns are ignored.

    Args:
        tokenizer_file: Path on the driver to a ``tokenizers`` JSON file.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        (definition, *extract_bpe_vocabulary(definition))
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([texts.schema[0], *piece_schema])
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*broadcast_config.value)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for chunk in chunk_by_bytes(batch.column(1)):
                rows = [
                    (doc_id, *piece)
                    for text, doc_id in zip(chunk, doc_ids, strict=False)
                    for piece in _pieces(encoder.encode(text) + eos_bytes, max_length)
                ]
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), schema=arrow_schema
                )

    return texts.mapInArrow(tokenize_batches, schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with an ``ids_crc32`` checksum, for a manifest that contains no text."""
    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")


class Encoder:
    """Encode text using a ``tokenizers`` definition, without adding special tokens.

    Uses tiktoken when ``extract_bpe_vocabulary`` supports the definition, since it produces the
    same ids several times faster. Falls back to ``tokenizers`` for texts with added tokens, which
    tiktoken does not recognize, or very long whitespace or non-whitespace runs, where it is slow.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int], added_tokens: list[bytes]
    ) -> None:
        self._definition = definition
        self._added = added_tokens
        self._general: Tokenizer | None = None
        self._fast = ranks and tiktoken.Encoding(
            "plain", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text into token ids packed as ``ID_TYPE``."""
        decoded = text.decode(errors="replace")
        whitespace_mask = text.translate(_IS_SPACE)
        has_added_token = any(token in text for token in self._added)
        if (
            self._fast
            and not has_added_token
            and not any(run in whitespace_mask for run in _LONG_RUNS)
        ):
            ids = self._fast.encode_to_numpy(decoded, disallowed_special=())
        else:
            ids = self._encode_any(decoded)
        return np.asarray(ids, ID_TYPE).tobytes()

    def _encode_any(self, text: str) -> list[int]:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return self._general.encode(text, add_special_tokens=False).ids


def extract_bpe_vocabulary(definition: str) -> tuple[dict[bytes, int], list[bytes]]:
    """Return the merge ranks and added tokens of a tokenizer definition.

    Both are empty unless it is a plain byte-level BPE whose token ids follow merge order.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
    )
    if not is_supported:
        return {}, []
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
        return {}, []
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    added_tokens = [token["content"] for token in config["added_tokens"]]
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    return ranks, [token.encode() for token in added_tokens]


def _pieces(ids: bytes, max_length: int) -> Iterator[tuple[int, int, int, bytes]]:
    n_tokens = len(ids) // ID_TYPE.itemsize
    bounds = [0, *range(n_tokens % max_length or max_length, n_tokens + 1, max_length)]
    for piece, (start, end) in enumerate(pairwise(bounds)):
        yield piece, start, end - start, ids[
            start * ID_TYPE.itemsize : end * ID_TYPE.itemsize
        ]
