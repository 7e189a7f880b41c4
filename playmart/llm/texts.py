"""Helpers for passing whole texts to Python UDFs as UTF-8 bytes, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Encode the column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def document_key() -> Column:
    """Build a non-null join key whose text hash disambiguates a null or duplicate ``doc_id``."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def unpack_row(packed: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, overwriting fields of the same name.

    Operators wrap their input in this struct to avoid name collisions with their own columns.
    """
    row = reduce(lambda acc, field: acc.withField(*field), columns.items(), col("row"))
    return packed.select(row.alias("row")).select("row.*")


def map_text_batches(
    func_factory: Callable[[], Callable[[pa.Array], object]],
    result_type: str,
    column: str = "text",
) -> Column:
    """Apply a function, created once per task by ``func_factory``, to batches of UTF-8 texts."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(func(texts), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, data_type).asNondeterministic()(text_bytes(column))


def map_texts(
    func: Callable[[bytes], object], result_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text."""

    def apply(texts: pa.Array) -> list:
        return [func(text.as_py()) for text in texts]

    return map_text_batches(lambda: apply, result_type, column)


def chunk_by_bytes(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[list[bytes]]:
    """Split a binary array into lists that exceed ``target_bytes`` by at most one value."""
    chunk, n_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        n_bytes += len(chunk[-1])
        if n_bytes >= target_bytes:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
