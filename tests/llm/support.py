"""Synthetic text and table helpers, covering edge cases that every operator must handle."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from playmart.sources.literals import create_arrow_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Names that collide with the operators' internal columns or need special handling to reference.
CLASHING_NAMES = (
    "row document words position score label fold group match spans node mask key fingerprint "
    "host path log_odds salt rank nth page sha1 original cell shard turns N_WORDS a.b"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize() + "."
    )


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_arrow_dataframe(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, plus a non-comparable map column."""
    extra_cols = [lit(name).alias(name) for name in CLASHING_NAMES]
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("pairs"))


def read_sample_rows(data_dir: Path, table: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def run_corpus_sql(data_dir: Path | str, sql: str, *tables: str) -> pa.Table:
    """Run a DuckDB query against the given sample tables."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))
