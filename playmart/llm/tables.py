"""Corpus table access and conventions shared by the jobs and the cleaning pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# A document is rejected if toxicity >= TOXICITY_THRESHOLD or quality < MIN_QUALITY.
TOXICITY_THRESHOLD = 0.3
MIN_QUALITY = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag documents in the deterministic 25% holdout set, excluded from toxicity training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
