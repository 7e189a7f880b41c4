"""Pipeline that filters, deduplicates, decontaminates and packs documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including any extra ones. Null text is treated as empty, text is never truncated on read, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from playmart.llm import tables
from playmart.llm.decontamination import remove_contamination
from playmart.llm.packing import pack_pieces
from playmart.llm.quality import score_quality
from playmart.llm.quality_model import fit_quality
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.tokens import tokenize_pieces, with_checksums
from playmart.llm.toxicity import fit_toxicity, score_toxicity
from playmart.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are either all kept or all dropped."""
    labels = tables.read_table(spark, sf_dir, "labels").where(~tables.is_held_out())
    scored = score_toxicity(
        _with_original_row(docs, "text"), fit_toxicity(docs, labels)
    )
    return scored.where(col("toxicity") < tables.TOXICITY_THRESHOLD).select(
        "original.*"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and likely low-quality documents. Those without a source are scored on text."""
    model = fit_quality(docs, tables.read_table(spark, sf_dir, "labels"))
    input_df = _with_original_row(docs, "text", "source", "lang")
    scored = score_quality(input_df, model.log_odds(), *tables.document_site())
    return scored.where(col("quality") >= tables.MIN_QUALITY).select("original.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_size=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Others are unchanged."""
    benchmark = tables.read_table(spark, sf_dir, "benchmark")
    cleaned = remove_contamination(
        _with_original_row(docs, "text"), benchmark, window=10
    )
    original, text = col("original"), col("text")
    updated_row = original.withField("text", text).withField(
        "n_chars", length(text).cast("long")
    )
    row = when(text != original["text"], updated_row).otherwise(original)
    return cleaned.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2048-token sequences."""
    return pack_pieces(
        with_checksums(tokenize_pieces(docs, tables.default_tokenizer()))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input ``columns`` and preserve the full row in struct ``original``."""
    return docs.select(struct("*").alias("original"), *columns)
