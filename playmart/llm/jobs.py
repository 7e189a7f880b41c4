"""Corpus jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``conversations`` (conv_id,
turn, role, text) and ``embeddings`` (vec_id, embedding). Each job reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, format_string, length, sha2, size

from playmart.llm.chat import expand_examples
from playmart.llm.decontamination import find_contamination
from playmart.llm.extraction import extract_main_text
from playmart.llm.licenses import scan_licenses
from playmart.llm.multi_index import build_index
from playmart.llm.neighbours import find_nearest_neighbours
from playmart.llm.packing import assemble_sequences, pack_pieces
from playmart.llm.quality import score_quality
from playmart.llm.quality_model import fit_quality
from playmart.llm.simhash import find_near_duplicate_groups
from playmart.llm.tables import (
    MIN_QUALITY,
    TOXICITY_THRESHOLD,
    default_tokenizer,
    document_site,
    is_held_out,
    read_table,
)
from playmart.llm.tokens import tokenize_pieces, with_checksums
from playmart.llm.toxicity import fit_toxicity, score_toxicity
from playmart.llm.warc_reader import index_captures, read_archives
from playmart.llm.warc_writer import write_archives
from playmart.sources.scratch import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and from other documents on the same site."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model.log_odds(), *document_site()).select(
        "doc_id",
        "text_quality",
        "host_quality",
        "path_quality",
        col("quality").alias("score"),
        (col("quality") >= MIN_QUALITY).alias("keep"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with match positions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("spans")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format one training example per assistant turn, with a mask selecting only that reply."""
    return expand_examples(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def contamination_report(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched item ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a new directory of WARC archives, then read them back and index them."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return index_captures(read_archives(spark, archive_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_size: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_size, radius
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find nearest neighbours by inner product for vectors whose id is divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % every == 0), k
    )


def packing_manifest(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_pieces(docs, tokenizer_file or default_tokenizer(), capacity)
    return pack_pieces(with_checksums(pieces), capacity)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize all documents and pack the ids into sequences matching ``packing_manifest``."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_pieces(docs, tokenizer_file or default_tokenizer(), capacity)
    return assemble_sequences(pack_pieces(pieces, capacity))
