"""Exact similarity join for strings within edit distance 2, without an all-pairs comparison.

Two edits leave one of a string's three segments intact and shift it by at most two positions, so
segments serve as join keys (Li et al., "Pass-Join", VLDB 2011). When too many strings share a
segment, as numbered titles do, they are joined on deletion variants formed by removing up to two
code points (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). This generates
more keys per string, but only similar strings share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    sequence,
    substring,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

MAX_EDITS = 2
MAX_SEGMENT_FREQUENCY = 64

_N_SEGMENTS = MAX_EDITS + 1


def find_close_pairs(
    queries: DataFrame,
    texts: DataFrame,
    key_col: str,
    query_col: str,
    text_col: str,
    crowded: int = MAX_SEGMENT_FREQUENCY,
) -> DataFrame:
    """Return distinct query/text pairs that share a key and are within two edits (``n_edits``)."""
    index = _build_index_segments(
        texts.select(key_col, text_col).distinct(), key_col, text_col
    )
    probes = _build_query_segments(
        queries.select(key_col, query_col), key_col, query_col
    )
    segment_counts = index.groupBy("_segment").count()
    hot_segments = materialize(
        segment_counts.where(col("count") > crowded).select("_segment")
    )

    if hot_segments.isEmpty():
        candidates = lookup_join(probes, index, [key_col, "_segment"]).drop("_segment")
    else:
        rare_segments = lookup_join(index, hot_segments, ["_segment"], "left_anti")
        segment_matches = lookup_join(
            probes, rare_segments, [key_col, "_segment"]
        ).drop("_segment")
        deletion_matches = _hash_deletion_variants(
            probes, hot_segments, key_col, query_col
        ).join(
            _hash_deletion_variants(index, hot_segments, key_col, text_col),
            [key_col, "_remainder"],
        )
        candidates = segment_matches.unionByName(deletion_matches.drop("_remainder"))
    with_distance = candidates.distinct().withColumn(
        "n_edits", levenshtein(query_col, text_col)
    )
    return with_distance.where(col("n_edits") <= MAX_EDITS)


def _segment(key_col: str, text_col: str, length: Column, shift: Column) -> Column:
    """Hash segment ``_no`` of a string of the given ``length``, offset by ``shift`` positions."""
    start = floor(col("_no") * length / _N_SEGMENTS)
    end = floor((col("_no") + 1) * length / _N_SEGMENTS)
    segment = substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )
    return xxhash64(key_col, length, "_no", segment).alias("_segment")


def _explode_range(first: int, last: int | Column) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _build_index_segments(texts: DataFrame, key_col: str, text_col: str) -> DataFrame:
    exploded = texts.withColumn("_no", _explode_range(0, MAX_EDITS))
    return exploded.select(
        key_col, text_col, _segment(key_col, text_col, F.length(text_col), lit(0))
    )


def _build_query_segments(
    queries: DataFrame, key_col: str, query_col: str
) -> DataFrame:
    """Generate the segment hashes used to probe the index for each query.

    Alignments can be pruned because at least one intact segment has no more edits on either side
    than it has segments on that side.
    """
    alignments = (
        queries.withColumn("_no", _explode_range(0, MAX_EDITS))
        .withColumn("_growth", _explode_range(-MAX_EDITS, MAX_EDITS))
        .withColumn("_shift", _explode_range(-MAX_EDITS, MAX_EDITS))
        .where(f"abs(_shift) <= _no AND abs(_growth - _shift) <= {MAX_EDITS} - _no")
    )
    target_length = F.length(query_col) - col("_growth")
    return alignments.select(
        key_col, query_col, _segment(key_col, query_col, target_length, col("_shift"))
    )


def _hash_deletion_variants(
    segments: DataFrame, hot_segments: DataFrame, key_col: str, text_col: str
) -> DataFrame:
    """For each string with a hot segment, hash every variant with up to two code points deleted."""
    texts = (
        lookup_join(segments, hot_segments, ["_segment"], "left_semi")
        .select(key_col, text_col)
        .distinct()
    )
    past_end = F.length(text_col) + 1
    deletions = texts.withColumn("_i", _explode_range(1, past_end)).withColumn(
        "_j", explode(sequence(col("_i") + 1, past_end + 1))
    )
    variant_sql = f"left({text_col}, _i - 1) || substr({text_col}, _i + 1, _j - _i - 1) || substr({text_col}, _j + 1)"
    return deletions.select(
        key_col, text_col, xxhash64(expr(variant_sql)).alias("_remainder")
    ).distinct()
