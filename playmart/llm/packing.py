"""Best-fit bin packing of pieces into training sequences, pairing large pieces first.

A piece longer than a third of the capacity can share a sequence with at most one other such piece,
so these are paired greedily: the longest with the longest that still fits. The remaining pieces
are packed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan for the whole corpus is computed from a
length histogram of at most ``capacity`` counts, processing ranges of identical sequences in bulk.
Spark then ranks the pieces within each length and joins them to the plan to assign positions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import materialize

# Broadcast the plan up to this many placements (about 64 MB); use a sort-merge join above that.
MAX_BROADCAST_PLACEMENTS = 2**20


class Placement(NamedTuple):
    """Assignment of ``n_pieces`` of one length to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    key_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both 0-based with no gaps.

    The new columns replace any of the same name, and all others are kept. Pieces of equal
    ``length`` are distributed by ``key_cols``, whose values may be null; duplicate rows are each
    packed. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    n_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = when(col("length").between(1, capacity), col("length")).cast("long")
    salted = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            length.alias("length"),
            pmod(xxhash64(*key_cols), lit(n_salts)).alias("salt"),
        )
    )
    counts = dict(salted.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = plan_packing(counts, capacity)
    plan = create_arrow_dataframe(
        spark, placements, ", ".join(f"{name} long" for name in Placement._fields)
    )
    plan = plan.hint(
        "broadcast" if len(placements) <= MAX_BROADCAST_PLACEMENTS else "merge"
    )
    joined = (
        _rank_within_length(salted, key_cols)
        .join(plan, "length")
        .selectExpr("*", "rank - first_rank AS nth")
    )
    return joined.where("nth >= 0 AND nth < n_pieces").select(
        "row.*",
        expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``ids``, ``length`` and offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements from the piece ``counts`` per length. Runtime does not grow with the counts."""
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        n_candidates = (
            len(large_lengths) if plan.left[longest] > 1 else len(large_lengths) - 1
        )
        n_fitting = bisect_right(large_lengths, capacity - longest, hi=n_candidates)
        lengths = [longest, large_lengths[n_fitting - 1]] if n_fitting else [longest]
        plan.open(
            lengths,
            min(plan.left[length] // lengths.count(length) for length in lengths),
        )
        for length in set(lengths):
            if not plan.left[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(counts, reverse=True):
        while plan.left[length]:
            plan.fill_tightest(length)
    return plan.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.left = dict(counts)
        self.placements: list[Placement] = []
        self._counts = counts
        self._capacity = capacity
        self._n_sequences = 0
        self._runs: list[_SequenceRange] = []

    def open(self, lengths: Sequence[int], n_sequences: int) -> None:
        """Allocate ``n_sequences`` sequences, each with one piece per entry in ``lengths``."""
        seq_range = _SequenceRange(self._capacity, self._n_sequences, n_sequences)
        self._n_sequences += n_sequences
        for length in lengths:
            seq_range = self._place(seq_range, length, 1)
        insort(self._runs, seq_range)

    def fill_tightest(self, length: int) -> None:
        """Fill the best-fit range for ``length``. A sequence remains the best fit until full."""
        if not self._runs or self._runs[-1].gap < length:
            self.open([], -(-self.left[length] // (self._capacity // length)))
        seq_range = self._runs.pop(bisect_left(self._runs, (length,)))
        per_sequence = min(seq_range.gap // length, self.left[length])
        n_filled = min(seq_range.size, self.left[length] // per_sequence)
        insort(
            self._runs,
            self._place(seq_range._replace(size=n_filled), length, per_sequence),
        )
        if n_filled < seq_range.size:
            insort(
                self._runs,
                _SequenceRange(
                    seq_range.gap, seq_range.first + n_filled, seq_range.size - n_filled
                ),
            )

    def _place(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self._counts[length] - self.left[length]
        n_pieces = seq_range.size * per_sequence
        offset = self._capacity - seq_range.gap
        self.placements.append(
            Placement(length, rank, n_pieces, seq_range.first, per_sequence, offset)
        )
        self.left[length] -= n_pieces
        return seq_range._replace(gap=seq_range.gap - per_sequence * length)


def _rank_within_length(salted: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add each piece's ``rank`` within its length, using salts to avoid skew on common lengths."""
    salt_counts = salted.groupBy("length", "salt").count()
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = salt_counts.select(
        "length", "salt", (running_total - col("count")).alias("n_before")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        *(f"row.{k}" for k in key_cols), "position"
    )
    # Break ties by file position so that ranks are deterministic across task retries.
    with_position = salted.withColumn(
        "position", struct("_metadata.file_name", "_metadata.row_index")
    )
    numbered = with_position.withColumn("number", row_number().over(salt_window))
    rank = expr("n_before + number - 1").alias("rank")
    return numbered.join(offsets.hint("merge"), ["length", "salt"]).select(
        "row", "length", rank
    )
