"""Jaccard similarity joins over the item sets of many owners.

Sets are given as distinct rows of ``owner`` and ``item`` and are never collected into arrays, so
they can be any size. Owners are self-joined directly only within groups of bounded size. In larger
groups they are joined on their rarest items only, which misses no pairs: two sets that share k
items share one among all but the k - 1 most frequent of each (prefix filtering; Chaudhuri et al.,
"A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006).
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
)

from playmart.operators.bags import union_all
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import number_in_order, number_rows
from playmart.operators.ranking import top_n_per_group
from playmart.session import run_concurrently
from playmart.sources.scratch import materialize

MAX_ITEM_FREQUENCY = 128

# Two sets of similarity s share a band with probability 1 - (1 - s^4)^72: 99% at s = 0.5.
BANDS = 72
HASHES_PER_BAND = 4

_BANDS_PER_BATCH = 8
_SKETCH_ORDERS = 8
_PAIR = ["owner", "other"]
_SIZED_PAIR = [*_PAIR, "size", "other_size"]


def find_most_similar(
    members: DataFrame,
    limit: int,
    min_shared: int = 2,
    crowded: int = MAX_ITEM_FREQUENCY,
) -> DataFrame:
    """Return each ``owner``'s exact top-k: ``other``, ``place``, ``n_shared`` and ``similarity``.

    Items with more than ``crowded`` owners are frequent. An initial top-k comes from the rare
    items and from owners with similar frequent-item sketches. Its k-th similarity is the threshold
    for further candidates and determines which frequent items must still be searched. Overlap on
    frequent items is counted using bitmaps of 64 items per row.
    """
    members = materialize(members)
    set_sizes, frequent_items = run_concurrently(
        members.sparkSession,
        lambda: materialize(_count_by(members, "owner", "size")),
        lambda: materialize(
            _count_by(members, "item", "crowd").where(col("crowd") > crowded)
        ),
    )
    with_sizes = lookup_join(
        members, set_sizes.where(col("size") >= min_shared), ["owner"]
    )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        scored = _with_similarity(pairs.where(col("n_shared") >= min_shared))
        return top_n_per_group(scored, ["owner"], [desc("similarity"), "other"], limit)

    if frequent_items.isEmpty():
        return select_top_k(_count_shared_items(with_sizes))

    pairs = materialize(
        _count_shared_items(
            lookup_join(with_sizes, frequent_items, ["item"], "left_anti", members)
        )
    )
    item_ids, _ = number_rows(frequent_items, "item_no")
    frequent_members = lookup_join(
        with_sizes, materialize(item_ids), ["item"], sample_from=members
    ).drop("item")
    frequent_members = materialize(
        frequent_members.withColumnRenamed("item_no", "item")
    )
    bitmaps = materialize(
        frequent_members.groupBy("owner", "size", expr("item div 64 AS item")).agg(
            expr("bit_or(shiftleft(1L, int(item % 64))) AS bits")
        )
    )
    sketches = materialize(
        bitmaps.groupBy("owner", "size").agg(
            F.sum(bit_count("bits")).alias("n_items"), bit_xor("bits").alias("sketch")
        )
    )

    partial_overlaps = lookup_join(pairs, sketches, ["owner"], "left_semi")
    seed_pairs = materialize(
        _sum_shared(
            partial_overlaps.unionByName(_find_sketch_neighbours(sketches, limit))
        )
    )
    seed_overlaps = materialize(
        _sum_shared(seed_pairs.unionByName(_count_shared(seed_pairs, bitmaps)))
    )
    thresholds = (
        select_top_k(seed_overlaps)
        .where(col("place") == limit)
        .selectExpr("owner", "similarity bar")
    )
    profiles = materialize(
        sketches.join(thresholds, "owner", "left").fillna({"bar": 0.0})
    )
    candidates = _find_frequent_item_candidates(
        frequent_members, profiles, limit, min_shared
    )
    new_pairs = materialize(candidates.distinct().join(seed_pairs, _PAIR, "left_anti"))
    rare_only_overlaps = lookup_join(pairs, sketches, ["owner"], "left_anti")
    return select_top_k(
        union_all(
            [rare_only_overlaps, seed_overlaps, _count_shared(new_pairs, bitmaps)]
        )
    )


def find_similar_pairs(
    members: DataFrame,
    threshold: float = 0.5,
    min_size: int = 1,
    crowded: int = MAX_ITEM_FREQUENCY,
) -> DataFrame:
    """Find nearly all pairs ``owner < other`` at or above ``threshold``, with exact similarities.

    Candidates come from MinHash LSH bands tuned for thresholds of 0.5 and above (Broder, "On the
    resemblance and containment of documents", 1997). Each candidate is then verified exactly.
    Every qualifying pair that shares a band is returned; ``crowded`` only affects the strategy.
    """
    members = materialize(members)
    bands = materialize(_compute_minhash_bands(members).where(col("size") >= min_size))
    bucket_sizes = materialize(_count_by(bands, "item", "crowd").where("crowd > 1"))
    hot_buckets = bucket_sizes.where(col("crowd") > crowded)

    size_filter = (
        least("size", "other_size") / greatest("size", "other_size") >= threshold
    )
    is_candidate = expr("owner < other") & size_filter
    small_bucket_rows = lookup_join(
        bands, bucket_sizes.where(col("crowd") <= crowded), ["item"], "left_semi"
    )
    candidates = small_bucket_rows.join(_as_other(small_bucket_rows), "item").select(
        *_SIZED_PAIR
    )
    if not hot_buckets.isEmpty():
        owners = (
            lookup_join(bands, hot_buckets, ["item"], "left_semi")
            .select("owner", "size")
            .distinct()
        )
        sets = materialize(lookup_join(members, owners, ["owner"]))
        sets = lookup_join(sets, _count_by(sets, "item", "crowd"), ["item"])
        in_prefix = col("rest") >= _min_overlap(lit(threshold))
        prefixes = materialize(_with_suffix_length(sets).where(in_prefix))
        prefix_matches = (
            lookup_join(prefixes, _as_other(prefixes), ["item"])
            .where(is_candidate)
            .select(*_SIZED_PAIR)
        )
        band_matches = _count_shared(materialize(prefix_matches.distinct()), bands)
        candidates = candidates.unionByName(band_matches.drop("n_shared"))

    candidates = materialize(candidates.where(is_candidate).distinct())
    scored = _with_similarity(_count_shared(candidates, members))
    return scored.where(col("similarity") >= threshold)


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(name))


def _as_other(members: DataFrame) -> DataFrame:
    return members.selectExpr("item", "owner AS other", "size AS other_size")


def _count_shared_items(members: DataFrame) -> DataFrame:
    """Count shared items with a self-join on ``item``. Only suitable for items with few owners."""
    pairs = members.join(_as_other(members).hint("merge"), "item").where(
        "owner < other"
    )
    counts = pairs.groupBy(*_SIZED_PAIR).agg(count("*").alias("n_shared"))
    symmetric_pairs = (
        "stack(2, owner, other, size, other_size, other, owner, other_size, size)"
    )
    return counts.selectExpr(
        f"{symmetric_pairs} AS ({', '.join(_SIZED_PAIR)})", "n_shared"
    )


def _find_sketch_neighbours(sketches: DataFrame, limit: int) -> DataFrame:
    """Pair owners whose sketches sort close together under any of several bit permutations."""
    permutations = [
        Random(seed).sample(range(64), 64) for seed in range(_SKETCH_ORDERS)
    ]
    arrays_sql = ", ".join(f"array{tuple(permutation)}" for permutation in permutations)
    exploded = sketches.selectExpr(
        "*", f"posexplode(array({arrays_sql})) AS (turn, places)"
    )
    key = "aggregate(places, 0L, (key, place) -> shiftleft(key, 1) | getbit(sketch, place)) AS key"
    keyed = exploded.selectExpr("owner", "size", "turn", key)
    ordered = number_in_order(keyed, ["turn", "key", "size"], "position")
    blocks = ordered.selectExpr("owner", "size", f"position div {limit + 2} AS item")
    pairs = blocks.join(_as_other(blocks), "item").where("owner != other")
    return pairs.select(*_SIZED_PAIR, lit(0).alias("n_shared"))


def _find_frequent_item_candidates(
    frequent_members: DataFrame, profiles: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Find all pairs that could reach their owner's threshold (``bar``) on frequent items alone.

    Two sets overlap by at most the shorter suffix from their rarest shared item (Xiao et al.,
    WWW 2008), and they differ in at least as many items as their sketches do in bits (Sandes et
    al., "Bitmap Filter", 2020). The join tests both bounds, and emits only the pairs that pass.
    """
    suffixes = lookup_join(
        _with_suffix_length(frequent_members),
        profiles.drop("size"),
        ["owner"],
        sample_from=frequent_members,
    )
    suffixes = materialize(suffixes.where(col("rest") >= min_shared))
    probes = suffixes.where(col("rest") >= _min_overlap(col("bar")))

    min_thresholds = probes.groupBy("item").agg(F.min("bar").alias("lowest_bar"))
    eligible_owners = _keep_smallest_per_item_set(frequent_members, limit + 1)
    prefix_index = lookup_join(
        lookup_join(suffixes, eligible_owners, ["owner"], "left_semi"),
        min_thresholds,
        ["item"],
    )
    prefix_index = prefix_index.where(
        col("rest") >= _min_overlap(col("lowest_bar"))
    ).selectExpr(
        "item",
        "owner AS other",
        "size AS other_size",
        "struct(rest, n_items, sketch) AS theirs",
    )
    max_overlap = (
        "least(rest, theirs.rest,"
        " (n_items + theirs.n_items - bit_count(sketch ^ theirs.sketch)) div 2)"
    )
    can_qualify = f"{max_overlap} >= {min_shared} AND {max_overlap} / (size + other_size - {max_overlap}) >= bar"
    candidates = lookup_join(probes, materialize(prefix_index), ["item"]).where(
        f"owner != other AND {can_qualify}"
    )
    return candidates.select(*_SIZED_PAIR)


def _keep_smallest_per_item_set(members: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` owners of smallest ``size`` among those with identical items in ``members``.

    On these items alone, the remaining owners always score below those ``n`` or lose the tie-break.
    Identical sets are detected with a 128-bit checksum.
    """
    checksum = "struct(bit_xor(xxhash64(0, item)), bit_xor(xxhash64(1, item))) AS kind"
    owners = members.groupBy("owner", "size").agg(expr(checksum))
    return top_n_per_group(owners, ["kind"], ["size", "owner"], n).select("owner")


def _sum_shared(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_SIZED_PAIR).agg(F.sum("n_shared").alias("n_shared"))


def _count_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared items by looking up the smaller set's items in the larger set.

    If ``members`` has a ``bits`` column, each row is a bitmap with one item per set bit.
    """
    bits = "bits" if "bits" in members.columns else "1L"
    oriented_pairs = pairs.selectExpr(
        *_SIZED_PAIR,
        "IF(size <= other_size, owner, other) AS smaller",
        "IF(size <= other_size, other, owner) AS larger",
    )
    probes = lookup_join(
        members.selectExpr("owner smaller", "item", f"{bits} own"),
        oriented_pairs,
        ["smaller"],
    )
    larger_sets = members.selectExpr("owner AS larger", "item", f"{bits} AS theirs")
    matches = probes.join(larger_sets, ["larger", "item"]).groupBy(*_SIZED_PAIR)
    return matches.agg(expr("sum(bit_count(own & theirs)) AS n_shared"))


def _with_similarity(pairs: DataFrame) -> DataFrame:
    similarity = expr("n_shared / (size + other_size - n_shared) AS similarity")
    return pairs.select(*_PAIR, "n_shared", similarity)


def _min_overlap(threshold: Column) -> Column:
    """Return the minimum overlap for ``threshold``, biased low to absorb floating-point error."""
    return ceil(threshold * col("size") * (1 - 1e-12))


def _with_suffix_length(members: DataFrame) -> DataFrame:
    """Add ``rest``, the number of the owner's items from this one onward, sorted rarest first."""
    members = members.select("owner", "size", "item", "crowd")
    numbered = materialize(
        number_in_order(members, ["owner", "crowd", "item"], "position")
    )
    end_positions = numbered.groupBy("owner").agg(F.max("position").alias("end"))
    return lookup_join(numbered, end_positions, ["owner"]).selectExpr(
        "owner", "size", "item", "end - position + 1 AS rest"
    )


def _compute_minhash_bands(members: DataFrame) -> DataFrame:
    """Return one row per owner and MinHash band, with the set ``size`` and band hash as ``item``.

    Each row is replicated once per batch of bands, because a single aggregate over all bands
    would be too wide for Spark's code generation.
    """

    def band_hash_sql(band_index: int) -> str:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return (
            f"xxhash64({', '.join(f'min(xxhash64(code ^ {seed}))' for seed in seeds)})"
        )

    replicated = members.selectExpr(
        "*", f"explode(sequence(1, {BANDS // _BANDS_PER_BATCH})) AS turn"
    )
    hashed = replicated.selectExpr("owner", "turn", "xxhash64(item, turn) AS code")
    bands = expr(
        f"array({', '.join(map(band_hash_sql, range(_BANDS_PER_BATCH)))}) AS bands"
    )
    signatures = hashed.groupBy("owner", "turn").agg(count("*").alias("size"), bands)
    return signatures.selectExpr("owner", "size", "explode(bands) AS item")
