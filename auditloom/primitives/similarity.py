"""Find pairs of sets with high Jaccard similarity without comparing all pairs.

Sets are stored as (``owner``, ``item``) rows throughout, so none has to fit in a task. Identical
sets are deduplicated to one representative. Candidates come from prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008): with items sorted from rare to
common, similar sets must share an item in their prefixes, which avoids joining on ubiquitous items.
Items that do appear in many prefixes are spread over tasks. No step misses a pair, at any scale.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from auditloom.primitives.joins import lookup_join, skewed_join, tiled_join
from auditloom.primitives.ordered import ordered_scan
from auditloom.session import get_shuffle_partitions
from auditloom.workspace import materialize


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return owners ``first`` < ``second`` with similar sets, plus ``n_shared`` and ``jaccard``."""
    members = materialize(members.select("owner", "item").distinct())
    owners = materialize(_with_representative(members, min_size))
    representatives = owners.filter("owner = representative").select(
        "owner", "size", "bitmap"
    )
    items = materialize(lookup_join(members, representatives, ["owner"], "inner"))
    return _expand_to_owner_pairs(
        _verify_candidates(
            _generate_candidate_pairs(items, threshold), items, threshold
        ),
        owners,
    )


def _with_representative(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's ``size`` and the smallest owner with the same 128-bit set fingerprint.

    Each item flips one ``bitmap`` bit, so Hamming distance lower-bounds symmetric difference size.
    """
    hash_sums = (
        F.sum(xxhash64(lit(seed), "item").cast("decimal(28)")) for seed in (1, 2)
    )
    sets = members.groupBy("owner").agg(
        count("*").alias("size"),
        array(*hash_sums).alias("print"),
        expr("bit_xor(shiftleft(1L, hash(item) & 63)) AS bitmap"),
    )
    sets = materialize(sets.filter(col("size") >= min_size))
    representatives = sets.groupBy("size", "print").agg(
        F.min("owner").alias("representative")
    )
    return lookup_join(sets, representatives, ["size", "print"]).drop("print")


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct candidate pairs of a ``small`` and a ``large`` set, each as (size, owner)."""
    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    ranked = ordered_scan(
        lookup_join(items, frequencies, ["item"]).withColumn("tie", xxhash64("item")),
        ["owner"],
        ["frequency", "tie"],
        running={"place": lit(1)},
    ).withColumn("remaining", expr("size - place + 1"))
    in_prefix = _meets_threshold(col("remaining"), col("size"), threshold) & (
        col("frequency") > 1
    )
    set_cols = struct("size", "owner"), "remaining", "bitmap"
    prefixes = ranked.filter(in_prefix).select("item", *set_cols)
    prefixes = materialize(prefixes.toDF("item", "small", "small_left", "small_bits"))
    pairs = tiled_join(
        prefixes, prefixes.toDF("item", "large", "large_left", "large_bits"), ["item"]
    )

    total_size = expr("small.size + large.size")
    bitmap_bound = floor((total_size - expr("bit_count(small_bits ^ large_bits)")) / 2)
    max_overlap = least("small_left", "large_left", bitmap_bound)
    might_match = _meets_threshold(max_overlap, total_size - max_overlap, threshold)
    return (
        pairs.filter(expr("small < large") & might_match)
        .select("small", "large")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's intersection size and keep pairs that meet the threshold."""
    items = items.select("owner", "item")
    keyed_by_small = candidates.withColumn("owner", col("small.owner"))
    small_items = lookup_join(keyed_by_small, items, ["owner"], "inner")
    keyed_by_large = small_items.withColumn("owner", col("large.owner"))
    shared_items = lookup_join(keyed_by_large, items, ["owner", "item"], "left_semi")
    union_size = expr("small.size + large.size - n_shared")
    return (
        shared_items.groupBy("small", "large")
        .agg(count("*").alias("n_shared"))
        .filter(_meets_threshold(col("n_shared"), union_size, threshold))
        .select(
            col("small.owner").alias("left"),
            col("large.owner").alias("right"),
            "n_shared",
            (col("n_shared") / union_size).alias("jaccard"),
        )
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand representative pairs into owner pairs, and add pairs of owners with identical sets."""
    duplicate_sets = (
        owners.filter("owner != representative")
        .select("representative", "size")
        .distinct()
    )
    pairs = pairs.union(
        duplicate_sets.select("representative", "representative", "size", lit(1.0))
    )
    left_owners = owners.selectExpr("representative AS left", "owner AS one")
    right_owners = owners.selectExpr("representative AS right", "owner AS other")
    # A set with many owners has a large fan-out, so spread its output over multiple tasks.
    left_expanded = skewed_join(left_owners, pairs, ["left"], "inner")
    left_expanded = left_expanded.repartition(
        get_shuffle_partitions(pairs.sparkSession), "one", "right"
    )
    return (
        lookup_join(left_expanded, right_owners, ["right"], "inner")
        .filter("left != right OR one < other")
        .select(
            least("one", "other").alias("first"),
            greatest("one", "other").alias("second"),
            "n_shared",
            "jaccard",
        )
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
