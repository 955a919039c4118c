"""Exact set similarity join over sets stored as `(owner, item)` rows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from harvane.operators.keyed import join_aggregates, salted_join
from harvane.sources.scratch import materialize

# Items with equal frequency are ordered only by hash bucket, using this many buckets.
_TIE_CLASSES = 64

# Number of 64-bit words in a set's parity bitmap. Each item flips one bit.
_BITMAP_WORDS = 4


def find_similar_sets(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    Returns `owner_a < owner_b`, `shared` and `similarity`. The result is exact and complete:

    1. Identical sets are deduplicated, so a large group of duplicates is compared only once.
    2. Two similar sets must share one of their rarest items (prefix filtering), so only those
       items generate candidate pairs, and near-universal items generate none.
    3. The Hamming distance between two parity bitmaps is a lower bound on the size of the sets'
       symmetric difference, which prunes most candidates before they are shuffled.
    4. The remaining candidates are verified by a join. No set is ever collected into a single row.

    Items are compared by their 64-bit hashes, and whole sets by 128-bit fingerprints.
    """
    memberships = materialize(
        memberships.select("owner", xxhash64("item").alias("item")).distinct()
    )
    sets = materialize(_summarise_sets(memberships))
    unique_sets = sets.filter(col("owner") == col("original")).drop("original")

    items = memberships.join(unique_sets, "owner", "semi")
    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    shared_items = materialize(
        join_aggregates(items, frequencies.filter(col("frequency") > 1), ["item"])
    )
    similar_pairs = _verify_candidates(
        _generate_candidate_pairs(shared_items, unique_sets, threshold),
        shared_items,
        threshold,
    )

    self_pairs = unique_sets.select("owner", "owner", "size", lit(1.0))
    return _expand_duplicate_sets(similar_pairs.union(self_pairs), sets)


def _summarise_sets(memberships: DataFrame) -> DataFrame:
    """Return each owner's `size`, `bitmap` and `original` (the minimum owner with the same set)."""
    sets = memberships.groupBy("owner").agg(
        count("*").alias("size"),
        array(*map(_parity_word, range(_BITMAP_WORDS))).alias("bitmap"),
        array(bit_xor("item"), bit_xor(xxhash64("item"))).alias("fingerprint"),
    )
    canonical_owners = sets.groupBy("fingerprint").agg(F.min("owner").alias("original"))
    return join_aggregates(sets, canonical_owners, ["fingerprint"]).drop("fingerprint")


def _generate_candidate_pairs(
    shared_items: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of sets that pass the prefix, positional and bitmap filters, larger set first.

    With items ordered by ascending frequency, `remaining` counts a set's items from a given item
    onwards. At the first item that two sets share, it is an upper bound on their overlap.
    """
    position_keys = ["owner", "frequency", "tie_class"]
    bucketed_items = shared_items.withColumn("tie_class", pmod("item", _TIE_CLASSES))
    frequency_window = Window.partitionBy("owner").orderBy(
        desc("frequency"), desc("tie_class")
    )
    prefix_positions = (
        bucketed_items.groupBy(*position_keys)
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window))
        .join(sets, "owner")
        .filter(_meets_ratio(col("remaining"), threshold, col("size")))
    )
    prefixes = materialize(
        bucketed_items.join(prefix_positions, position_keys).select(
            "item", "owner", "size", "remaining", "bitmap"
        )
    )

    min_overlap_ratio = threshold / (1 + threshold)
    larger = prefixes.toDF("item", "owner_a", "size_a", "remaining_a", "bitmap_a")
    smaller = prefixes.filter(
        _meets_ratio(col("remaining"), 2 * min_overlap_ratio, col("size"))
    ).toDF("item", "owner_b", "size_b", "remaining_b", "bitmap_b")
    total_size = col("size_a") + col("size_b")
    hamming_distance = sum(
        bit_count(col("bitmap_a")[word].bitwiseXOR(col("bitmap_b")[word]))
        for word in range(_BITMAP_WORDS)
    )
    return (
        salted_join(larger, smaller, ["item"])
        .filter(
            _meets_ratio(
                least("remaining_a", "remaining_b"), min_overlap_ratio, total_size
            )
        )
        .filter(
            _meets_ratio(
                total_size - hamming_distance, 2 * min_overlap_ratio, total_size
            )
        )
        .filter(
            (col("size_a") > col("size_b"))
            | ((col("size_a") == col("size_b")) & (col("owner_a") < col("owner_b")))
        )
        .select("owner_a", "owner_b", "size_a", "size_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, shared_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet `threshold`, with `shared` and `similarity`."""
    items = shared_items.select("owner", "item")
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        candidates.join(items.toDF("owner_a", "item"), "owner_a")
        .join(items.toDF("owner_b", "item"), ["owner_b", "item"], "semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(_meets_ratio(col("shared"), threshold, union_size))
        .select(
            "owner_a",
            "owner_b",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical owners into pairs of all their duplicates, smaller owner first."""
    owner_mapping = sets.select("original", "owner")
    left_expanded = materialize(
        pairs.join(owner_mapping.toDF("owner_a", "one"), "owner_a")
    )
    return (
        salted_join(left_expanded, owner_mapping.toDF("owner_b", "other"), ["owner_b"])
        .filter((col("owner_a") != col("owner_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("owner_a"),
            greatest("one", "other").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _parity_word(word: int) -> Column:
    """Aggregate one word of the parity bitmap. An item's hash selects both the word and the bit."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("item", 64).cast("int")
    )
    in_word = pmod(shiftright("item", 6), _BITMAP_WORDS) == word
    return bit_xor(when(in_word, bit_mask).otherwise(0))


def _meets_ratio(value: Column, ratio: Fraction, total: Column) -> Column:
    """Check `value >= ratio * total` using integer arithmetic."""
    return value * ratio.denominator >= total * ratio.numerator
