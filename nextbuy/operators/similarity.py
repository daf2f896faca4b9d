"""Find products with similar sets of next purchases.

The search is an exact set-similarity join with prefix and position filters (Xiao et al., 2008) and
a bitmap filter (Sandes et al., 2020). Sets are joined only on their least frequent members, so a
best seller that follows almost every product does not generate candidate pairs across the whole
catalogue, as it would in a MinHash bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from nextbuy.operators.ordered import add_row_number
from nextbuy.operators.skew import hash_salt, skew_join, tiled_join
from nextbuy.sources.scratch import materialize

# Floating-point tolerance, so the filters do not drop a pair exactly at the threshold.
_EPSILON = 1e-9


def find_similar_products(
    model: DataFrame, threshold: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Return all pairs whose next-product sets have a Jaccard similarity of at least `threshold`.

    Identical sets are deduplicated before the search and represented by their smallest product id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    pairs = model.select("wareskucode", "nextproductid").toDF("id", "item")
    members = materialize(
        pairs.filter("id is not null and item is not null").distinct()
    )
    signatures = materialize(_compute_set_signatures(members, min_size))
    canonical_sets = signatures.filter("id = original").select("id", "size", "bitmap")
    members = skew_join(members, canonical_sets, ["id"])

    candidates = _generate_candidate_pairs(members, threshold - _EPSILON)
    similar_pairs = _compute_jaccard_similarities(candidates, members).filter(
        col("similarity") >= threshold
    )
    return _expand_identical_sets(similar_pairs, signatures)


def _compute_set_signatures(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's `size`, 64-bit `bitmap` and `original`, the smallest id with the same members."""
    item_bit = call_function("shiftleft", lit(1).cast("long"), hash_salt(["item"], 64))
    digest = array(*(bit_xor(xxhash64("item", lit(seed))) for seed in (0, 1)))
    signatures = (
        members.groupBy("id")
        .agg(
            count("*").alias("size"),
            bit_xor(item_bit).alias("bitmap"),
            digest.alias("digest"),
        )
        .filter(col("size") >= min_size)
    )
    canonical_ids = signatures.groupBy("digest").agg(F.min("id").alias("original"))
    return skew_join(signatures, canonical_ids, ["digest"]).drop("digest")


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the `(small, large)` set pairs that pass the prefix, position and bitmap filters."""
    item_counts = members.groupBy("item").count()
    ranked = add_row_number(
        skew_join(members, item_counts, ["item"]), ["id"], ["count", "item"], "place"
    )
    # If this is the least frequent member two sets share, their overlap is at most `remaining`.
    ranked = ranked.withColumn("remaining", col("size") - col("place") + 1)
    prefixes = materialize(ranked.filter(col("remaining") >= threshold * col("size")))

    def required_overlap(total_size: Column) -> Column:
        return threshold / (1 + threshold) * total_size

    signature = struct("size", "id", "bitmap", "remaining")
    large_prefixes = prefixes.select("item", signature.alias("large"))
    small_prefixes = prefixes.filter(
        col("remaining") >= required_overlap(2 * col("size"))
    ).select("item", signature.alias("small"))
    small, large = col("small"), col("large")
    total_size = small["size"] + large["size"]
    hamming_distance = bit_count(small["bitmap"].bitwiseXOR(large["bitmap"]))
    overlap_upper_bound = least(
        small["remaining"], large["remaining"], (total_size - hamming_distance) / 2
    )
    return (
        tiled_join(small_prefixes, large_prefixes, ["item"])
        .filter((small < large) & (overlap_upper_bound >= required_overlap(total_size)))
        .select(
            small["id"].alias("small"),
            large["id"].alias("large"),
            total_size.alias("total"),
        )
        .distinct()
    )


def _compute_jaccard_similarities(
    candidates: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each pair's Jaccard similarity with joins, so no set has to fit in an array."""
    items = members.select("id", "item")
    probes = skew_join(candidates, items.toDF("small", "item"), ["small"])
    shared_items = skew_join(
        probes, items.toDF("large", "item"), ["large", "item"], "left_semi"
    )
    overlaps = shared_items.groupBy("small", "large", "total").count()
    similarity = col("count") / (col("total") - col("count"))
    return overlaps.select("small", "large", similarity.alias("similarity"))


def _expand_identical_sets(
    similar_pairs: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Expand pairs of canonical sets into product pairs, including products with identical sets."""
    duplicated_sets = signatures.filter("id != original").select("original").distinct()
    self_pairs = duplicated_sets.select("original", "original", lit(1.0))
    id_mapping = signatures.select("original", "id")
    left_expanded = skew_join(
        similar_pairs.union(self_pairs), id_mapping.toDF("small", "one"), ["small"]
    )
    pairs = tiled_join(
        materialize(left_expanded), id_mapping.toDF("large", "other"), ["large"]
    )
    return pairs.filter("small != large or one < other").select(
        least("one", "other").alias("product_a"),
        greatest("one", "other").alias("product_b"),
        "similarity",
    )
