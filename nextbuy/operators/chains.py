"""Sequential pattern mining of products that multiple customers bought in consecutive orders."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, desc, lit, struct

from nextbuy.functions.id_lists import format_id_list
from nextbuy.operators.baskets import BASKET_ORDER, NEXT_BASKET, PAIR, History
from nextbuy.operators.skew import (
    semi_join,
    anti_join,
    skew_join,
    tiled_join,
    top_n_per_group,
)
from nextbuy.sources.scratch import materialize

MAX_NARROW_STEP_PAIRS = 4096


def purchase_chains(
    purchases: DataFrame,
    min_customers: int = 3,
    max_length: int = 4,
    narrow_step: int = MAX_NARROW_STEP_PAIRS,
) -> DataFrame:
    """Find frequent sequences of 2 to `max_length` products, one per consecutive basket.

    A sequence's support cannot exceed that of its subsequences, so each level joins two overlapping
    occurrences of shorter frequent sequences (Zaki, 2001). `narrow_step` is the maximum number of
    product pairs for which a basket-to-basket step is always expanded in full; it does not affect
    the result.
    """
    history = History.of(purchases)
    history = history.only(
        _filter_frequent_sequences(history.items, ["wareskucode"], min_customers)
    )

    sequence_cols = ["product_1", "product_2"]
    occurrences = _find_candidate_transitions(
        history, min_customers, narrow_step
    ).select(
        "cuscode",
        _basket_key(*BASKET_ORDER).alias("before_last"),
        _basket_key(*NEXT_BASKET[1:]).alias("last"),
        *(
            col(product_col).alias(name)
            for product_col, name in zip(PAIR, sequence_cols)
        ),
    )
    levels = [_filter_frequent_sequences(occurrences, sequence_cols, min_customers)]
    while len(sequence_cols) < max_length:
        frequent_occurrences = materialize(
            skew_join(occurrences, levels[-1], sequence_cols, "left_semi")
        )
        sequence_cols = [*sequence_cols, f"product_{len(sequence_cols) + 1}"]
        occurrences = _extend_sequences(frequent_occurrences, sequence_cols)
        levels.append(
            _filter_frequent_sequences(occurrences, sequence_cols, min_customers)
        )
    return reduce(DataFrame.union, map(_format_sequences, levels))


def _find_candidate_transitions(
    history: History, min_customers: int, narrow_step: int
) -> DataFrame:
    """Return a superset of the occurrences of transitions with at least `min_customers` customers.

    The cross product of two very large baskets is too expensive to expand. For each product, wide
    steps are deferred for the `min_customers - 1` customers with the largest fan-out. A frequent
    pair must still occur for another customer, and is then looked up in the deferred steps.
    """
    if history.largest**2 <= narrow_step:
        return history.transitions()

    sources = materialize(history.departures())
    targets = history.arrivals()
    step_keys = history.steps.columns
    buyer_keys = ["wareskucode", "cuscode"]
    wide_sources = sources.filter(col("size") * col("next_size") > narrow_step)
    fanouts = wide_sources.groupBy(*buyer_keys).agg(F.sum("next_size").alias("pairs"))
    top_fanouts = top_n_per_group(
        fanouts, ["wareskucode"], [desc("pairs"), "cuscode"], min_customers - 1
    )
    deferred = materialize(semi_join(wide_sources, top_fanouts, buyer_keys))

    def expand_pairs(source_subset: DataFrame) -> DataFrame:
        return tiled_join(source_subset, targets, step_keys, ("size", "next_size"))

    expanded = expand_pairs(anti_join(sources, deferred, sources.columns))
    candidate_pairs = materialize(expanded.select(*PAIR).distinct())
    # If a product has more candidate pairs than the next basket has products, expanding is cheaper.
    deferred = skew_join(
        deferred, candidate_pairs.groupBy("wareskucode").count(), ["wareskucode"]
    )
    use_lookup = col("count") < col("next_size")
    probes = tiled_join(deferred.filter(use_lookup), candidate_pairs, ["wareskucode"])
    matched = skew_join(probes, targets, targets.columns, "left_semi")
    return expanded.unionByName(
        matched.unionByName(expand_pairs(deferred.filter(~use_lookup))).drop("count")
    )


def _basket_key(time_col: str, order_col: str) -> Column:
    return struct(col(time_col).alias("time"), col(order_col).alias("order"))


def _extend_sequences(
    occurrences: DataFrame, extended_cols: Sequence[str]
) -> DataFrame:
    """Self-join each occurrence with those that start one basket later and match on the overlap."""
    prefix_cols = extended_cols[:-1]
    prefixes = occurrences.select(
        "cuscode", col("last").alias("before_last"), *prefix_cols
    )
    position_cols = ["cuscode", "before_last", "last"]
    suffixes = occurrences.select(*position_cols, *prefix_cols).toDF(
        *position_cols, *extended_cols[1:]
    )
    return tiled_join(
        prefixes, suffixes, ["cuscode", "before_last", *extended_cols[1:-1]]
    )


def _filter_frequent_sequences(
    occurrences: DataFrame, sequence_cols: Sequence[str], min_customers: int
) -> DataFrame:
    support_counts = occurrences.groupBy(*sequence_cols).agg(
        count_distinct("cuscode").alias("customer_count")
    )
    return materialize(support_counts.filter(col("customer_count") >= min_customers))


def _format_sequences(level: DataFrame) -> DataFrame:
    sequence_cols = level.columns[:-1]
    return level.select(
        format_id_list(array(*sequence_cols)).alias("product_chain"),
        lit(len(sequence_cols)).alias("chain_length"),
        "customer_count",
    )
