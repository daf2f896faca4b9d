"""Product co-occurrence: bought-together lists and association rules.

Both take order contents: distinct `(ordercode, wareskucode)` rows.

A self-join within an order is quadratic in the order's size, which is acceptable only for small
orders. In a large order most products are *deferred* (flagged by the `withheld` column): they are
excluded from the partner side of the join, because every relevant pair is provably generated by
another order. The generated pairs are then looked up in the orders where their partner was
deferred, so all counts are exact and no order is dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from nextbuy.functions.id_lists import collect_ordered_ids, format_id_list
from nextbuy.operators.ordered import add_running_xor
from nextbuy.operators.skew import (
    flag_presence,
    semi_join,
    skew_join,
    tiled_join,
    top_n_per_group,
)
from nextbuy.rules import ACTIVE_STATUS, MAIN_SITE_ID
from nextbuy.sources.scratch import materialize, materialize_and_measure

MAX_SMALL_ORDER_SIZE = 64

_ORDER_ITEM_KEYS = ("ordercode", "product")


def rank_bought_together(
    contents: DataFrame, size: int = 10, small_order: int = MAX_SMALL_ORDER_SIZE
) -> DataFrame:
    """Return a bought-together list of each product's top `size` co-occurring products.

    `small_order` only shifts work between two exact methods; it does not affect the result.
    """
    order_items, large_order_items, _ = _prepare_order_items(contents, small_order)
    if large_order_items is not None:
        order_items = _defer_interchangeable_items(
            order_items, large_order_items, keep=size + 1
        )
    occurrences = _find_pair_occurrences(
        order_items, [], col("product") != col("partner")
    )
    counts = occurrences.groupBy("product", "partner").count()
    top = top_n_per_group(
        counts, ["product"], [desc("count"), "partner"], size, "list_position"
    )
    lists = top.groupBy("product").agg(
        format_id_list(collect_ordered_ids("partner")).alias("recommends")
    )
    return lists.select(
        lit(MAIN_SITE_ID).alias("site_id"),
        col("product").alias("goodsid"),
        "recommends",
        lit(ACTIVE_STATUS).alias("status"),
    )


def mine_association_rules(
    contents: DataFrame,
    min_orders: int = 5,
    min_confidence: float = 0.2,
    small_order: int = MAX_SMALL_ORDER_SIZE,
) -> DataFrame:
    """Mine association rules with one or two antecedent products and a single consequent.

    Uses Apriori (Agrawal and Srikant, 1994): only frequent itemsets are extended at each level.
    """
    order_items, large_order_items, total_orders = _prepare_order_items(
        contents, small_order
    )
    singles = _count_frequent_itemsets(order_items, ["product"], min_orders)
    order_items = skew_join(order_items, singles, ["product"], "left_semi")
    if large_order_items is not None:
        order_items = _defer_items_in_largest_orders(
            order_items, large_order_items, orders=min_orders - 1
        )
    is_ascending = col("product") < col("partner")

    pair_keys = ["product", "partner"]
    pair_occurrences = _find_pair_occurrences(order_items, [], is_ascending)
    pairs = _count_frequent_itemsets(pair_occurrences, pair_keys, min_orders)
    prefixed_items = skew_join(
        pair_occurrences, pairs, pair_keys, "left_semi"
    ).withColumnsRenamed({"product": "first", "partner": "product"})
    triple_occurrences = _find_pair_occurrences(
        materialize(prefixed_items), ["first"], is_ascending
    )
    triples = _count_frequent_itemsets(
        triple_occurrences, ["first", *pair_keys], min_orders
    )

    consequent_counts = singles.toDF("then_product", "then_count")
    singles, pairs, triples = map(_to_itemsets, (singles, pairs, triples))
    rules = (
        pairs.union(triples)
        .withColumn("then_product", explode("items"))
        .withColumn("given", array_except("items", array("then_product")))
    )
    antecedent_counts = singles.union(pairs).toDF("given", "given_count")
    rules = skew_join(
        skew_join(rules, antecedent_counts, ["given"]),
        consequent_counts,
        ["then_product"],
    )
    confidence = col("order_count") / col("given_count")
    return rules.filter(confidence >= min_confidence).select(
        format_id_list(col("given")).alias("given_products"),
        "then_product",
        "order_count",
        confidence.alias("confidence"),
        (confidence * total_orders / col("then_count")).alias("lift"),
    )


def _prepare_order_items(
    contents: DataFrame, small_order: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return all `(ordercode, product)` rows, those in large orders (or None), and the order count."""
    order_items = materialize(
        contents.select("ordercode", "wareskucode").toDF(*_ORDER_ITEM_KEYS)
    )
    is_large = col("order_size") > small_order
    sizes, metrics = materialize_and_measure(
        order_items.groupBy("ordercode").agg(count("*").alias("order_size")),
        orders=count("*"),
        large=count_if(is_large),
    )
    large_order_items = (
        skew_join(order_items, sizes.filter(is_large), ["ordercode"])
        if metrics["large"]
        else None
    )
    return order_items, large_order_items, metrics["orders"]


def _order_size_desc() -> list[Column]:
    return [desc("order_size"), asc("ordercode")]


def _defer_interchangeable_items(
    order_items: DataFrame, large_order_items: DataFrame, keep: int
) -> DataFrame:
    """Defer all but `keep` of the products in a large order that share the same larger orders.

    Consider any pair and the smallest order containing it. Every product in that order that appears
    in the same larger orders as the partner co-occurs with the first product at least as often. So
    a partner preceded by `keep` such products with smaller ids cannot rank in the top `keep - 1`.
    """
    hashes = {
        name: xxhash64("ordercode", lit(name)) for name in ("high_half", "low_half")
    }
    fingerprinted = add_running_xor(
        large_order_items, ["product"], _order_size_desc(), **hashes
    )
    retained = top_n_per_group(fingerprinted, ["ordercode", *hashes], ["product"], keep)
    return _flag_deferred_items(
        order_items,
        large_order_items.join(retained, list(_ORDER_ITEM_KEYS), "left_anti"),
    )


def _defer_items_in_largest_orders(
    order_items: DataFrame, large_order_items: DataFrame, orders: int
) -> DataFrame:
    """Defer each product in its `orders` largest orders.

    Any itemset with higher support occurs in at least one order where its last product is not deferred.
    """
    return _flag_deferred_items(
        order_items,
        top_n_per_group(large_order_items, ["product"], _order_size_desc(), orders),
    )


def _flag_deferred_items(order_items: DataFrame, deferred: DataFrame) -> DataFrame:
    return materialize(
        flag_presence(
            order_items,
            deferred.select(*_ORDER_ITEM_KEYS),
            _ORDER_ITEM_KEYS,
            "withheld",
        )
    )


def _find_pair_occurrences(
    order_items: DataFrame, prefix_cols: Sequence[str], pair_filter: Column
) -> DataFrame:
    """Return one row per order and `(product, partner)` in it, for pairs generated by any order.

    Items are self-joined on the order and `prefix_cols`. If there is no `withheld` column, all
    orders are small.
    """
    join_keys = ["ordercode", *prefix_cols]
    products = order_items.select(*join_keys, "product")
    if "withheld" not in order_items.columns:
        return products.join(products.toDF(*join_keys, "partner"), join_keys).filter(
            pair_filter
        )

    partners = order_items.select(
        *join_keys, col("product").alias("partner"), "withheld"
    )
    joined = tiled_join(products, partners.filter("not withheld"), join_keys).filter(
        pair_filter
    )
    pairs = joined.select(*prefix_cols, "product", "partner").distinct()
    return joined.unionByName(
        _look_up_deferred_pairs(
            pairs, products, partners.filter("withheld"), prefix_cols
        )
    )


def _look_up_deferred_pairs(
    pairs: DataFrame,
    products: DataFrame,
    deferred: DataFrame,
    prefix_cols: Sequence[str],
) -> DataFrame:
    """Return the occurrences of `pairs` in orders where their partner is deferred.

    Each pair is joined to the orders of its less frequent product. Always joining on the partner
    would multiply a best seller's many pairs by its many orders.
    """
    join_keys = ["ordercode", *prefix_cols]
    order_items = materialize(semi_join(products, deferred, join_keys))
    counts = order_items.groupBy(*prefix_cols, "product").count()
    for side in ("product", "partner"):
        pairs = skew_join(
            pairs,
            counts.toDF(*prefix_cols, side, f"{side}_orders"),
            [*prefix_cols, side],
        )
    rarer = expr("if(product_orders < partner_orders, product, partner)").alias("rarer")
    pairs = materialize(pairs.select(*prefix_cols, "product", "partner", rarer))
    candidates = tiled_join(
        pairs, order_items.toDF(*join_keys, "rarer"), [*prefix_cols, "rarer"]
    ).drop("rarer")
    with_product = skew_join(
        candidates, order_items, [*join_keys, "product"], "left_semi"
    )
    return skew_join(with_product, deferred, [*join_keys, "partner"])


def _count_frequent_itemsets(
    occurrences: DataFrame, item_cols: Sequence[str], min_orders: int
) -> DataFrame:
    counts = occurrences.groupBy(*item_cols).agg(count("*").alias("order_count"))
    return materialize(counts.filter(col("order_count") >= min_orders))


def _to_itemsets(frequent: DataFrame) -> DataFrame:
    return frequent.select(array(*frequent.columns[:-1]).alias("items"), "order_count")
