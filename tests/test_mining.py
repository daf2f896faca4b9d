"""Test that pattern mining is exact on very large orders without enumerating all product pairs."""

import pytest

from nextbuy.operators.chains import purchase_chains
from nextbuy.operators.cooccurrence import mine_association_rules, rank_bought_together
from nextbuy.plans.carts import BUILD_BOUGHT_TOGETHER_LISTS_SQL, MINE_BASKET_RULES_SQL
from nextbuy.plans.model import MINE_PURCHASE_SEQUENCES_SQL
from nextbuy.schemas import BASKET_ITEMS
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows

HUGE_ORDER_SIZE = 30_000


@pytest.mark.parametrize("small_order", [0, 1000])
def test_results_do_not_depend_on_small_order_threshold(odd_shop, small_order):
    lists = rank_bought_together(odd_shop.order_contents(), small_order=small_order)
    assert_matches_sql(lists, BUILD_BOUGHT_TOGETHER_LISTS_SQL, odd_shop.folder)
    rules = mine_association_rules(odd_shop.order_contents(), small_order=small_order)
    assert_matches_sql(rules, MINE_BASKET_RULES_SQL, odd_shop.folder)


@pytest.mark.parametrize("narrow_step", [0, 10**6])
def test_results_do_not_depend_on_narrow_step_threshold(odd_shop, narrow_step):
    chains = purchase_chains(odd_shop.purchases(), narrow_step=narrow_step)
    assert_matches_sql(chains, MINE_PURCHASE_SEQUENCES_SQL, odd_shop.folder)


@pytest.fixture
def two_huge_orders(spark):
    """Return two orders with nearly a billion product pairs each, plus three sharing a single pair."""
    huge_orders = spark.range(2 * HUGE_ORDER_SIZE).selectExpr(
        "1L",
        "timestamp_ntz'2024-06-01'",
        f"id div {HUGE_ORDER_SIZE}",
        f"id % {HUGE_ORDER_SIZE}",
    )
    small_orders = [
        (code, "2024-06-01", code, item)
        for code in (7, 8, 9)
        for item in (20_000, 25_000)
    ]
    return make_df(spark, BASKET_ITEMS, small_orders).union(huge_orders)


def test_bought_together_includes_huge_orders(two_huge_orders):
    lists = rank_bought_together(two_huge_orders, size=3).select(
        "goodsid", "recommends"
    )
    by_product = dict(lists.collect())
    assert len(by_product) == HUGE_ORDER_SIZE
    assert (by_product[1], by_product[500], by_product[20_000]) == (
        "0,2,3",
        "0,1,2",
        "25000,0,1",
    )


def test_association_rules_include_huge_orders(two_huge_orders):
    expected = [("20000", 25_000, 5, 1.0, 1.0), ("25000", 20_000, 5, 1.0, 1.0)]
    assert_same_rows(mine_association_rules(two_huge_orders), expected)


def test_bought_together_handles_best_seller_in_many_identical_large_orders(spark):
    """Checking each co-purchased product against each large order would take 200 million lookups."""
    best_seller, num_copies = 19, 10_000
    large_orders = spark.range(20 * num_copies).selectExpr(
        "id div 20 as ordercode", "id % 20 as wareskucode"
    )
    small_orders = spark.range(100, 20_100).selectExpr(
        "-id", f"explode(array(id, {best_seller}))"
    )
    lists = rank_bought_together(
        large_orders.union(small_orders), size=2, small_order=10
    )
    by_product = dict(lists.select("goodsid", "recommends").collect())
    assert (by_product[0], by_product[best_seller], by_product[100]) == (
        "1,2",
        "0,1",
        "19",
    )


def test_purchase_chains_count_transitions_between_huge_orders(spark):
    """Each of three customers buys the whole catalogue, and one does so twice in a row."""
    baskets = [(1, 1), (1, 2), (2, 3), (3, 5)]
    huge_orders = make_df(spark, "cuscode long, ordercode long", baskets).selectExpr(
        "*", f"explode(sequence(1L, {HUGE_ORDER_SIZE})) as wareskucode"
    )
    purchases = huge_orders.union(
        make_df(spark, huge_orders.schema, [(2, 4, 77), (3, 6, 77)])
    )
    chains = purchase_chains(
        purchases.selectExpr("*", "timestamp_ntz'2024-06-01' as createdate")
    )
    assert_same_rows(
        chains, [(f"{first},77", 2, 3) for first in range(1, HUGE_ORDER_SIZE + 1)]
    )
