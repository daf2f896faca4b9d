"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from nextbuy.jobs.reach import estimate_reach, build_daily_sketches
from nextbuy.operators.similarity import find_similar_products
from nextbuy.operators.sketches import (
    build_daily_reach_sketches,
    find_frequent_transitions,
    reach_from_sketches,
)
from nextbuy.plans import estimates, sql
from nextbuy.schemas import ITEM_MODEL
from nextbuy.sources.shop import Shop
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


def test_date_range_reach_is_computed_from_stored_sketches(odd_shop, tmp_path):
    date_range = ("2024-06-20", "2024-06-27")
    build_daily_sketches(odd_shop, str(tmp_path))
    build_daily_sketches(odd_shop, str(tmp_path), *date_range)
    # Sketches are exact at a cardinality of a few dozen customers.
    exact_query = f"""
        SELECT nextproductid, count(DISTINCT updatedate::DATE) AS run_days,
               count(DISTINCT cuscode) AS reach
        FROM candidate_log WHERE cuscode IS NOT NULL AND nextproductid IS NOT NULL
         AND {sql.between("updatedate", *date_range)} GROUP BY ALL"""
    estimated_df = estimate_reach(odd_shop.spark, str(tmp_path), *date_range)
    assert assert_matches_sql(estimated_df, exact_query, odd_shop.folder) > 0


def test_high_cardinality_reach_is_accurate_with_bounded_sketch_size(spark):
    log_df = spark.range(300_000).selectExpr(
        "id % 100000 as cuscode",
        "1L as nextproductid",
        "date'2024-06-01' + int(id % 7) updatedate",
    )
    sketches_df = build_daily_reach_sketches(log_df)
    assert sketches_df.selectExpr("max(length(customers))").first()[0] < 17 * 1024
    assert reach_from_sketches(sketches_df).first().reach == pytest.approx(
        100_000, rel=0.03
    )


@pytest.mark.parametrize("shop", ["odd", "sf0.1"])
def test_weight_quantiles_are_within_rank_error_bound(spark, odd_shop, data_root, shop):
    data_dir = odd_shop.folder if shop == "odd" else str(data_root / shop)
    query = f"""SELECT updatedate, list_sort(list({sql.weight_expr()}))
                FROM candidate_log WHERE isfinite(tgoods) GROUP BY ALL"""
    weights = dict(run_sql(query, data_dir))
    rows = estimates.approx_weight_quantiles(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 6 * len(weights)
    for run_time, percentile, count, weight in rows:
        min_rank = bisect_left(weights[run_time], weight) + 1
        max_rank = bisect_right(weights[run_time], weight)
        tolerance = count / 1000 + 1
        assert count == len(weights[run_time]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize(
    "shop, one_in", [("odd", 300), ("odd", 5000), ("sf0.01", 1000)]
)
def test_frequent_transitions_have_no_false_negatives(
    spark, odd_shop, data_root, shop, one_in
):
    shop = odd_shop if shop == "odd" else Shop(spark, str(data_root / shop))
    query = f"WITH {sql.BASKETS_CTE} SELECT (wareskucode, nextproductid), count(*) FROM transitions"
    exact_counts = dict(run_sql(f"{query} GROUP BY ALL", shop.folder))
    total = sum(exact_counts.values())
    rows = find_frequent_transitions(shop.purchases(), one_in).collect()

    estimated_counts = {row[:2]: row.estimated_frequency for row in rows}
    assert len(estimated_counts) == len(rows) and {
        row.total_transitions for row in rows
    } == {total}
    assert estimated_counts.keys() >= {
        pair for pair, count in exact_counts.items() if count * one_in >= total
    }
    for pair, estimate in estimated_counts.items():
        assert exact_counts[pair] * 2 * one_in >= total
        assert 0 <= exact_counts[pair] - estimate <= total / one_in / 4


def test_finds_all_similar_products_at_or_above_threshold(spark, many_partitions):
    item_sets = {
        start * 100 + size: set(range(start, start + size))
        for start in range(12)
        for size in (4, 5, 6, 10, 12, 90)
    }
    item_sets |= {-1: item_sets[5], -2: item_sets[5], -3: item_sets[190]}
    rows = [
        {"wareskucode": key, "nextproductid": item}
        for key in item_sets
        for item in item_sets[key]
    ]
    eligible_products = [key for key in item_sets if len(item_sets[key]) >= 5]
    expected = [
        (a, b, similarity)
        for a in eligible_products
        for b in eligible_products
        if a < b
        and (
            similarity := len(item_sets[a] & item_sets[b])
            / len(item_sets[a] | item_sets[b])
        )
        >= 0.5
    ]
    assert_same_rows(
        find_similar_products(make_df(spark, ITEM_MODEL, rows * 2)), expected
    )
