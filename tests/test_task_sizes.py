"""Test that jobs defer the fan-out from purchases to candidates and keep task sizes bounded."""

import random

import pytest

from nextbuy.operators import visits
from nextbuy.plans import ranking, streams
from tests.compare import assert_matches_sql
from tests.plans import rows_moved


@pytest.fixture
def busy_shop(make_shop):
    """Build a shop where 200 customers buy three products (20 neighbours each) on the same day."""
    rng, products = random.Random(1), range(50)
    pairs = [(a, b) for a in products for b in rng.sample(range(500), 20)]
    return make_shop(
        shop_orders=[(n, n, "2024-06-01", 1, 1, 5) for n in range(200)],
        order_lines=[
            (n, code, 1, 1) for n in range(200) for code in rng.sample(products, 3)
        ],
        products=[(code, "") for code in products],
        item_model=[(a, 500, 1, b, "", 1, rng.random()) for a, b in pairs],
    )


def test_daily_candidates_shuffle_fewer_rows_than_they_output(
    spark, busy_shop, tmp_path
):
    with rows_moved(spark, tmp_path / "events") as metrics:
        result_df = streams.stream_daily_candidates(spark, busy_shop.folder)
    row_count = assert_matches_sql(
        result_df, streams.STREAM_DAILY_CANDIDATES_SQL, busy_shop.folder
    )
    assert metrics["shuffled"] < row_count


def test_large_visits_are_merged_across_partitions(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(visits, "LARGE_VISIT", 1)
    monkeypatch.setattr(visits, "CANDIDATES_PER_TASK", 400)
    result_df = streams.stream_daily_candidates(spark, odd_shop.folder)
    assert (
        assert_matches_sql(
            result_df, streams.STREAM_DAILY_CANDIDATES_SQL, odd_shop.folder
        )
        > 0
    )


def test_streamed_lists_are_ranked_in_small_tasks(
    spark, busy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(visits, "CANDIDATES_PER_TASK", 1000)
    with rows_moved(spark, tmp_path / "events") as metrics:
        lists_df = streams.stream_lists_from_orders(spark, busy_shop.folder)
    assert (
        assert_matches_sql(
            lists_df, streams.STREAM_LISTS_FROM_ORDERS_SQL, busy_shop.folder
        )
        == 200
    )
    assert metrics["busiest"] < 2000


def test_full_history_lists_are_ranked_in_small_tasks(
    spark, busy_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(visits, "CANDIDATES_PER_TASK", 1000)
    monkeypatch.setattr(visits, "LARGE_VISIT", 2)
    with rows_moved(spark, tmp_path / "events") as metrics:
        lists_df = ranking.recommend_from_full_history(spark, busy_shop.folder)
        row_count = assert_matches_sql(
            lists_df, ranking.RECOMMEND_FROM_FULL_HISTORY_SQL, busy_shop.folder
        )
    assert row_count == 200 and metrics["busiest"] < 2000
