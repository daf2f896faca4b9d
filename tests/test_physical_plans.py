"""Test the physical plan properties that the daily jobs rely on at scale."""

import re

import pytest

from nextbuy.functions.times import parse_day_range, timestamp_ntz_literal
from nextbuy.jobs.candidate_log import build_candidate_batch
from nextbuy.operators.audits import missed_buyers
from nextbuy.operators.graph import pagerank
from nextbuy.operators.list_variants import build_last_visit_lists
from nextbuy.operators.purchases import final_purchases
from nextbuy.operators.ranking import recommend
from nextbuy.operators.serving import merge_lists
from nextbuy.sources import scratch
from tests.plans import get_executed_plan


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_ranking_uses_one_pruned_scan_and_two_shuffles(odd_shop):
    plan = get_executed_plan(
        recommend(odd_shop.log_days(*parse_day_range("2024-06-17", "2024-06-30")))
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(updatedate.*LessThan\(updatedate", plan
    )
    assert re.search(r"WindowGroupLimit .*, 30, Partial", plan)
    assert "name" not in re.search(r"ReadSchema: .*", plan)[0]


def test_candidate_generation_pushes_down_filters_and_does_not_force_broadcast(
    odd_shop,
):
    purchases_plan = get_executed_plan(odd_shop.purchases("2024-06-30", "2024-07-01"))
    plan = purchases_plan + get_executed_plan(
        build_candidate_batch(odd_shop, "2024-07-01 02:00:00")
    )
    (scan,) = re.findall(r"FileScan .*shop_orders.*", plan)
    assert "GreaterThanOrEqual(createdate" in scan and "In(ordersource" in scan
    assert "GreaterThan(amt" in plan
    assert re.search(r"WindowGroupLimit .*, 20, Partial", plan)
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_daily_purchases_push_ordercode_bound_to_order_lines_scan(odd_shop):
    plan = get_executed_plan(odd_shop.purchases("2024-06-30", "2024-07-01"))
    assert re.search(r"FileScan .*order_lines.*GreaterThanOrEqual\(ordercode", plan)


def test_last_visit_lists_prune_product_name_columns(odd_shop):
    plan = get_executed_plan(
        build_last_visit_lists(odd_shop.purchases(), odd_shop.table("item_model"))
    )
    assert "warename" not in plan and "nextproductname" not in plan


@pytest.mark.parametrize(
    "operator", ["final_purchases", "missed_buyers", "merge_lists"]
)
def test_large_inputs_are_evaluated_once(odd_shop, operator):
    counters = []

    def with_row_counter(df):
        accumulator = odd_shop.spark.sparkContext.accumulator(0)
        counters.append((accumulator, df.count()))

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    purchases = odd_shop.purchases()
    log = odd_shop.table("candidate_log")
    if operator == "final_purchases":
        result = final_purchases(with_row_counter(purchases))
    elif operator == "missed_buyers":
        result = missed_buyers(
            with_row_counter(purchases),
            with_row_counter(log),
            odd_shop.table("item_model"),
        )
    else:
        lists = with_row_counter(recommend(log))
        result = merge_lists(
            odd_shop.table("user_recs"), lists, timestamp_ntz_literal("2024-07-01")
        )
    assert result.collect() and all(
        accumulator.value == row_count for accumulator, row_count in counters
    )


def test_pagerank_retains_bounded_number_of_scratch_tables(
    odd_shop, tmp_path, monkeypatch
):
    table_counts = []

    def shared_folder_spy(spark):
        table_counts.append(len(list(tmp_path.glob("*/step-*"))))
        return str(tmp_path)

    monkeypatch.setattr(scratch, "shared_folder", shared_folder_spy)
    assert pagerank(odd_shop.table("item_model"), iterations=8).count() > 0
    assert len(table_counts) == 10 and max(table_counts) == 3
