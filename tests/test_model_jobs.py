"""Test the model build, incremental merge and validation jobs, and downstream use of built models."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from nextbuy.jobs import model as jobs
from nextbuy.jobs.candidate_log import generate_candidates
from nextbuy.operators.carts import lookup_lists
from nextbuy.schemas import SchemaError
from nextbuy.sources.stored import StoredTable
from tests.compare import assert_same_rows

PAIR_COUNT_COLUMNS = ("wareskucode", "nextproductid", "frequency")


@pytest.fixture
def shop(make_shop):
    baskets = {1: [10], 2: [20], 3: [10], 4: [20, 30]}
    return make_shop(
        shop_orders=[(day, 1, f"2024-06-0{day} 12:00:00", 1, 1, 5) for day in baskets],
        order_lines=[
            (day, item, 1, 1) for day, items in baskets.items() for item in items
        ],
        products=[(10, "kettle"), (20, "teapot"), (30, "cup")],
        item_model=[(10, 9, 9, 20, "teapot", 5, 0.5), (10, 9, 9, 99, "gone", 0, 0.5)],
    )


def test_candidate_generation_reads_built_model(shop, tmp_path):
    model = jobs.build_model(shop, str(tmp_path / "model"))
    expected = [(10, 2, 2, 20, "teapot", 2, 1.0), (10, 2, 2, 30, "cup", 1, 0.5)]
    assert_same_rows(model, [*expected, (20, 2, 1, 10, "kettle", 1, 1.0)])

    shop = replace(shop, locations={"item_model": tmp_path / "model"})
    batch = generate_candidates(shop, str(tmp_path / "log"), "2024-06-04 02:00:00")
    assert_same_rows(batch.select("nextproductid"), [(20,), (30,)])


def test_lookup_reads_built_bought_together_lists(shop, tmp_path):
    jobs.build_bought_together(shop, str(tmp_path))
    table = replace(shop, locations={"bought_together": tmp_path}).table(
        "bought_together"
    )
    assert_same_rows(lookup_lists(table, 20), [(1, 20, "30")])


def test_merge_day_accumulates_counts_and_is_idempotent(shop, tmp_path):
    for day in ("2024-06-02", "2024-06-04", "2024-06-02"):
        counts = jobs.merge_day(shop, str(tmp_path), day)
    assert_same_rows(
        counts.select(*PAIR_COUNT_COLUMNS), [(10, 20, 7), (10, 30, 1), (10, 99, 0)]
    )


def test_validation_stores_invalid_rows_with_violated_rules(shop, tmp_path):
    jobs.validate_model(shop, str(tmp_path))
    failures = (
        StoredTable(shop.spark, str(tmp_path))
        .read()
        .select("nextproductid", "broken_rules")
    )
    assert_same_rows(failures, [(99, ["count_order", "unknown_product"])])


def test_validation_rejects_missing_or_mistyped_columns(shop, tmp_path):
    model = shop.table("item_model").drop("frequency")
    model.withColumn("tgoods", lit("high")).write.parquet(str(tmp_path / "model"))
    shop = replace(shop, locations={"item_model": tmp_path / "model"})
    with pytest.raises(SchemaError, match="frequency .* missing; tgoods .* string"):
        jobs.validate_model(shop, str(tmp_path / "failures"))
