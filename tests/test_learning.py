"""Test model quality on held-out data, and that held-out data does not leak into training."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from nextbuy.functions.times import in_time_range
from nextbuy.learning.classifier import (
    compute_roc_auc,
    fit_and_save,
    load_probability_expression,
)
from nextbuy.learning.factors import NonNegativeALS
from nextbuy.learning.repeat_purchase import (
    build_customer_features,
    train_repeat_purchase_model,
)
from nextbuy.learning.reranker import FEATURES, build_labelled_examples
from nextbuy.learning.tastes import (
    POPULARITY_BONUS,
    REPEAT_BONUS,
    LatentFactorModel,
    train_latent_factor_model,
)
from nextbuy.plans import sql
from nextbuy.sources.shop import Shop
from tests.builders import make_df, make_log_row
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.plans import rows_moved

CUTOFF = "2024-06-17"


@pytest.fixture
def shop(spark, data_root):
    return Shop(spark, str(data_root / "sf0.01"))


def roc_auc(examples):
    negatives = sorted(score for label, score in examples if not label)
    negatives_below = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for y, s in examples
        if y
    ]
    return mean(negatives_below) / len(negatives)


def group_lists_by_owner(entries_df):
    lists = defaultdict(list)
    for owner, *entry in sorted(entries_df.collect()):
        lists[owner].append(entry)
    return {owner: list(zip(*rows)) for owner, rows in lists.items()}


def test_reranker_features_are_finite_and_do_not_leak_future_data(odd_shop):
    log = odd_shop.table("candidate_log")
    purchases = odd_shop.purchases()
    run_date = "2024-06-24"
    up_to_run = in_time_range("updatedate", end=f"{run_date} 00:00:01")
    with_future = build_labelled_examples(log, purchases, 3).filter(up_to_run)
    past_purchases = purchases.filter(in_time_range("createdate", end=run_date))
    past_only = (
        build_labelled_examples(log.filter(up_to_run), past_purchases, 3)
        .drop("bought")
        .collect()
    )
    assert_same_rows(with_future.drop("bought"), past_only)
    assert past_only and all(
        math.isfinite(row[name]) for row in past_only for name in FEATURES
    )


def test_repeat_purchase_model_has_high_auc_and_is_calibrated(shop, tmp_path):
    predictions = train_repeat_purchase_model(
        shop.purchases(), str(tmp_path), CUTOFF
    ).predictions
    labels_sql = f"""WITH {sql.PURCHASES_CTE}
        SELECT cuscode, count(DISTINCT ordercode) FILTER (createdate < '{CUTOFF}') AS past_orders,
               bool_or({sql.between("createdate", CUTOFF, "2024-07-01")}) AS bought_again
        FROM identified GROUP BY cuscode HAVING past_orders > 0"""
    assert_matches_sql(predictions.drop("probability"), labels_sql, shop.folder)

    examples = predictions.select("bought_again", "probability").collect()
    assert roc_auc(examples) > 0.8
    assert abs(mean(label - probability for label, probability in examples)) < 0.1


def test_repeat_purchase_features_do_not_leak_future_data(odd_shop):
    purchases = odd_shop.purchases()
    cutoff_and_horizon = (datetime(2024, 6, 17), timedelta(days=14))
    past_only = build_customer_features(
        purchases.filter(in_time_range("createdate", end=CUTOFF)), *cutoff_and_horizon
    )
    with_future = build_customer_features(purchases, *cutoff_and_horizon)
    assert_same_rows(with_future.drop("bought_again"), past_only.drop("bought_again"))


def test_latent_factor_lists_are_personalized_and_beat_best_seller_baseline(
    shop, tmp_path
):
    result = train_latent_factor_model(shop.purchases(), str(tmp_path), CUTOFF)
    lists = group_lists_by_owner(result.predictions)
    for positions, products, scores in lists.values():
        assert positions == tuple(range(1, 31)) and len(set(products)) == 30
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)

    query = f"WITH {sql.PURCHASES_CTE} SELECT cuscode, list(DISTINCT wareskucode) FROM identified"
    train, holdout = (
        dict(
            run_sql(
                f"{query} WHERE createdate {comparison} '{CUTOFF}' GROUP BY ALL",
                shop.folder,
            )
        )
        for comparison in ("<", ">=")
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = set(
        sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))[:30]
    )
    recommended = {
        customer: frozenset(columns[1]) for customer, columns in lists.items()
    }
    assert recommended.keys() == train.keys()
    assert max(Counter(recommended.values()).values()) < len(recommended) / 10

    returning = train.keys() & holdout.keys()
    hit_rate = mean(
        not recommended[customer].isdisjoint(holdout[customer])
        for customer in returning
    )
    baseline_hit_rate = mean(
        not best_sellers.isdisjoint(holdout[customer]) for customer in returning
    )
    assert hit_rate > 1.1 * baseline_hit_rate
    expected = {
        "customers": len(returning),
        "hit_rate": hit_rate,
        "best_seller_hit_rate": baseline_hit_rate,
    }
    assert result.quality == pytest.approx(expected)

    model = LatentFactorModel.load(shop.spark, str(tmp_path / "model"))
    product_ids, product_factors, popularity = map(
        np.array, zip(*sorted(model.products.collect()))
    )
    for customer, customer_factors in model.customers.collect():
        scores = product_factors @ customer_factors + POPULARITY_BONUS * np.sqrt(
            popularity
        )
        scores = (scores + REPEAT_BONUS * np.isin(product_ids, train[customer])).round(
            12
        )
        assert lists[customer][1] == tuple(
            product_ids[np.argsort(-scores, kind="stable")[:30]]
        )


def test_recommends_all_products_when_catalogue_is_smaller_than_list_size(
    odd_shop, tmp_path
):
    purchases = odd_shop.purchases().filter("wareskucode not between 10 and 1000")
    lists = group_lists_by_owner(
        train_latent_factor_model(purchases, str(tmp_path), CUTOFF).predictions
    )
    catalogue = {-2, *range(10), 2**63 - 1}
    assert lists and all(
        sorted(columns[1]) == sorted(catalogue) for columns in lists.values()
    )


def test_als_recovers_block_structure_regardless_of_sharding_and_partitioning(
    spark, configure
):
    cells = [
        (row, column) for row in range(40) for column in range(row % 2, 20 - row % 5, 2)
    ]
    cells = make_df(spark, "row long, column long", cells)

    def fit(cells_per_shard):
        factors = NonNegativeALS(4, iterations=3, cells_per_shard=cells_per_shard).fit(
            cells
        )
        return [
            np.array([vector for _, vector in sorted(factor_df.collect())])
            for factor_df in factors
        ]

    row_factors, column_factors = fit(1000)
    affinity = row_factors @ column_factors.T
    assert affinity[::2, ::2].min() > affinity[::2, 1::2].max()
    configure({"spark.sql.shuffle.partitions": "5"})
    assert np.allclose(
        np.vstack(fit(8)), np.vstack([row_factors, column_factors]), atol=1e-6
    )


def test_single_class_data_fits_model_with_undefined_auc(spark, tmp_path):
    examples = make_df(spark, "x double, y boolean", [(1.0, False), (2.0, False)])
    fit_and_save(examples, ["x"], "y", str(tmp_path / "model"))
    probability = load_probability_expression(["x"], str(tmp_path / "model"))
    assert all(0 <= row[0] < 0.5 for row in examples.select(probability).collect())
    assert compute_roc_auc(examples, "y", auc=probability) == {"auc": None}


def test_roc_auc_counts_ties_as_half(spark):
    examples = make_df(
        spark, "x double, y boolean", [(1.0, False), (2.0, False), (2.0, True)]
    )
    aucs = compute_roc_auc(examples, "y", up=col("x"), down=-col("x"))
    assert aucs == {"up": 0.75, "down": 0.25}


def test_labelled_examples_have_bounded_shuffle_volume(
    spark, make_shop, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log = [
        make_log_row(n // 50, "2024-06-02 02:00:00", n % 50, 0.5) for n in range(2500)
    ]
    shop = make_shop(
        candidate_log=log,
        shop_orders=[(day, 7, f"2024-06-0{day}", 1, 1, 5) for day in (1, 2, 3)],
        order_lines=[(1, 3, 1, 1), (2, 4, 1, 1), (3, 3, 1, 1)],
        products=[(3, ""), (4, "")],
    )
    with rows_moved(spark, tmp_path / "events") as row_counts:
        examples = build_labelled_examples(
            shop.table("candidate_log"), shop.purchases(), 3
        ).collect()
    (hit,) = [row for row in examples if row.bought or row.bought_before]
    assert (hit.cuscode, hit.nextproductid, hit.bought, hit.bought_before) == (
        7,
        3,
        True,
        1,
    )
    assert len(examples) == len(log) and row_counts["shuffled"] < 4 * len(log)
