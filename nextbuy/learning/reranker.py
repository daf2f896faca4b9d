"""Reranker that predicts conversion of logged candidates, as an alternative to the heuristic weight."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    lit,
    struct,
    zeroifnull,
)

from nextbuy.functions.scores import max_weight
from nextbuy.functions.times import TimeLike, as_time, to_day, in_time_range
from nextbuy.learning.classifier import (
    compute_roc_auc,
    fit_and_save,
    load_probability_expression,
)
from nextbuy.learning.outcome import Outcome, report
from nextbuy.operators.baskets import basket_items
from nextbuy.operators.conversions import SUGGESTION_KEYS, find_conversions
from nextbuy.operators.ranking import add_weight
from nextbuy.operators.skew import compute_block_count, flag_presence, skew_join
from nextbuy.sources.scratch import materialize

# SQL expression for each feature, over the columns from `_describe` and the prior sales counts.
# Null and out-of-range values are clamped.
FEATURES = {
    "weight_root": "sqrt(least(greatest(weight, 0), 1))",
    "score_root": "sqrt(least(greatest(tgoods, 0), 1))",
    "weight_unknown": "double(weight is null)",
    "log_frequency": "log1p(greatest(frequency, 0))",
    "corroborated": "double(several_sources)",
    "just_bought": "double(suggests_itself)",
    "log_customer_lines": "log1p(customer_lines)",
    "log_product_lines": "log1p(product_lines)",
    "log_own_lines": "log1p(own_lines)",
    "bought_before": "double(own_lines > 0)",
}

LOG_ROWS_PER_TASK = 600_000

_PAIR_KEYS = ["cuscode", "nextproductid"]


def train_reranker(
    log: DataFrame, purchases: DataFrame, location: str, cutoff: TimeLike, days: int = 3
) -> Outcome:
    """Train on suggestions before `cutoff` to predict whether a suggestion converts within `days`.

    Predictions start `days` after the cutoff, when the last training label is known.
    """
    examples_df = materialize(build_labelled_examples(log, purchases, days))
    model_path = f"{location}/model"
    feature_cols = list(FEATURES)
    fit_and_save(
        examples_df.filter(in_time_range("updatedate", end=cutoff)),
        feature_cols,
        "bought",
        model_path,
    )

    holdout_df = examples_df.filter(
        in_time_range("updatedate", as_time(cutoff) + timedelta(days=days))
    )
    probability = load_probability_expression(feature_cols, model_path).alias(
        "probability"
    )
    scored_df = holdout_df.select(*SUGGESTION_KEYS, "bought", probability, "weight")
    # Recommendation lists rank null weights first, so evaluate the heuristic baseline the same way.
    baseline_score = coalesce("weight", lit(float("inf")))
    metrics = compute_roc_auc(
        scored_df, "bought", auc=col("probability"), weight_auc=baseline_score
    )
    return report(scored_df.drop("weight"), location, **metrics)


def build_labelled_examples(
    log: DataFrame, purchases: DataFrame, days: int
) -> DataFrame:
    """Return one row per suggestion with its heuristic `weight`, `FEATURES` and `bought` label."""
    items_df = materialize(basket_items(purchases))
    sales_df = items_df.select(
        "cuscode",
        col("wareskucode").alias("nextproductid"),
        to_day("createdate").alias("day"),
    )
    log = add_weight(log.dropna(subset=list(SUGGESTION_KEYS))).withColumn(
        "day", to_day("updatedate")
    )

    def add_prior_sales(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return skew_join(
            df,
            materialize(_count_prior_sales(sales_df, log, [key], output_col)),
            [key, "day"],
        )

    # Partition by (customer, product) so one shuffle serves both the log aggregation and the history join.
    num_partitions = compute_block_count(
        log.sparkSession, log.count(), LOG_ROWS_PER_TASK
    )
    suggestions_df = _describe(
        add_prior_sales(log, "cuscode", "customer_lines").repartition(
            num_partitions, *_PAIR_KEYS
        )
    )
    daily_df = (
        sales_df.repartition(num_partitions, *_PAIR_KEYS)
        .groupBy(*_PAIR_KEYS, "day")
        .agg(count("*").alias("lines"))
    )
    history_df = daily_df.groupBy(_PAIR_KEYS).agg(
        collect_list(struct("day", "lines")).alias("history")
    )
    own_lines_sql = (
        "aggregate(history, 0L, (n, sold) -> n + if(sold.day < day, sold.lines, 0))"
    )
    sold_soon_sql = (
        f"exists(history, sold -> datediff(sold.day, day) between 0 and {days})"
    )
    examples_df = suggestions_df.join(history_df, _PAIR_KEYS, "left").selectExpr(
        *suggestions_df.columns,
        f"coalesce({own_lines_sql}, 0) as own_lines",
        f"coalesce({sold_soon_sql}, false) as sold_soon",
    )
    examples_df = materialize(
        add_prior_sales(examples_df, "nextproductid", "product_lines")
    )

    maybe_converted_df = examples_df.filter("sold_soon")
    converted_df = find_conversions(maybe_converted_df, items_df, days).select(
        *SUGGESTION_KEYS
    )
    negatives_df = examples_df.filter("not sold_soon").withColumn("bought", lit(False))
    labelled_df = flag_presence(
        maybe_converted_df, converted_df, SUGGESTION_KEYS, "bought"
    ).unionByName(negatives_df)
    features = (expr(sql).alias(name) for name, sql in FEATURES.items())
    return labelled_df.select(*SUGGESTION_KEYS, "bought", "weight", *features)


def _describe(log: DataFrame) -> DataFrame:
    return log.groupBy(*SUGGESTION_KEYS, "day", "customer_lines").agg(
        max_weight().alias("weight"),
        F.max("tgoods").alias("tgoods"),
        F.max("frequency").alias("frequency"),
        (F.min("wareskucode") != F.max("wareskucode")).alias("several_sources"),
        bool_or(col("wareskucode") == col("nextproductid")).alias("suggests_itself"),
    )


def _count_prior_sales(
    sales_df: DataFrame, query_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count sales for each key and day in `query_df`, using only earlier days to avoid data leakage."""
    timeline_df = (
        sales_df.select(*keys, "day", lit(True).alias("is_sale"))
        .union(query_df.select(*keys, "day", lit(False)))
        .groupBy(*keys, "day")
        .agg(count_if("is_sale").alias("sales"), every("is_sale").alias("unasked"))
    )
    # Each window partition has at most one row per calendar day, even for hot keys.
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = timeline_df.withColumn(
        output_col, zeroifnull(F.sum("sales").over(prior_days_window))
    )
    return counts_df.filter("not unasked").select(*keys, "day", output_col)
