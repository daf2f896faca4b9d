"""Repeat purchase model: predicts the probability that a customer orders again soon."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_distinct, log1p, when

from nextbuy.functions.times import (
    TimeLike,
    as_time,
    seconds_between,
    timestamp_ntz_literal,
    in_time_range,
)
from nextbuy.learning.classifier import (
    compute_roc_auc,
    fit_and_save,
    load_probability_expression,
)
from nextbuy.learning.outcome import Outcome, report
from nextbuy.operators.baskets import BASKET
from nextbuy.operators.purchases import filter_identified_purchases
from nextbuy.sources.scratch import materialize, materialize_and_measure

# Half-lives in days for exponentially decayed order counts. Unlike raw totals over a growing
# history, decayed counts are comparable between the training cutoff and the later scoring cutoff.
HALF_LIVES = (7, 21, 63)
FEATURES = ("log_days_silent", *(f"log_orders_{days}" for days in HALF_LIVES))


def train_repeat_purchase_model(
    purchases: DataFrame, location: str, cutoff: TimeLike, days: int = 14
) -> Outcome:
    """Train a model and predict whether each customer known at `cutoff` orders within `days` of it.

    Training examples are built as of `days` before the cutoff, so no data from the cutoff onward leaks in.
    """
    cutoff = as_time(cutoff)
    horizon = timedelta(days=days)
    orders_df = materialize(
        filter_identified_purchases(purchases).select(*BASKET).distinct()
    )
    model_path = f"{location}/model"
    fit_and_save(
        build_customer_features(orders_df, cutoff - horizon, horizon),
        FEATURES,
        "bought_again",
        model_path,
    )

    probability = load_probability_expression(FEATURES, model_path).alias("probability")
    holdout_df = build_customer_features(orders_df, cutoff, horizon)
    scored_df, metrics = materialize_and_measure(
        holdout_df.select("cuscode", "past_orders", "bought_again", probability),
        customers=count("*"),
        true_share=avg(col("bought_again").cast("double")),
        mean_probability=avg("probability"),
    )
    auc_metrics = compute_roc_auc(scored_df, "bought_again", auc=col("probability"))
    return report(scored_df, location, **metrics, **auc_metrics)


def build_customer_features(
    orders_df: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Return `FEATURES`, `past_orders` and `bought_again` for each customer with an order before `as_of`."""
    is_past = in_time_range("createdate", end=as_of)
    age_days = when(
        is_past,
        seconds_between(col("createdate"), timestamp_ntz_literal(as_of)) / 86_400,
    )
    decayed_counts = (
        log1p(F.sum(F.pow(0.5, age_days / days))).alias(f"log_orders_{days}")
        for days in HALF_LIVES
    )
    return (
        orders_df.groupBy("cuscode")
        .agg(
            count_distinct(when(is_past, col("ordercode"))).alias("past_orders"),
            bool_or(in_time_range("createdate", as_of, as_of + horizon)).alias(
                "bought_again"
            ),
            log1p(F.min(age_days)).alias("log_days_silent"),
            *decayed_counts,
        )
        .filter("past_orders > 0")
    )
