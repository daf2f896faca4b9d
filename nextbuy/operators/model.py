"""Training and incremental updates for the next-purchase model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from nextbuy.functions.times import ONE_DAY, in_time_range
from nextbuy.operators.baskets import BASKET, BASKET_ORDER, PAIR, History, basket_items
from nextbuy.operators.skew import skew_join
from nextbuy.schemas import ITEM_MODEL
from nextbuy.sources.scratch import materialize


def count_transitions(history: History) -> DataFrame:
    """Count, per product pair, how often the second product was in the basket after the first."""
    return history.transitions().groupBy(*PAIR).agg(count("*").alias("frequency"))


def build_transition_model(history: History) -> DataFrame:
    """Compute the model's transition statistics, without product names.

    `producttotalorder` counts a product's baskets and `notlastnum` those that have a next basket.
    `tgoods` is the fraction of these next baskets that contain the next product.
    """
    support = (
        skew_join(history.items, history.steps, BASKET, "left")
        .groupBy("wareskucode")
        .agg(
            count("*").alias("producttotalorder"),
            count("next_ordercode").alias("notlastnum"),
        )
    )
    model = skew_join(count_transitions(history), support, ["wareskucode"])
    return model.withColumn("tgoods", col("frequency") / col("notlastnum"))


def train_next_purchase_model(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Train a model from the order history and return it in the schema that the daily job reads."""
    product_names = products.select("wareskucode", "warename").toDF(
        "nextproductid", "nextproductname"
    )
    model = build_transition_model(History.of(purchases))
    return skew_join(model, product_names, ["nextproductid"]).select(ITEM_MODEL.names)


def count_transitions_for_day(purchases: DataFrame, day: date) -> DataFrame:
    """Count the transitions that end on `day`, regardless of when they start.

    From the earlier history, only the last basket of each of that day's customers is sequenced.
    """
    next_day = day + ONE_DAY
    items = materialize(
        basket_items(purchases.filter(in_time_range("createdate", end=next_day)))
    )
    is_on_day = in_time_range("createdate", day, next_day)
    previous_baskets = (
        items.groupBy("cuscode")
        .agg(
            F.max(when(~is_on_day, struct(*BASKET_ORDER))).alias("basket"),
            bool_or(is_on_day).alias("bought_on_day"),
        )
        .filter("bought_on_day")
        .select("cuscode", "basket.*")
    )
    relevant_items = items.filter(is_on_day).unionByName(
        skew_join(items, previous_baskets, BASKET, "left_semi")
    )
    return count_transitions(History.of(relevant_items))


def merge_transition_counts(stored: DataFrame, observed: DataFrame) -> DataFrame:
    """Add observed pair counts to stored ones, reporting `added` and the `change_kind`.

    Duplicate stored pairs are deduplicated by keeping the highest frequency.
    """
    existing = stored.filter(
        "wareskucode is not null and nextproductid is not null"
    ).select(*PAIR, "frequency", lit(True).alias("was_stored"))
    increments = observed.select(*PAIR, col("frequency").alias("added"))
    merged = (
        existing.unionByName(increments, allowMissingColumns=True)
        .groupBy(*PAIR)
        .agg(
            zeroifnull(F.max("frequency")).alias("stored"),
            zeroifnull(F.sum("added")).alias("added"),
            bool_or("was_stored").alias("was_stored"),
        )
    )
    change_kind = (
        when(isnull("was_stored"), "insert")
        .when(col("added") > 0, "update")
        .otherwise("keep")
    )
    frequency = col("stored") + col("added")
    return merged.select(
        *PAIR, frequency.alias("frequency"), "added", change_kind.alias("change_kind")
    )
