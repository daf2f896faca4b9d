"""Conversion attribution: match suggestions to purchases within an attribution window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    unix_date,
)

from nextbuy.functions.times import to_day
from nextbuy.operators.skew import skew_join

SUGGESTION_KEYS = ("cuscode", "updatedate", "nextproductid")


def get_distinct_suggestions(log: DataFrame) -> DataFrame:
    """Deduplicate suggestions by customer, run and product, dropping null customers and products."""
    valid_rows = log.filter("cuscode is not null and nextproductid is not null")
    return valid_rows.select(*SUGGESTION_KEYS).distinct()


def find_conversions(
    suggestions: DataFrame, purchases: DataFrame, days: int
) -> DataFrame:
    """Return suggestions purchased within `days`, with their `first_purchase` and `order_count`.

    The range join is bucketed into intervals of `days`. A purchase can only convert suggestions in
    the same or the previous bucket, which avoids comparing a frequent customer's entire purchase
    history with all of their batches.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(to_day(time_col)) / days)

    bucketed_purchases = purchases.select(
        "cuscode",
        col("wareskucode").alias("nextproductid"),
        "createdate",
        "ordercode",
        explode(array(time_bucket("createdate") - 1, time_bucket("createdate"))).alias(
            "block"
        ),
    )
    bucketed_suggestions = suggestions.select(
        *SUGGESTION_KEYS, time_bucket("updatedate").alias("block")
    )
    purchased_at = col("createdate")
    suggested_at = col("updatedate")
    in_window = (purchased_at >= suggested_at) & (
        purchased_at < suggested_at + lit(timedelta(days=days))
    )
    return (
        skew_join(
            bucketed_suggestions,
            bucketed_purchases,
            ["cuscode", "nextproductid", "block"],
        )
        .filter(in_window)
        .groupBy(*SUGGESTION_KEYS)
        .agg(
            F.min("createdate").alias("first_purchase"),
            count_distinct("ordercode").alias("order_count"),
        )
    )
