"""Jobs that build, validate and incrementally update the two product models."""

from pyspark.sql import DataFrame

from nextbuy.functions.times import ONE_DAY, TimeLike, as_day, in_time_range
from nextbuy.operators.cooccurrence import rank_bought_together
from nextbuy.operators.model import (
    merge_transition_counts,
    train_next_purchase_model,
    count_transitions_for_day,
)
from nextbuy.operators.model_rules import validate_model_rows, summarize_rule_violations
from nextbuy.operators.skew import semi_join
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, store

MERGED_DAYS_METADATA_KEY = "merged_days"


def build_model(shop: Shop, location: str) -> DataFrame:
    """Train a model on the order history and write it to `location` for use as `item_model`."""
    return store(
        train_next_purchase_model(shop.purchases(), shop.table("products")), location
    )


def build_bought_together(shop: Shop, location: str) -> DataFrame:
    """Write order co-occurrence lists to `location` for use as `bought_together`."""
    return store(rank_bought_together(shop.order_contents()), location)


def merge_day(shop: Shop, counts_location: str, day: TimeLike) -> DataFrame:
    """Merge one order day's transitions into the stored pair counts and return the counts.

    The counts are initialized from `item_model`. Idempotent: a day already merged is skipped.
    """
    day = as_day(day)
    counts_table = StoredTable(shop.spark, counts_location)
    merged_days = counts_table.notes.get(MERGED_DAYS_METADATA_KEY, [])
    if str(day) not in merged_days:
        orders = shop.table("shop_orders")
        daily_orders = orders.filter(in_time_range("createdate", day, day + ONE_DAY))
        active_customer_orders = semi_join(orders, daily_orders, ["cuscode"])
        new_counts = count_transitions_for_day(
            shop.purchases_of(active_customer_orders), day
        )
        existing_counts = (
            counts_table.read() if counts_table.exists else shop.table("item_model")
        )
        metadata = {MERGED_DAYS_METADATA_KEY: [*merged_days, str(day)]}
        counts_table.replace(
            merge_transition_counts(existing_counts, new_counts), notes=metadata
        )
    return counts_table.read()


def validate_model(shop: Shop, failures_location: str) -> DataFrame:
    """Write the model rows that fail validation and return the violation count per rule.

    Raises `SchemaError` if a column is missing or has the wrong type.
    """
    model = shop.table("item_model", verify=True)
    invalid_rows = validate_model_rows(model, shop.table("products")).filter(
        "size(broken_rules) > 0"
    )
    return summarize_rule_violations(
        store(invalid_rows, failures_location), model.count()
    )
