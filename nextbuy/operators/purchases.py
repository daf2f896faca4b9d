"""Purchases: paid lines of eligible orders, for products that are still in the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    sort_array,
    struct,
)

from nextbuy.operators.ordered import add_row_number
from nextbuy.operators.skew import skew_join
from nextbuy.rules import EligibilityRules
from nextbuy.schemas import PURCHASES
from nextbuy.sources.scratch import materialize

VISIT_KEYS = ("cuscode", "createdate")


def is_status_eligible(rules: EligibilityRules) -> Column:
    """Return whether an order's status is present and not rejected; never null."""
    status = col("orderstatus")
    return status.isNotNull() & ~status.isin(list(rules.rejected_statuses))


def is_source_eligible(rules: EligibilityRules) -> Column:
    """Return whether an order came from an accepted source; never null."""
    source = col("ordersource")
    return source.isNotNull() & source.isin(list(rules.accepted_sources))


def is_paid() -> Column:
    """Return whether a line has a positive amount, which excludes gifts and returns; never null."""
    return col("amt").isNotNull() & (col("amt") > 0)


def filter_eligible_orders(
    orders: DataFrame, rules: EligibilityRules = EligibilityRules()
) -> DataFrame:
    """Return the order headers that pass the eligibility rules, evaluating each row independently."""
    return orders.filter(is_status_eligible(rules) & is_source_eligible(rules)).select(
        "ordercode",
        "cuscode",
        "createdate",
        "netamt",
        col("ordersource").alias("originid"),
    )


def filter_paid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a positive amount, renaming the product column to match the catalogue."""
    return lines.filter(is_paid()).withColumnRenamed("warecode", "wareskucode")


def build_purchase_lines(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Return one row per purchase by joining paid lines to eligible orders and the catalogue.

    Duplicate headers and lines fan out in the join. Guest orders and null timestamps are kept.
    """
    order_lines = skew_join(
        filter_paid_lines(lines), filter_eligible_orders(orders, rules), ["ordercode"]
    )
    return skew_join(order_lines, products, ["wareskucode"]).select(PURCHASES.names)


def filter_identified_purchases(purchases: DataFrame) -> DataFrame:
    """Return the purchases with both a customer and a timestamp, as a purchase history requires."""
    return purchases.filter("cuscode is not null and createdate is not null")


def order_contents(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct `(ordercode, wareskucode)` of paid lines for products in the catalogue."""
    contents = filter_paid_lines(lines).select("ordercode", "wareskucode").distinct()
    return skew_join(contents, products, ["wareskucode"]).select(contents.columns)


def add_visit_number(purchases: DataFrame) -> DataFrame:
    """Add `visit_no`, the dense rank of each customer's purchase timestamps, oldest first."""
    purchases = materialize(filter_identified_purchases(purchases))
    visits = purchases.select(*VISIT_KEYS).distinct()
    return skew_join(
        purchases,
        add_row_number(visits, ["cuscode"], ["createdate"], "visit_no"),
        VISIT_KEYS,
    )


def count_visits_and_orders(purchases: DataFrame) -> DataFrame:
    """Count each customer's distinct purchase times (`ordertotalnum`) and orders (`order_count`)."""
    return (
        filter_identified_purchases(purchases)
        .groupBy("cuscode")
        .agg(
            count_distinct("createdate").alias("ordertotalnum"),
            count_distinct("ordercode").alias("order_count"),
        )
    )


def final_purchases(purchases: DataFrame) -> DataFrame:
    """Return the purchases of each customer's last visit, with its visit number as `ordertotalnum`."""
    purchases = materialize(filter_identified_purchases(purchases))
    last_visits = (
        purchases.select(*VISIT_KEYS)
        .distinct()
        .groupBy("cuscode")
        .agg(F.max("createdate").alias("createdate"), count("*").alias("ordertotalnum"))
    )
    return skew_join(purchases, last_visits, VISIT_KEYS).select(
        *purchases.columns, "ordertotalnum"
    )


def best_sellers(contents: DataFrame, size: int) -> DataFrame:
    """Return a single row with an array of the top `size` products by order count in `contents`."""
    sales = contents.groupBy("wareskucode").agg(count("*").alias("sales"))
    top = sales.orderBy(desc("sales"), "wareskucode").limit(size)
    entries = sort_array(collect_list(struct(-col("sales"), "wareskucode")))
    return top.agg(entries.getField("wareskucode").alias("best_sellers"))
