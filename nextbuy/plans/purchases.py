"""Named queries on customers' purchase histories."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators.purchases import (
    final_purchases,
    add_visit_number,
    count_visits_and_orders,
)
from nextbuy.plans import sql
from nextbuy.sources.shop import Shop


def eligible_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that qualify as purchases, the base input for downstream jobs."""
    return Shop(spark, data_dir).purchases()


ELIGIBLE_PURCHASE_LINES_SQL = f"WITH {sql.PURCHASES_CTE} FROM purchases"


def number_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a chronological, per-customer visit number to each purchase."""
    numbered_df = add_visit_number(Shop(spark, data_dir).purchases())
    return numbered_df.select(
        "cuscode", "ordercode", "createdate", "wareskucode", "amt", "visit_no"
    )


NUMBER_CUSTOMER_PURCHASES_SQL = f"""
WITH {sql.PURCHASES_CTE}
SELECT cuscode, ordercode, createdate, wareskucode, amt,
       dense_rank() OVER (PARTITION BY cuscode ORDER BY createdate) AS visit_no
FROM identified
"""


def count_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's visits and orders."""
    return count_visits_and_orders(Shop(spark, data_dir).purchases())


COUNT_CUSTOMER_PURCHASES_SQL = f"""
SELECT cuscode, max(visit_no) AS ordertotalnum, count(DISTINCT ordercode) AS order_count
FROM ({NUMBER_CUSTOMER_PURCHASES_SQL}) GROUP BY cuscode
"""


def final_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each customer's latest order, with the customer's visit count."""
    return final_purchases(Shop(spark, data_dir).purchases())


FINAL_ORDER_LINES_SQL = f"""
WITH {sql.PURCHASES_CTE}
SELECT *, dense_rank() OVER (PARTITION BY cuscode ORDER BY createdate) AS ordertotalnum
FROM identified QUALIFY rank() OVER (PARTITION BY cuscode ORDER BY createdate DESC) = 1
"""
