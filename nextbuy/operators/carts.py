"""Cart suggestions based on the bought-together table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from nextbuy.operators.serving import explode_list_entries
from nextbuy.operators.skew import skew_join, repartition_for_fanout, top_n_per_group
from nextbuy.rules import ACTIVE_STATUS, MAIN_SITE_ID


def get_site_lists(
    table: DataFrame, site_id: int = MAIN_SITE_ID, status: int = ACTIVE_STATUS
) -> DataFrame:
    """Return one recommendation list per product on a site.

    Duplicates resolve to the lexicographically smallest list so the result is deterministic.
    """
    return (
        table.filter((col("site_id") == site_id) & (col("status") == status))
        .groupBy("site_id", "goodsid")
        .agg(F.min("recommends").alias("recommends"))
    )


def lookup_lists(
    table: DataFrame,
    products: int | DataFrame,
    site_id: int = MAIN_SITE_ID,
    status: int = ACTIVE_STATUS,
) -> DataFrame:
    """Look up recommendation lists for one product id or a single-column DataFrame of ids."""
    lists = get_site_lists(table, site_id, status)
    if not isinstance(products, DataFrame):
        return lists.filter(col("goodsid") == products)
    requested_ids = products.toDF("goodsid").distinct()
    return lists.join(requested_ids, "goodsid", "left_semi").select(lists.columns)


def suggest_cart_products(
    lines: DataFrame, table: DataFrame, size: int = 10, site_id: int = MAIN_SITE_ID
) -> DataFrame:
    """Return the top `size` suggestions per order, excluding products already in the order.

    Candidates are ranked by how many of the order's products recommend them. Ties are broken by
    best list position, then by smallest product id.
    """
    lists = get_site_lists(table, site_id).withColumnRenamed("goodsid", "warecode")
    entries = (
        explode_list_entries(lists, "warecode")
        .groupBy("warecode", "product_id")
        .agg(F.min("entry_no").alias("entry_no"))
    )
    valid_lines = lines.filter("ordercode is not null and warecode is not null")
    carts = repartition_for_fanout(
        valid_lines.select("ordercode", "warecode").distinct(), "ordercode", "warecode"
    )

    # Products already in the cart are unioned in with sentinel `entry_no` 0, then filtered out.
    votes = skew_join(carts, entries, ["warecode"]).select(
        "ordercode", "product_id", "entry_no"
    )
    vote_counts = (
        votes.union(carts.select("ordercode", "warecode", lit(0)))
        .groupBy("ordercode", "product_id")
        .agg(count("*").alias("votes"), F.min("entry_no").alias("entry_no"))
        .filter("entry_no > 0")
    )
    order_by = [desc("votes"), "entry_no", "product_id"]
    top_products = top_n_per_group(
        vote_counts, ["ordercode"], order_by, size, "list_position"
    )
    return top_products.select("ordercode", "list_position", "product_id", "votes")
