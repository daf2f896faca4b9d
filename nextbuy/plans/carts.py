"""Named queries on products that are bought together."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.jobs.model import build_bought_together
from nextbuy.operators.carts import suggest_cart_products, lookup_lists
from nextbuy.operators.cooccurrence import mine_association_rules
from nextbuy.plans import sql
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop

_ACTIVE_LISTS = """active AS (
    SELECT site_id, goodsid, recommends FROM bought_together WHERE site_id = 1 AND status = 1
    QUALIFY row_number() OVER (PARTITION BY goodsid ORDER BY recommends NULLS LAST) = 1
)"""
_MEMBERS = f"""{sql.PURCHASES_CTE}, members AS (
    SELECT DISTINCT ordercode, wareskucode AS id FROM purchases
)"""


def lookup_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the main site's active bought-together list for every ordered product."""
    shop = Shop(spark, data_dir)
    return lookup_lists(
        shop.table("bought_together"), shop.table("order_lines").select("warecode")
    )


LOOKUP_BOUGHT_TOGETHER_SQL = f"""
WITH {_ACTIVE_LISTS} FROM active WHERE goodsid IN (SELECT warecode FROM order_lines)
"""


def build_bought_together_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bought-together table of each product's top ten co-purchased products."""
    return build_bought_together(
        Shop(spark, data_dir), new_scratch_dir(spark, "bought_together")
    )


BUILD_BOUGHT_TOGETHER_LISTS_SQL = f"""
WITH {_MEMBERS}, pairs AS (
    SELECT a.id AS goodsid, b.id AS partner, count(*) AS shared
    FROM members a JOIN members b ON a.ordercode = b.ordercode AND a.id <> b.id GROUP BY ALL
)
SELECT 1 AS site_id, goodsid,
       array_to_string(list(partner ORDER BY shared DESC, partner)[:10], ',') AS recommends,
       1 AS status
FROM pairs GROUP BY goodsid
"""


def recommend_for_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten add-ons per order by combining its products' bought-together lists."""
    shop = Shop(spark, data_dir)
    return suggest_cart_products(
        shop.table("order_lines"), shop.table("bought_together")
    )


RECOMMEND_FOR_BASKETS_SQL = f"""
WITH {_ACTIVE_LISTS}, {sql.entries_cte("active")}, tallies AS (
    SELECT ordercode, product_id, count(DISTINCT warecode) AS votes, min(entry_no) AS entry_no
    FROM order_lines cart JOIN entries ON goodsid = warecode
    WHERE ordercode IS NOT NULL AND NOT EXISTS (
        FROM order_lines own WHERE own.ordercode = cart.ordercode AND own.warecode = product_id
    )
    GROUP BY ALL
)
SELECT ordercode,
       row_number() OVER (PARTITION BY ordercode ORDER BY votes DESC, entry_no, product_id)::INT
           AS list_position,
       product_id, votes
FROM tallies QUALIFY list_position <= 10
"""


def mine_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from orders, with one or two antecedent products and one consequent."""
    return mine_association_rules(Shop(spark, data_dir).order_contents())


MINE_BASKET_RULES_SQL = f"""
WITH {_MEMBERS}, given_sets AS (
    SELECT ordercode, [id] AS ids FROM members
    UNION ALL
    SELECT a.ordercode, [a.id, b.id] FROM members a JOIN members b USING (ordercode)
    WHERE a.id < b.id
), counts AS (SELECT ids, count(*) AS orders FROM given_sets GROUP BY ids),
rules AS (
    SELECT ids, id AS then_product, count(*) AS order_count
    FROM given_sets JOIN members USING (ordercode) WHERE NOT list_contains(ids, id) GROUP BY ALL
)
SELECT array_to_string(r.ids, ',') AS given_products, then_product, order_count,
       order_count / g.orders AS confidence,
       confidence * (SELECT count(DISTINCT ordercode) FROM members) / t.orders AS lift
FROM rules r JOIN counts g ON g.ids = r.ids JOIN counts t ON t.ids = [then_product]
WHERE order_count >= 5 AND 5 * order_count >= g.orders
"""
