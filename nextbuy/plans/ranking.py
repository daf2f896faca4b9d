"""Named queries that rank candidates into recommendation lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextbuy.functions.times import in_time_range
from nextbuy.operators import list_variants, ranking
from nextbuy.plans import sql
from nextbuy.plans.scenario import LAST_FULL_DAY, PUBLISHED_DAYS, RUN_DAY
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import store

REQUESTING_SITE = 2


def recommend_for_yesterdays_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lists from yesterday's orders, bypassing the candidate log and serving table."""
    shop = Shop(spark, data_dir)
    purchases_df = shop.purchases(LAST_FULL_DAY, RUN_DAY)
    lists_df = list_variants.build_last_visit_lists(
        purchases_df, shop.table("item_model")
    )
    return lists_df.select("user_id", "recommends")


RECOMMEND_FOR_YESTERDAYS_BUYERS_SQL = f"""
WITH {sql.generated_cte(sql.between("createdate", LAST_FULL_DAY, RUN_DAY))}, {sql.lists_cte("generated")}
SELECT user_id, recommends FROM lists
"""


def recommend_from_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a list from every past buyer's latest order, for the initial load."""
    shop = Shop(spark, data_dir)
    return list_variants.build_last_visit_lists(
        shop.purchases(), shop.table("item_model")
    )


RECOMMEND_FROM_FULL_HISTORY_SQL = f"""
WITH {sql.PURCHASES_CTE}, {sql.NEIGHBOURS_CTE}, {sql.newest_cte(source="identified", time="createdate")},
{sql.lists_cte("newest JOIN neighbours USING (wareskucode)", "cuscode, createdate")}
SELECT user_id, recommends, createdate AS last_purchase FROM lists
"""


def rank_todays_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates in each customer's latest batch since the start of `LAST_FULL_DAY`."""
    log_df = (
        Shop(spark, data_dir)
        .table("candidate_log")
        .filter(in_time_range("updatedate", LAST_FULL_DAY))
    )
    return ranking.rank_latest_batch(log_df).select(
        "cuscode", "list_position", "nextproductid", "weight"
    )


RANK_TODAYS_BATCHES_SQL = f"""
WITH {sql.newest_cte(f"updatedate >= TIMESTAMP '{LAST_FULL_DAY}'")}, {sql.lists_cte()}
SELECT cuscode, list_position, nextproductid, weight FROM ranked
"""


def rank_requested_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute lists on demand for the users of `REQUESTING_SITE`."""
    shop = Shop(spark, data_dir)
    users_df = (
        shop.table("user_recs")
        .filter(col("site_id") == REQUESTING_SITE)
        .select("user_id")
    )
    return ranking.recommend_for_customers(shop.table("candidate_log"), users_df)


RANK_REQUESTED_CUSTOMERS_SQL = f"""
WITH {sql.newest_cte()}, {sql.lists_cte()}
SELECT user_id, recommends FROM lists
WHERE user_id IN (SELECT user_id FROM user_recs WHERE site_id = {REQUESTING_SITE})
"""


def preview_ranking_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ranking on a deterministic subset of at most 10,000 candidate log rows."""
    return ranking.preview_recommendations(Shop(spark, data_dir).table("candidate_log"))


PREVIEW_RANKING_CAPPED_SQL = f"""
WITH capped AS (
    FROM candidate_log
    ORDER BY updatedate DESC, cuscode NULLS LAST, nextproductid NULLS LAST, tgoods NULLS LAST,
             producttotalorder NULLS LAST
    LIMIT 10000
), {sql.newest_cte(source="capped")}, {sql.lists_cte()}
SELECT user_id, recommends FROM lists
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published recommendation with its position, weight and source purchase."""
    log_df = Shop(spark, data_dir).table("candidate_log")
    return ranking.explain_lists(
        log_df.filter(in_time_range("updatedate", *PUBLISHED_DAYS))
    )


EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH {sql.newest_cte(sql.between("updatedate", *PUBLISHED_DAYS))}, {sql.lists_cte()}, sources AS (
    SELECT cuscode, nextproductid, count(DISTINCT wareskucode) AS source_count
    FROM newest GROUP BY ALL
)
SELECT cuscode, list_position, nextproductid, weight, wareskucode, ordercode, updatedate,
       source_count
FROM ranked JOIN sources USING (cuscode, nextproductid)
"""


def recommend_unbought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates, excluding delisted products and those the customer has already bought."""
    shop = Shop(spark, data_dir)
    log_df = shop.table("candidate_log")
    products_df = shop.table("products")
    return list_variants.build_unpurchased_lists(log_df, shop.purchases(), products_df)


RECOMMEND_UNBOUGHT_PRODUCTS_SQL = f"""
WITH {sql.PURCHASES_CTE}, {sql.newest_cte()}, unbought AS (
    FROM newest n
    WHERE nextproductid IN (SELECT wareskucode FROM products) AND NOT EXISTS (
        FROM purchases p WHERE p.cuscode = n.cuscode AND p.wareskucode = n.nextproductid
    )
), {sql.lists_cte("unbought")}
SELECT user_id, recommends FROM lists
"""


def pad_lists_with_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad short or missing lists with best sellers so that every customer has a full list."""
    shop = Shop(spark, data_dir)
    log_df = shop.table("candidate_log")
    orders_df = shop.table("shop_orders")
    return list_variants.build_padded_lists(log_df, orders_df, shop.order_contents())


PAD_LISTS_WITH_BEST_SELLERS_SQL = f"""
WITH {sql.PURCHASES_CTE}, {sql.newest_cte()}, {sql.lists_cte()},
sales AS (SELECT wareskucode, count(DISTINCT ordercode) AS orders FROM purchases GROUP BY ALL),
own AS (SELECT cuscode, list(nextproductid ORDER BY list_position) AS ids FROM ranked GROUP BY ALL),
everyone AS (
    SELECT cuscode, coalesce(ids, []) AS own_ids,
           (SELECT coalesce(list(wareskucode ORDER BY orders DESC, wareskucode), []) FROM sales)
               AS sellers
    FROM (SELECT cuscode FROM shop_orders UNION SELECT cuscode FROM candidate_log)
    LEFT JOIN own USING (cuscode) WHERE cuscode IS NOT NULL
)
SELECT cuscode AS user_id,
       array_to_string((own_ids || [id FOR id IN sellers IF NOT list_contains(own_ids, id)])[:30],
                       ',') AS recommends,
       len(own_ids)::INT AS own_count
FROM everyone
"""


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top 100 customers by candidate weight, for campaign targeting."""
    return list_variants.build_product_audiences(
        Shop(spark, data_dir).table("candidate_log")
    )


TOP_CUSTOMERS_PER_PRODUCT_SQL = f"""
WITH {sql.newest_cte()}, best AS (
    SELECT nextproductid, cuscode, max({sql.weight_expr()}) AS weight FROM newest
    WHERE nextproductid IS NOT NULL AND tgoods IS NOT NULL GROUP BY ALL
)
SELECT nextproductid,
       row_number() OVER (PARTITION BY nextproductid ORDER BY weight DESC, cuscode)::INT
           AS audience_rank,
       cuscode, weight
FROM best QUALIFY audience_rank <= 100
"""


def recommendation_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist every version of each customer's list with its validity interval (SCD Type 2)."""
    versions_df = ranking.build_list_versions(
        Shop(spark, data_dir).table("candidate_log")
    )
    return store(versions_df, new_scratch_dir(spark, "list_history"))


RECOMMENDATION_LIST_HISTORY_SQL = f"""
WITH {sql.lists_cte("candidate_log", "cuscode, updatedate")}, changes AS (
    FROM lists
    QUALIFY recommends IS DISTINCT FROM lag(recommends) OVER (
        PARTITION BY user_id ORDER BY updatedate
    )
)
SELECT user_id, (row_number() OVER versions)::INT AS version_no, recommends,
       updatedate AS valid_from, lead(updatedate) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY user_id ORDER BY updatedate)
"""
