"""Named queries that audit the daily jobs' inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import audits
from nextbuy.plans import sql
from nextbuy.sources.shop import Shop


def order_line_eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order lines by day and outcome: eligible, or the first rule that rejects them."""
    shop = Shop(spark, data_dir)
    orders = shop.table("shop_orders")
    lines = shop.table("order_lines")
    return audits.build_eligibility_funnel(orders, lines, shop.table("products"))


ORDER_LINE_ELIGIBILITY_FUNNEL_SQL = """
SELECT coalesce(strftime(createdate, '%Y-%m-%d'), 'unknown') AS order_day,
       CASE WHEN o.ordercode IS NULL THEN 'no_order'
            WHEN orderstatus IS NULL OR orderstatus IN (0, 10) THEN 'status'
            WHEN ordersource IS NULL OR ordersource NOT IN (1, 2, 13, 14, 15, 20, 21) THEN 'source'
            WHEN amt IS NULL OR amt <= 0 THEN 'amount'
            WHEN wareskucode IS NULL THEN 'no_product'
            ELSE 'eligible' END AS outcome,
       count(*) AS line_count, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amount
FROM order_lines l
LEFT JOIN shop_orders o ON o.ordercode = l.ordercode
LEFT JOIN products ON wareskucode = warecode
GROUP BY order_day, outcome
"""


def audit_candidate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every run in the log to detect reruns, gaps, null scores and customer skew."""
    return audits.profile_batches(Shop(spark, data_dir).table("candidate_log"))


AUDIT_CANDIDATE_BATCHES_SQL = """
WITH rows AS (
    SELECT *, cuscode IS NOT NULL AND nextproductid IS NOT NULL AS usable,
           count(cuscode) OVER (PARTITION BY updatedate, cuscode) AS customer_rows
    FROM candidate_log
)
SELECT updatedate,
       row_number() OVER (PARTITION BY updatedate::DATE ORDER BY updatedate)::INT AS run_no,
       (updatedate::DATE - lag(updatedate::DATE) OVER (ORDER BY updatedate))::INT
           AS days_since_previous,
       count(*) AS row_count, count(DISTINCT cuscode) AS customers,
       count(DISTINCT (cuscode, nextproductid)) FILTER (usable) AS pair_count,
       count(*) FILTER (NOT usable) AS unusable_rows,
       count(*) FILTER (tgoods IS NULL) AS null_score_rows,
       count(*) FILTER (producttotalorder < 300) AS damped_rows,
       max(customer_rows) AS largest_customer_rows
FROM rows GROUP BY updatedate
"""


def find_missed_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers for whom the daily job generated no candidates, with the reason."""
    shop = Shop(spark, data_dir)
    log = shop.table("candidate_log")
    model = shop.table("item_model")
    return audits.missed_buyers(shop.purchases(), log, model)


FIND_MISSED_BUYERS_SQL = f"""
WITH {sql.PURCHASES_CTE},
served AS (SELECT DISTINCT cuscode, updatedate::DATE AS run_day FROM candidate_log),
last_of_day AS (
    SELECT cuscode, createdate::DATE + 1 AS run_day, createdate AS last_purchase,
           EXISTS (FROM item_model m WHERE m.wareskucode = identified.wareskucode) AS modelled
    FROM identified QUALIFY rank() OVER (PARTITION BY cuscode, run_day ORDER BY createdate DESC) = 1
)
SELECT cuscode, run_day, last_purchase,
       CASE WHEN run_day NOT IN (SELECT run_day FROM served) THEN 'no_run'
            WHEN NOT bool_or(modelled) THEN 'no_model' ELSE 'not_seen' END AS reason
FROM last_of_day ANTI JOIN served USING (cuscode, run_day)
WHERE run_day BETWEEN (SELECT min(run_day) FROM served) AND (SELECT max(run_day) FROM served)
GROUP BY cuscode, run_day, last_purchase
"""


def find_stale_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active users whose served list predates their latest purchases."""
    shop = Shop(spark, data_dir)
    return audits.find_stale_rows(shop.table("user_recs"), shop.purchases())


FIND_STALE_SERVING_ROWS_SQL = f"""
WITH {sql.PURCHASES_CTE}, refreshed AS (
    SELECT site_id, user_id, max(update_date) AS refreshed_at FROM user_recs
    WHERE status = 1 AND site_id IS NOT NULL GROUP BY ALL
)
SELECT site_id, user_id, refreshed_at, count(DISTINCT ordercode) AS orders_since,
       max(createdate) AS last_purchase
FROM refreshed JOIN identified ON cuscode = user_id
WHERE refreshed_at IS NULL OR createdate > refreshed_at GROUP BY ALL
"""


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users each catalogue product is recommended to on the main site."""
    shop = Shop(spark, data_dir)
    return audits.compute_product_exposure(
        shop.table("user_recs"), shop.table("products")
    )


PRODUCT_EXPOSURE_SQL = f"""
WITH shown AS (FROM user_recs WHERE site_id = 1 AND status = 1 AND user_id IS NOT NULL),
{sql.entries_cte("shown")}
SELECT wareskucode, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (entry_no <= 5) AS top_five_users,
       min(entry_no) AS best_position
FROM products LEFT JOIN entries ON product_id = wareskucode GROUP BY wareskucode
"""


def model_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchased products with fewer than 20 valid next products, with their orders and revenue."""
    shop = Shop(spark, data_dir)
    return audits.find_coverage_gaps(
        shop.purchases(), shop.table("item_model"), shop.table("products")
    )


MODEL_COVERAGE_GAPS_SQL = f"""
WITH {sql.PURCHASES_CTE}, sales AS (
    SELECT wareskucode, warename, count(DISTINCT ordercode) AS order_count,
           sum(amt)::DECIMAL(28, 2) AS revenue
    FROM purchases GROUP BY ALL
), usable AS (
    SELECT wareskucode, count(DISTINCT nextproductid) AS on_sale FROM item_model
    WHERE nextproductid IN (SELECT wareskucode FROM products) GROUP BY ALL
)
SELECT wareskucode, warename, coalesce(on_sale, 0) AS neighbour_count, order_count, revenue
FROM sales LEFT JOIN usable USING (wareskucode) WHERE neighbour_count < 20
"""


def model_drift_since_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's current top next products with those last logged."""
    shop = Shop(spark, data_dir)
    return audits.compute_model_drift(
        shop.table("candidate_log"), shop.table("item_model")
    )


MODEL_DRIFT_SINCE_LOGGED_SQL = f"""
WITH {sql.NEIGHBOURS_CTE}, old_sets AS (
    SELECT wareskucode, updatedate AS last_logged, list_distinct(list(nextproductid)) AS old_ids
    FROM candidate_log GROUP BY wareskucode, updatedate
    QUALIFY updatedate = max(updatedate) OVER (PARTITION BY wareskucode)
), new_sets AS (
    SELECT wareskucode, list_distinct(list(nextproductid)) AS new_ids FROM neighbours GROUP BY ALL
)
SELECT wareskucode, last_logged, len(list_intersect(old_ids, coalesce(new_ids, []))) AS kept,
       len(coalesce(new_ids, [])) - kept AS added, len(old_ids) - kept AS dropped,
       kept / nullif(kept + added + dropped, 0) AS overlap
FROM old_sets LEFT JOIN new_sets USING (wareskucode)
"""
