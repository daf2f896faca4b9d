"""Named streaming queries that process all available input and return the result."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.plans import sql
from nextbuy.plans.scenario import PUBLISH_TIME, create_working_copy
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop
from nextbuy.streaming.conversions import LogAndOrdersToConversions
from nextbuy.streaming.orders import (
    OrdersAndLinesToPurchases,
    OrdersToDailyCandidates,
    OrdersToLists,
)
from nextbuy.streaming.serving import ListFilesToServing, LogToServing
from nextbuy.streaming.transitions import OrdersToTransitionCounts
from nextbuy.streaming.trending import OrdersToTrending

_PUBLISHED = sql.publish_select(f"TIMESTAMP '{PUBLISH_TIME}'")


def stream_refresh_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving table incrementally as batches arrive in the candidate log."""
    serving_table = create_working_copy(spark, data_dir, "user_recs")
    job = LogToServing(
        spark, new_scratch_dir(spark, "stream"), serving_table, lambda: PUBLISH_TIME
    )
    return job.catch_up(Shop(spark, data_dir).stream("candidate_log"))


STREAM_REFRESH_SERVING_SQL = f"""
WITH {sql.newest_cte("nextproductid IS NOT NULL")}, {sql.lists_cte()} {_PUBLISHED}
"""


def stream_list_files_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest list files as they arrive; late-arriving older files never overwrite newer lists."""
    serving_table = create_working_copy(spark, data_dir, "user_recs")
    job = ListFilesToServing(
        spark, new_scratch_dir(spark, "stream"), serving_table, lambda: PUBLISH_TIME
    )
    return job.catch_up(Shop(spark, data_dir).stream("list_file_lines"))


STREAM_LIST_FILES_TO_SERVING_SQL = f"WITH {sql.FILE_LISTS_CTE} {_PUBLISHED}"


def stream_join_orders_and_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order header and order line streams to produce purchases."""
    catalog = Shop(spark, data_dir)
    job = OrdersAndLinesToPurchases(catalog, new_scratch_dir(spark, "stream"))
    return job.catch_up(catalog.stream("shop_orders"), catalog.stream("order_lines"))


STREAM_JOIN_ORDERS_AND_LINES_SQL = f"WITH {sql.PURCHASES_CTE} FROM purchases"


def stream_daily_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate daily candidates from the order stream, updating past days for late orders."""
    catalog = Shop(spark, data_dir)
    job = OrdersToDailyCandidates(catalog, new_scratch_dir(spark, "stream"))
    return job.catch_up(catalog.stream("shop_orders"))


STREAM_DAILY_CANDIDATES_SQL = f"""
WITH {sql.generated_cte("createdate IS NOT NULL")}, {sql.lists_cte("generated", "cuscode, updatedate")}
SELECT cuscode, updatedate::DATE AS run_day, nextproductid, weight FROM best
"""


def stream_lists_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a customer's recommendation list as soon as their order arrives."""
    catalog = Shop(spark, data_dir)
    return OrdersToLists(catalog, new_scratch_dir(spark, "stream")).catch_up(
        catalog.stream("shop_orders")
    )


STREAM_LISTS_FROM_ORDERS_SQL = f"""
WITH {sql.PURCHASES_CTE}, {sql.NEIGHBOURS_CTE}, {sql.newest_cte(source="identified", time="createdate")},
{sql.lists_cte("newest JOIN neighbours USING (wareskucode)")}
SELECT DISTINCT cuscode AS user_id, coalesce(recommends, '') AS recommends,
       createdate AS last_purchase
FROM newest LEFT JOIN lists USING (cuscode)
"""


def stream_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update next-purchase transition counts incrementally, handling out-of-order arrivals."""
    catalog = Shop(spark, data_dir)
    job = OrdersToTransitionCounts(catalog, new_scratch_dir(spark, "stream"))
    return job.catch_up(catalog.stream("shop_orders"))


STREAM_TRANSITION_COUNTS_SQL = f"""
WITH {sql.BASKETS_CTE}
SELECT wareskucode, nextproductid, count(*) AS frequency FROM transitions GROUP BY ALL
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a fallback list of the 30 most ordered products over a 7-day sliding window."""
    catalog = Shop(spark, data_dir)
    return OrdersToTrending(catalog, new_scratch_dir(spark, "stream")).catch_up(
        catalog.stream("shop_orders")
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {sql.PURCHASES_CTE}, windowed AS (
    SELECT *, createdate::DATE - unnest(range(7))::INT AS window_start
    FROM purchases WHERE createdate IS NOT NULL
), counts AS (
    SELECT window_start, wareskucode, count(DISTINCT ordercode) AS order_count
    FROM windowed GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY order_count DESC, wareskucode)::INT
           AS list_position,
       wareskucode, order_count
FROM counts QUALIFY list_position <= 30
"""


def stream_candidate_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the candidate log and order streams to find candidates purchased within 7 days."""
    catalog = Shop(spark, data_dir)
    job = LogAndOrdersToConversions(catalog, new_scratch_dir(spark, "stream"))
    return job.catch_up(catalog.stream("candidate_log"), catalog.stream("shop_orders"))


STREAM_CANDIDATE_CONVERSIONS_SQL = f"""
WITH {sql.PURCHASES_CTE}
SELECT s.*, min(createdate) AS first_purchase, count(DISTINCT ordercode) AS order_count
FROM (SELECT DISTINCT cuscode, updatedate, nextproductid FROM candidate_log) s
JOIN purchases p ON p.cuscode = s.cuscode AND wareskucode = nextproductid
WHERE createdate >= updatedate AND createdate < updatedate + INTERVAL 7 DAYS
GROUP BY ALL
"""
