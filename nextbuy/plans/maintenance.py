"""Named queries that delete, deduplicate and repair data in persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from nextbuy.jobs import corrections, erasure, maintenance, publishing
from nextbuy.operators.ranking import build_list_versions
from nextbuy.plans import sql
from nextbuy.plans.scenario import PUBLISH_TIME, create_working_copy
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import store

DELETED_RANGE = ("2024-06-15 23:30:00", "2024-06-29 23:59:59")
LAST_GOOD_TIME = "2024-06-26 02:00:06"
RESTORE_TIME = "2024-07-01 04:00:00"


def delete_orders_in_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders in a time range with second precision, e.g. before reloading that range."""
    orders_path = create_working_copy(spark, data_dir, "shop_orders")
    return maintenance.delete_time_range(
        spark, orders_path, "createdate", *DELETED_RANGE
    )


DELETE_ORDERS_IN_TIME_RANGE_SQL = f"""
FROM shop_orders WHERE ({sql.between("createdate", *DELETED_RANGE)}) IS NOT TRUE
"""


def clean_serving_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove delisted, malformed and duplicate product IDs from serving lists, preserving order."""
    serving_path = create_working_copy(spark, data_dir, "user_recs")
    return maintenance.clean_serving(Shop(spark, data_dir), serving_path)


CLEAN_SERVING_LISTS_SQL = f"""
WITH texts AS (SELECT DISTINCT recommends FROM user_recs), {sql.entries_cte("texts")}, first_places AS (
    SELECT recommends, product_id, min(entry_no) AS entry_no
    FROM entries JOIN products ON wareskucode = product_id GROUP BY ALL
), cleaned AS (
    SELECT recommends, string_agg(product_id, ',' ORDER BY entry_no) AS clean
    FROM first_places GROUP BY ALL
)
SELECT site_id, user_id, if(u.recommends IS NULL, NULL, coalesce(clean, '')) AS recommends,
       status, update_date
FROM user_recs u LEFT JOIN cleaned c ON c.recommends = u.recommends
"""


def deduplicate_serving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the serving table by site and user, quarantining the removed rows."""
    serving_path = create_working_copy(spark, data_dir, "user_recs")
    return maintenance.deduplicate_serving(
        spark, serving_path, new_scratch_dir(spark, "quarantine")
    )


DEDUPLICATE_SERVING_ROWS_SQL = """
SELECT *, count(*) OVER (PARTITION BY site_id, user_id) - 1 AS removed_rows
FROM user_recs WHERE site_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, user_id
    ORDER BY update_date DESC NULLS LAST, status DESC NULLS LAST, recommends NULLS LAST
) = 1
"""


def withdraw_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete candidates derived from rejected orders and republish affected customers' lists."""
    log_path, serving_path = (
        create_working_copy(spark, data_dir, name)
        for name in ("candidate_log", "user_recs")
    )
    return corrections.remove_rejected_orders(
        Shop(spark, data_dir), log_path, serving_path, PUBLISH_TIME
    )


WITHDRAW_REJECTED_ORDERS_SQL = f"""
WITH judged AS (
    SELECT *, ordercode IN (SELECT ordercode FROM shop_orders WHERE orderstatus IN (0, 10)) AS lost
    FROM candidate_log
), affected AS (
    SELECT DISTINCT cuscode AS user_id FROM judged WHERE cuscode IS NOT NULL
    QUALIFY lost AND updatedate = max(updatedate) OVER (PARTITION BY cuscode)
), {sql.newest_cte("NOT lost", "judged")}, {sql.lists_cte()}, republished AS (
    SELECT user_id, coalesce(recommends, '') AS recommends
    FROM affected LEFT JOIN lists USING (user_id)
    WHERE lists.recommends IS NOT NULL OR user_id IN (SELECT user_id FROM user_recs)
) {sql.publish_select(f"TIMESTAMP '{PUBLISH_TIME}'", "republished")}
"""


def restore_serving_lists_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's latest list, then roll back to an earlier point in time."""
    shop = Shop(spark, data_dir)
    history_path = new_scratch_dir(spark, "list_history")
    latest_df = store(
        build_list_versions(shop.table("candidate_log")), history_path
    ).filter("valid_to is null")
    serving_path = create_working_copy(spark, data_dir, "user_recs")
    publishing.upsert(
        publishing.open_serving(spark, serving_path), latest_df, PUBLISH_TIME
    )
    paths = history_path, serving_path, shop.location("user_recs")
    return corrections.restore_serving(spark, LAST_GOOD_TIME, RESTORE_TIME, *paths)


RESTORE_SERVING_LISTS_AS_OF_SQL = f"""
WITH {sql.lists_cte("candidate_log", "cuscode, updatedate")}, restored AS (
    SELECT user_id, arg_max(recommends, updatedate) AS newest,
           arg_max(recommends, updatedate) FILTER (updatedate <= '{LAST_GOOD_TIME}') AS earlier
    FROM lists GROUP BY user_id HAVING earlier IS NOT NULL
), stamped AS (
    SELECT user_id, earlier AS recommends,
           if(earlier = newest, TIMESTAMP '{PUBLISH_TIME}', TIMESTAMP '{RESTORE_TIME}') AS changed
    FROM restored
) {sql.publish_select("changed", "stamped")}
"""


def erase_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who are inactive on every site and return per-table row counts for each user."""
    grouped_by_user = Shop(spark, data_dir).table("user_recs").groupBy("user_id")
    inactive_df = grouped_by_user.agg(
        bool_and(col("status").eqNullSafe(0)).alias("gone")
    ).filter("gone")
    table_paths = {
        name: create_working_copy(spark, data_dir, name)
        for name in erasure.RECEIPT_COLUMNS
    }
    return erasure.erase_customers(inactive_df.select("user_id"), table_paths)


ERASE_CUSTOMER_DATA_SQL = """
WITH owners AS (
    SELECT try_cast(regexp_extract(split_part(line_text, chr(9), 1), '-?[0-9]+') AS BIGINT) AS owner
    FROM list_file_lines
)
SELECT user_id, count(*) AS serving_rows,
       (SELECT count(*) FROM candidate_log WHERE cuscode = user_id) AS log_rows,
       (SELECT count(*) FROM owners WHERE owner = user_id) AS file_lines,
       (SELECT count(*) FROM shop_orders WHERE cuscode = user_id) AS order_rows
FROM user_recs WHERE user_id IS NOT NULL
GROUP BY user_id HAVING bool_and(status IS NOT DISTINCT FROM 0)
"""
