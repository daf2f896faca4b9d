"""Named queries that export recommendation lists and publish them to the serving table."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.functions.times import in_time_range
from nextbuy.jobs import publishing
from nextbuy.operators.list_lines import incoming_lists, line_verdicts
from nextbuy.operators.ranking import rank_latest_batch
from nextbuy.operators.serving import build_change_statements, diff_lists
from nextbuy.plans import sql
from nextbuy.plans.scenario import (
    LAST_FULL_DAY,
    PUBLISH_TIME,
    PUBLISHED_DAYS,
    RUN_DAY,
    RUN_TIME,
    create_working_copy,
)
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import store

_RANGE_LISTS = (
    f"{sql.newest_cte(sql.between('updatedate', *PUBLISHED_DAYS))}, {sql.lists_cte()}"
)
_PUBLISHED = sql.publish_select(f"TIMESTAMP '{PUBLISH_TIME}'")


def export_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one ranked list per customer as TSV from a date range of the candidate log."""
    export_dir = new_scratch_dir(spark, "exports")
    return publishing.export_lists(Shop(spark, data_dir), *PUBLISHED_DAYS, export_dir)


EXPORT_RECOMMENDATION_LISTS_SQL = (
    f"WITH {_RANGE_LISTS} SELECT user_id, recommends FROM lists"
)


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates in a date range, export the lists and upsert them into the serving table."""
    export_dir = new_scratch_dir(spark, "exports")
    serving_path = create_working_copy(spark, data_dir, "user_recs")
    return publishing.publish(
        Shop(spark, data_dir), *PUBLISHED_DAYS, export_dir, serving_path, PUBLISH_TIME
    )


PUBLISH_RECOMMENDATIONS_SQL = f"WITH {_RANGE_LISTS} {_PUBLISHED}"


def nightly_generate_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly pipeline, from yesterday's orders to the refreshed serving table."""
    return publishing.run_night(
        Shop(spark, data_dir),
        RUN_TIME,
        log_location=create_working_copy(spark, data_dir, "candidate_log"),
        export_folder=new_scratch_dir(spark, "exports"),
        serving_location=create_working_copy(spark, data_dir, "user_recs"),
    )


NIGHTLY_GENERATE_AND_PUBLISH_SQL = f"""
WITH {sql.generated_cte(sql.between("createdate", LAST_FULL_DAY, RUN_DAY))},
grown_log AS (FROM candidate_log UNION ALL FROM generated),
{sql.newest_cte(f"updatedate::DATE = DATE '{RUN_DAY}'", "grown_log")}, {sql.lists_cte()}
{_PUBLISHED}
"""


def catch_up_daily_publishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table after an outage by publishing each pending run date in order."""
    return publishing.catch_up(
        Shop(spark, data_dir), create_working_copy(spark, data_dir, "user_recs")
    )


CATCH_UP_DAILY_PUBLISHES_SQL = f"""
WITH daily AS (
    SELECT *, updatedate::DATE AS run_day FROM candidate_log
    QUALIFY rank() OVER (PARTITION BY cuscode, run_day ORDER BY updatedate DESC) = 1
), {sql.lists_cte("daily", "cuscode, run_day")}, last_lists AS (
    FROM lists QUALIFY run_day = max(run_day) OVER (PARTITION BY user_id)
)
{sql.publish_select("l.run_day + INTERVAL 3 HOURS", "last_lists")}
"""


def load_list_files_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay saved list files into the serving table, quarantining malformed lines."""
    return publishing.load_lists(
        spark,
        Shop(spark, data_dir).table("list_file_lines"),
        serving_location=create_working_copy(spark, data_dir, "user_recs"),
        quarantine_location=new_scratch_dir(spark, "quarantine"),
        published_at=PUBLISH_TIME,
    )


LOAD_LIST_FILES_TO_SERVING_SQL = f"WITH {sql.FILE_LISTS_CTE} {_PUBLISHED}"


def validate_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as accepted, malformed or superseded by a later line in the same file."""
    return line_verdicts(Shop(spark, data_dir).table("list_file_lines"))


VALIDATE_LIST_FILES_SQL = f"""
WITH {sql.FILE_LISTS_CTE}
SELECT *, CASE
    WHEN user_id IS NULL THEN 'bad_key'
    WHEN recommends IS NULL THEN 'no_list'
    WHEN EXISTS (
        FROM parsed later
        WHERE later.file_name = p.file_name AND later.user_id = p.user_id
          AND later.line_id > p.line_id AND later.recommends IS NOT NULL
    ) THEN 'superseded'
    ELSE 'accepted' END AS verdict
FROM parsed p
"""


def serving_change_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the UPDATE or INSERT statement for each incoming list without executing it."""
    shop = Shop(spark, data_dir)
    lists_df = incoming_lists(shop.table("list_file_lines"))
    return store(
        build_change_statements(shop.table("user_recs"), lists_df),
        new_scratch_dir(spark, "audit"),
    )


SERVING_CHANGE_STATEMENTS_SQL = f"""
WITH {sql.FILE_LISTS_CTE}, quoted AS (
    SELECT user_id, chr(39) || replace(recommends, chr(39), repeat(chr(39), 2)) || chr(39) AS text,
           EXISTS (FROM user_recs u WHERE u.user_id = lists.user_id) AS known
    FROM lists
)
SELECT user_id, if(known, 'update', 'insert') AS change_kind, if(
    known,
    'update user_recs set recommends = ' || text
        || ', update_date = now() where user_id = ' || user_id,
    'insert user_recs (site_id, user_id, recommends, status, update_date) values (1, '
        || user_id || ', ' || text || ', 1, now())'
) AS sql_text
FROM quoted
"""


def diff_lists_against_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a publish, counting the serving rows and products that would change per customer."""
    shop = Shop(spark, data_dir)
    log_df = shop.table("candidate_log").filter(
        in_time_range("updatedate", *PUBLISHED_DAYS)
    )
    return diff_lists(shop.table("user_recs"), rank_latest_batch(log_df))


DIFF_LISTS_AGAINST_SERVING_SQL = f"""
WITH {_RANGE_LISTS}, {sql.entries_cte("user_recs")},
new_sets AS (SELECT cuscode AS user_id, list(nextproductid) AS new_ids FROM ranked GROUP BY ALL),
old_sets AS (SELECT user_id, list(DISTINCT product_id) AS old_ids FROM entries GROUP BY ALL)
SELECT user_id, (SELECT count(*) FROM user_recs u WHERE u.user_id = n.user_id) AS stored_rows,
       len(list_intersect(new_ids, coalesce(old_ids, []))) AS kept,
       len(new_ids) - kept AS added, len(coalesce(old_ids, [])) - kept AS dropped
FROM new_sets n LEFT JOIN old_sets USING (user_id)
"""
