"""Named queries that write the candidate log."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.jobs import candidate_log
from nextbuy.plans import sql
from nextbuy.plans.scenario import LAST_FULL_DAY, RUN_DAY, RUN_TIME, create_working_copy
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop

REPAIRED_DAY = "2024-06-20"


def generate_daily_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the candidates for each customer's latest order from the previous day to a log."""
    return candidate_log.generate_candidates(
        Shop(spark, data_dir), new_scratch_dir(spark, "log"), RUN_TIME
    )


GENERATE_DAILY_CANDIDATES_SQL = f"""
WITH {sql.generated_cte(sql.between("createdate", LAST_FULL_DAY, RUN_DAY))} FROM generated
"""


def backfill_daily_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log for the full order history, as if the daily job had run every night."""
    return candidate_log.backfill(Shop(spark, data_dir), new_scratch_dir(spark, "log"))


BACKFILL_DAILY_CANDIDATES_SQL = (
    f"WITH {sql.generated_cte('createdate IS NOT NULL')} FROM generated"
)


def rerun_candidate_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess one run day of the log, overwriting its existing batches with a new one."""
    log_path = create_working_copy(spark, data_dir, "candidate_log")
    return candidate_log.rerun_day(Shop(spark, data_dir), log_path, REPAIRED_DAY)


RERUN_CANDIDATE_DAY_SQL = f"""
WITH {sql.generated_cte(f"createdate::DATE + 1 = DATE '{REPAIRED_DAY}'")}
FROM generated UNION ALL FROM candidate_log WHERE updatedate::DATE <> DATE '{REPAIRED_DAY}'
"""


def compact_candidate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to each customer's latest batch and remove duplicate rows."""
    return candidate_log.compact(
        spark, create_working_copy(spark, data_dir, "candidate_log")
    )


COMPACT_CANDIDATE_LOG_SQL = f"WITH {sql.newest_cte()} SELECT DISTINCT * FROM newest"
