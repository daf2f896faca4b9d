"""Jobs that write the candidate log, a versioned table partitioned by run day."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from nextbuy.functions.times import ONE_DAY, TimeLike, as_day, as_time, parse_day_range
from nextbuy.operators.candidates import candidates_of_every_day, daily_candidates
from nextbuy.operators.ranking import get_latest_batches
from nextbuy.rules import DEFAULT_RUN_TIME, Ranking
from nextbuy.schemas import CANDIDATE_LOG
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, daily_partition_layout

LOG_LAYOUT = daily_partition_layout("updatedate")

# The secondary sort keys let a high-volume customer's rows span multiple files.
_CUSTOMER_SORT_COLUMNS = ("cuscode", "ordercode", "wareskucode", "nextproductid")


def open_log(spark: SparkSession, location: str) -> StoredTable:
    """Open the candidate log at `location`. It reads as empty until the first commit."""
    return StoredTable(spark, location, CANDIDATE_LOG, LOG_LAYOUT)


def build_candidate_batch(
    shop: Shop, run_time: TimeLike, ranking: Ranking = Ranking()
) -> DataFrame:
    """Build the candidate batch that a run at `run_time` appends to the log."""
    run_day = as_time(run_time).date()
    purchases = shop.purchases(run_day - ONE_DAY, run_day)
    return daily_candidates(purchases, shop.table("item_model"), run_time, ranking)


def generate_candidates(
    shop: Shop,
    log_location: str,
    run_time: TimeLike,
    ranking: Ranking = Ranking(),
    in_customer_order: bool = False,
) -> DataFrame:
    """Append the candidates for the day before `run_time` and return the written batch.

    A rerun appends another batch. Ranking reads only the latest, so lists get no duplicates.
    """
    log = open_log(shop.spark, log_location)
    sort_columns = _CUSTOMER_SORT_COLUMNS if in_customer_order else ()
    return log.append(
        build_candidate_batch(shop, run_time, ranking),
        order_by=sort_columns,
        regroup=False,
    )


def backfill(
    shop: Shop,
    log_location: str,
    begin: TimeLike | None = None,
    end: TimeLike | None = None,
    ranking: Ranking = Ranking(),
    run_at: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rebuild the run days in `[begin, end)` (default: all) with the current model; return the log.

    The range is overwritten in one atomic commit, so a retry cannot duplicate a day or leave one
    partially written. Days in the range that no longer have candidates end up empty.
    """
    begin, end = parse_day_range(begin, end)
    log = open_log(shop.spark, log_location)
    purchases = shop.purchases(begin and begin - ONE_DAY, end and end - ONE_DAY)
    batches = candidates_of_every_day(
        purchases, shop.table("item_model"), ranking, run_at
    )
    log.replace(batches, log.days("updatedate", begin, end), regroup=False)
    return log.read()


def rerun_day(
    shop: Shop,
    log_location: str,
    run_day: TimeLike,
    ranking: Ranking = Ranking(),
    run_at: time = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite all batches of `run_day` with one new batch and return the log."""
    run_day = as_day(run_day)
    return backfill(shop, log_location, run_day, run_day + ONE_DAY, ranking, run_at)


def compact(spark: SparkSession, log_location: str) -> DataFrame:
    """Compact the log to the distinct rows of each customer's latest batch and return it."""
    log = StoredTable(spark, log_location)
    log.replace(get_latest_batches(log.read()).distinct())
    return log.read()
