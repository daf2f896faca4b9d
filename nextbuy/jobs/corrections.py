"""Jobs that retract or roll back incorrectly published recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nextbuy.functions.times import TimeLike, as_time, timestamp_ntz_literal
from nextbuy.jobs.publishing import open_serving, upsert
from nextbuy.operators.ranking import recommend_for_customers
from nextbuy.operators.serving import restore_lists
from nextbuy.operators.skew import flag_presence, semi_join, anti_join
from nextbuy.rules import Ranking
from nextbuy.schemas import CANDIDATE_LOG
from nextbuy.sources.scratch import materialize
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import open_existing


def remove_rejected_orders(
    shop: Shop,
    log_location: str,
    serving_location: str,
    published_at: TimeLike,
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Remove the log rows of orders that were later rejected and return the serving table.

    An order is rejected if any of its header rows is. Only customers whose latest batch loses a row
    are republished, using their latest remaining rows; if none remain, their list becomes empty.

    The serving table is committed first because the affected customers can only be derived from the
    unmodified log. This makes the job safe to retry. Only affected log partitions are rewritten.
    """
    published_at = as_time(published_at)
    log = open_existing(shop.spark, log_location, CANDIDATE_LOG)
    serving = open_serving(shop.spark, serving_location)
    is_rejected = col("orderstatus").isin(list(shop.eligibility.rejected_statuses))
    rejected_orders = shop.table("shop_orders").filter(is_rejected).select("ordercode")
    rejected_orders = materialize(rejected_orders.distinct())

    logged_orders = log.read().select("cuscode", "updatedate", "ordercode").distinct()
    latest_rejected_batch_time = F.max(when(col("withdrawn"), col("updatedate")))
    affected_users = materialize(
        flag_presence(
            logged_orders.filter("cuscode is not null"),
            rejected_orders,
            ["ordercode"],
            "withdrawn",
        )
        .groupBy("cuscode")
        .agg((latest_rejected_batch_time == F.max("updatedate")).alias("is_affected"))
        .filter("is_affected")
        .select(col("cuscode").alias("user_id"))
    )
    recommendations = recommend_for_customers(
        anti_join(log.read(), rejected_orders, ["ordercode"]), affected_users, ranking
    )
    upsert(
        serving,
        affected_users.join(recommendations, "user_id", "left").fillna(
            "", "recommends"
        ),
        published_at,
    )

    if affected_partitions := log.partitions_of(
        semi_join(log.read(), rejected_orders, ["ordercode"])
    ):
        log.replace(
            anti_join(log.read(affected_partitions), rejected_orders, ["ordercode"]),
            affected_partitions,
        )
    return serving.read()


def restore_serving(
    spark: SparkSession,
    as_of: TimeLike,
    now: TimeLike,
    history_location: str,
    serving_location: str,
    originals_location: str,
) -> DataFrame:
    """Restore the lists to their state at `as_of` in one commit and return the serving table.

    The history is a versioned table of `build_list_versions` output; neither it nor the log is
    modified. The originals (plain Parquet or a versioned table) are the serving rows that predate
    the history.
    """
    serving = open_serving(spark, serving_location)
    history = open_existing(spark, history_location)
    originals = Shop(spark, locations={"user_recs": originals_location}).table(
        "user_recs"
    )
    timestamps = timestamp_ntz_literal(as_of), timestamp_ntz_literal(now)
    serving.replace(
        restore_lists(serving.read(), history.read(), originals, *timestamps)
    )
    return serving.read()
