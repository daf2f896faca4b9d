"""Rank candidate rows into one ordered recommendation list per customer.

Every ranking takes one scan and two shuffles, and neither shuffle sends all of a customer's rows to
one task. The first aggregates to one weight per customer and product. The second is a top-N that
is also applied map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bitwise_not,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    lag,
    lead,
    row_number,
    struct,
)

from nextbuy.functions.id_lists import collect_ordered_ids, format_id_list
from nextbuy.functions.scores import support_adjusted_weight, max_weight
from nextbuy.functions.times import to_day, in_time_range
from nextbuy.operators.skew import semi_join, get_latest_rows, top_n_per_group
from nextbuy.rules import Ranking

BATCH_KEYS = ("cuscode", "updatedate")


def add_weight(
    candidates: DataFrame, full_support: int | Column = Ranking.full_support
) -> DataFrame:
    """Add each candidate's support-adjusted `weight`."""
    return candidates.withColumn("weight", support_adjusted_weight(full_support))


def get_max_weights(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum weight per group and recommended product. Weights are never summed."""
    return scored.groupBy(*keys, "nextproductid").agg(max_weight().alias("weight"))


def rank_groups(scored: DataFrame, keys: Sequence[str], list_size: int) -> DataFrame:
    """Return each group's top `list_size` products with their `weight` and `list_position`."""
    max_weights = get_max_weights(scored.filter("nextproductid is not null"), keys)
    return top_n_per_group(
        max_weights, keys, _list_sort_order(), list_size, "list_position"
    )


def get_latest_top_n(
    max_weights: DataFrame, keys: Sequence[str], time_col: str, list_size: int
) -> DataFrame:
    """Return the top `list_size` rows at each group's latest `time_col`.

    Expects one row per group, timestamp and product. Sorting by time first lets a single top-N
    select both the latest batch and its top rows. A row with a null product sorts last and is kept,
    so a latest batch with no recommendations still supersedes older batches.
    """
    sort_order = [desc(time_col), col("nextproductid").isNull(), *_list_sort_order()]
    top_rows = top_n_per_group(
        max_weights, keys, sort_order, list_size, "list_position"
    )
    latest_time = F.max(time_col).over(Window.partitionBy(*keys))
    return (
        top_rows.withColumn("_newest", latest_time)
        .filter(f"{time_col} = _newest")
        .drop("_newest")
    )


def rank_latest_batch(
    candidates: DataFrame,
    ranking: Ranking = Ranking(),
    time_col: str = "updatedate",
    keys: Sequence[str] = ("cuscode",),
) -> DataFrame:
    """Rank the candidates in each customer's latest batch, returning one row per list entry."""
    scored = add_weight(candidates.filter("cuscode is not null"), ranking.full_support)
    max_weights = get_max_weights(scored, [*keys, time_col])
    return get_latest_top_n(max_weights, keys, time_col, ranking.list_size).filter(
        "nextproductid is not null"
    )


def rank_all_batches(log: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """Rank the candidates per customer and run, returning one row per list entry."""
    scored = add_weight(log.filter("cuscode is not null"), ranking.full_support)
    return rank_groups(scored, BATCH_KEYS, ranking.list_size)


def aggregate_lists(ranked: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ranked entries into `(user_id, recommends, *extra_keys)`, one row per list."""
    return (
        ranked.groupBy("cuscode", *extra_keys)
        .agg(format_id_list(collect_ordered_ids("nextproductid")).alias("recommends"))
        .select(col("cuscode").alias("user_id"), "recommends", *extra_keys)
    )


def recommend(log: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """Return `(user_id, recommends)` for every customer whose latest batch has recommendations."""
    return aggregate_lists(rank_latest_batch(log, ranking))


def recommend_by_run_day(log: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """Return the final lists, with their `run_day`, after publishing each run day in order.

    Unlike in `recommend`, a day with no recommendations for a customer keeps their previous list.
    """
    dated_log = log.withColumn("run_day", to_day("updatedate"))
    daily_lists = aggregate_lists(
        rank_latest_batch(dated_log, ranking, keys=["cuscode", "run_day"]), "run_day"
    )
    return top_n_per_group(daily_lists, ["user_id"], [desc("run_day")], 1)


def recommend_for_customers(
    log: DataFrame, customers: int | DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Run `recommend` for one customer id, or for the ids in a single-column DataFrame."""
    if isinstance(customers, DataFrame):
        customer_ids = customers.toDF("id").select(
            col("id").cast("long").alias("cuscode")
        )
        return recommend(semi_join(log, customer_ids, ["cuscode"]), ranking)
    return recommend(log.filter(col("cuscode") == customers), ranking)


def preview_recommendations(
    log: DataFrame, max_rows: int = 10_000, ranking: Ranking = Ranking()
) -> DataFrame:
    """Run `recommend` on the latest `max_rows` log rows, selected deterministically."""
    # Rows older than the latest run with at least `max_rows` rows cannot be selected, so skip sorting them.
    large_runs = log.groupBy("updatedate").count().filter(col("count") >= max_rows)
    cutoff = large_runs.agg(F.max("updatedate")).first()[0]
    recent_rows = log.filter(in_time_range("updatedate", cutoff))

    tiebreakers = ["cuscode", "nextproductid", "tgoods", "producttotalorder"]
    sorted_rows = recent_rows.select("updatedate", *tiebreakers).orderBy(
        desc("updatedate"), *map(asc_nulls_last, tiebreakers)
    )
    return recommend(sorted_rows.limit(max_rows), ranking)


def explain_lists(log: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """Rank like `rank_latest_batch`, adding each entry's source purchase and source product count."""
    scored = add_weight(log.filter("cuscode is not null"), ranking.full_support)
    # Bitwise-invert the ids so a single max selects the highest weight, then the smallest ids.
    attribution = struct(
        col("weight").isNull().alias("unknown"),
        "weight",
        bitwise_not("wareskucode").alias("wareskucode"),
        bitwise_not("ordercode").alias("ordercode"),
    )
    max_weights = (
        scored.groupBy(*BATCH_KEYS, "nextproductid")
        .agg(
            F.max(attribution).alias("claim"),
            count_distinct("wareskucode").alias("source_count"),
        )
        .withColumn("weight", col("claim.weight"))
    )
    top_rows = get_latest_top_n(
        max_weights, ["cuscode"], "updatedate", ranking.list_size
    )
    return top_rows.filter("nextproductid is not null").select(
        "cuscode",
        "list_position",
        "nextproductid",
        "weight",
        bitwise_not("claim.wareskucode").alias("wareskucode"),
        bitwise_not("claim.ordercode").alias("ordercode"),
        "updatedate",
        "source_count",
    )


def build_list_versions(log: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """Build each customer's list history (SCD Type 2), with a validity period for each version."""
    lists = aggregate_lists(rank_all_batches(log, ranking), "updatedate")
    # Each customer now has at most one row per run, so large accounts cannot skew this window.
    user_window = Window.partitionBy("user_id").orderBy("updatedate")
    is_change = ~col("recommends").eqNullSafe(lag("recommends").over(user_window))
    return (
        lists.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "user_id",
            row_number().over(user_window).alias("version_no"),
            "recommends",
            col("updatedate").alias("valid_from"),
            lead("updatedate").over(user_window).alias("valid_to"),
        )
    )


def get_latest_batches(log: DataFrame) -> DataFrame:
    """Return all log rows in each customer's latest batch, excluding null customer ids."""
    return get_latest_rows(log.filter("cuscode is not null"), ["cuscode"], "updatedate")


def _list_sort_order() -> list[Column]:
    return [desc_nulls_first("weight"), asc("nextproductid")]
