"""Offline evaluation of recommendation lists against subsequent purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from nextbuy.functions.times import TimeLike, to_day, seconds_between, in_time_range
from nextbuy.operators.baskets import BASKET, BASKET_ORDER, History, basket_items
from nextbuy.operators.candidates import ranking_neighbours
from nextbuy.operators.model import build_transition_model
from nextbuy.operators.ordered import as_of_join, add_running_total
from nextbuy.operators.ranking import (
    BATCH_KEYS,
    get_latest_batches,
    rank_all_batches,
    rank_groups,
    add_weight,
)
from nextbuy.operators.skew import flag_presence, skew_join, repartition_for_fanout
from nextbuy.rules import Ranking
from nextbuy.schemas import MONEY_TOTAL
from nextbuy.sources.scratch import materialize

NOT_LISTED = 0
NO_LIST = -1


def count_next_order_hits(
    log: DataFrame, purchases: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Count, per run, the lists followed by an order and those whose next order contained a hit."""
    entries = materialize(rank_all_batches(log, ranking).drop("weight"))
    items = materialize(basket_items(purchases))
    lists = entries.filter("list_position = 1").select(*BATCH_KEYS)
    next_orders = as_of_join(
        lists, items, ["cuscode"], "updatedate", BASKET_ORDER, forward=True
    )

    with_next_order = skew_join(entries, next_orders, BATCH_KEYS)
    outcomes = flag_presence(with_next_order, items, [*BASKET, "nextproductid"], "hit")
    per_list = outcomes.groupBy(*BATCH_KEYS).agg(
        bool_or(isnotnull("ordercode")).alias("was_followed"),
        F.min(when(col("hit"), col("list_position"))).alias("first_hit"),
    )
    reciprocal_rank = when(col("was_followed"), zeroifnull(1 / col("first_hit")))
    return per_list.groupBy("updatedate").agg(
        count("*").alias("list_count"),
        count_if("was_followed").alias("followed"),
        count("first_hit").alias("hit_count"),
        avg(reciprocal_rank).alias("mean_reciprocal_rank"),
    )


def backtest(
    purchases: DataFrame, cutoff: TimeLike, ranking: Ranking = Ranking()
) -> DataFrame:
    """Train on purchases before `cutoff` and evaluate on each customer's first held-out basket."""
    items = materialize(basket_items(purchases))
    is_training = in_time_range("createdate", end=cutoff)
    basket = struct(*BASKET_ORDER)
    customers = materialize(
        items.groupBy("cuscode")
        .agg(
            F.max(when(is_training, basket)).alias("last_seen"),
            F.min(when(~is_training, basket)).alias("first_unseen"),
        )
        .dropna()
    )

    def get_basket_products(basket_col: str) -> DataFrame:
        matched = skew_join(
            items, customers.select("cuscode", f"{basket_col}.*"), BASKET, "left_semi"
        )
        return matched.select("cuscode", "wareskucode")

    model = build_transition_model(History.of(items.filter(is_training)))
    neighbours = add_weight(
        ranking_neighbours(model, ranking.neighbours), ranking.full_support
    )
    scored = skew_join(get_basket_products("last_seen"), neighbours, ["wareskucode"])
    entries = rank_groups(scored, ["cuscode"], ranking.list_size)
    ground_truth = get_basket_products("first_unseen")
    entries = flag_presence(entries, ground_truth, ["cuscode", "nextproductid"], "hit")
    scores = entries.groupBy("cuscode").agg(
        count("*").cast("int").alias("list_length"),
        count_if("hit").cast("int").alias("hit_count"),
        F.min(when(col("hit"), col("list_position"))).alias("first_hit"),
    )
    customer_scores = customers.select("cuscode").join(scores, "cuscode", "left")
    return customer_scores.fillna(0, ["list_length", "hit_count"])


def run_parameter_sweep(
    log: DataFrame,
    purchases: DataFrame,
    cutoff: TimeLike,
    thresholds: Sequence[int] = (30, 100, 300, 1000),
    list_sizes: Sequence[int] = (5, 10, 30),
) -> DataFrame:
    """Count subsequent hits for lists built at `cutoff`, per damping threshold and list size.

    Lists are ranked once per threshold, since a shorter list is a prefix of a longer one.
    """
    threshold_col = explode(lit(list(thresholds))).alias("threshold")
    list_size_col = explode(lit(list(list_sizes))).alias("list_size")
    pair_keys = ["cuscode", "nextproductid"]
    param_cols = ["threshold", "list_size"]

    candidates = get_latest_batches(log.filter(in_time_range("updatedate", end=cutoff)))
    candidates = candidates.select(*pair_keys, "tgoods", "producttotalorder").distinct()
    scored = add_weight(
        repartition_for_fanout(candidates, *pair_keys).select("*", threshold_col),
        col("threshold"),
    )
    entries = rank_groups(scored, ["cuscode", "threshold"], max(list_sizes))
    ground_truth = purchases.filter(in_time_range("createdate", cutoff)).select(
        "cuscode", "wareskucode"
    )
    per_customer = (
        flag_presence(entries, ground_truth, pair_keys, "hit")
        .select("*", list_size_col)
        .filter("list_position <= list_size")
        .groupBy(*param_cols, "cuscode")
        .agg(count("*").alias("entries"), count_if("hit").alias("hits"))
    )
    param_grid = (
        log.sparkSession.range(1).select(threshold_col).select("*", list_size_col)
    )
    return (
        per_customer.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*param_cols)
        .agg(
            zeroifnull(F.sum("entries")).alias("recommended"),
            zeroifnull(F.sum("hits")).alias("hit_count"),
            count_if(col("hits") > 0).alias("customers_hit"),
        )
    )


def compute_revenue_by_position(
    log: DataFrame, purchases: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Aggregate daily revenue by the product's position in the customer's list at purchase time.

    The position is `NOT_LISTED` if the product was not in the list, or `NO_LIST` if the customer
    had no batch yet.
    """
    dated_purchases = purchases.filter("createdate is not null")
    sales = materialize(
        dated_purchases.select("cuscode", "createdate", "wareskucode", "amt")
    )
    sales = sales.withColumnRenamed("wareskucode", "nextproductid")
    batches = log.select(*BATCH_KEYS).distinct()
    sales = as_of_join(sales, batches, ["cuscode"], "createdate", ["updatedate"])
    sales = skew_join(
        sales, rank_all_batches(log, ranking), [*BATCH_KEYS, "nextproductid"], "left"
    )
    fallback_position = when(isnull("updatedate"), NO_LIST).otherwise(NOT_LISTED)
    return sales.groupBy(
        to_day("createdate").alias("order_day"),
        coalesce("list_position", fallback_position).alias("list_position"),
    ).agg(
        count("*").alias("line_count"), F.sum("amt").cast(MONEY_TOTAL).alias("revenue")
    )


def compute_reorder_intervals(purchases: DataFrame) -> DataFrame:
    """Compute each product's exact median and 90th percentile time to the customer's next order.

    Both are derived from cumulative counts, so a best seller's intervals are never held in memory.
    """
    interval = seconds_between(col("createdate"), col("next_createdate")).alias("wait")
    counts = materialize(
        History.of(purchases).departures().groupBy("wareskucode", interval).count()
    )
    totals = counts.groupBy("wareskucode").agg(F.sum("count").alias("wait_count"))
    cumulative = add_running_total(
        counts, ["wareskucode"], ["wait"], col("count"), "so_far"
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("wait_count") * percent, col("wait"))
        )

    return (
        skew_join(cumulative, totals, ["wareskucode"])
        .groupBy("wareskucode", "wait_count")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )
