"""Data quality checks on the inputs and outputs of the daily jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from nextbuy.functions.times import day_after, to_day
from nextbuy.operators.baskets import PAIR
from nextbuy.operators.candidates import top_neighbours
from nextbuy.operators.purchases import (
    filter_identified_purchases,
    is_paid,
    is_source_eligible,
    is_status_eligible,
)
from nextbuy.operators.serving import (
    SITE_USER_KEYS,
    explode_list_entries,
    count_set_changes,
)
from nextbuy.operators.skew import flag_presence, get_latest_rows, anti_join, skew_join
from nextbuy.rules import ACTIVE_STATUS, MAIN_SITE_ID, EligibilityRules, Ranking
from nextbuy.schemas import MONEY_TOTAL
from nextbuy.sources.scratch import materialize_and_measure


def build_eligibility_funnel(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    rules: EligibilityRules = EligibilityRules(),
) -> DataFrame:
    """Aggregate order line counts and amounts by day and outcome: `eligible` or first failed rule."""
    order_outcome = (
        when(~is_status_eligible(rules), "status")
        .when(~is_source_eligible(rules), "source")
        .otherwise("eligible")
    )
    # Duplicate headers multiply a line's count and amount; pre-aggregate them to avoid join fan-out.
    headers = orders.groupBy(
        "ordercode",
        to_day("createdate").alias("day"),
        order_outcome.alias("order_outcome"),
    ).agg(count("*").alias("headers"))
    enriched_lines = skew_join(lines, headers, ["ordercode"], "left").fillna(
        {"order_outcome": "no_order", "headers": 1}
    )
    enriched_lines = flag_presence(
        enriched_lines, products.select("wareskucode"), ["warecode"], "in_catalogue"
    )
    outcome = (
        when(col("order_outcome") != "eligible", col("order_outcome"))
        .when(~is_paid(), "amount")
        .when(~col("in_catalogue"), "no_product")
        .otherwise("eligible")
    )
    order_day = coalesce(col("day").cast("string"), lit("unknown"))
    amount = zeroifnull(F.sum(col("amt") * col("headers").cast("decimal(18,0)")))
    return enriched_lines.groupBy(
        order_day.alias("order_day"), outcome.alias("outcome")
    ).agg(
        F.sum("headers").alias("line_count"), amount.cast(MONEY_TOTAL).alias("amount")
    )


def profile_batches(log: DataFrame, ranking: Ranking = Ranking()) -> DataFrame:
    """Return per-run size and data quality metrics, daily run number and gap since the last run."""
    count_cols = ("row_count", "unusable_rows", "null_score_rows", "damped_rows")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    is_usable = isnotnull("cuscode") & isnotnull("nextproductid")
    pair_stats = log.groupBy("updatedate", "cuscode", "nextproductid").agg(
        count("*").alias("row_count"),
        count_if(~is_usable).alias("unusable_rows"),
        count_if(isnull("tgoods")).alias("null_score_rows"),
        count_if(col("producttotalorder") < ranking.full_support).alias("damped_rows"),
    )
    customer_stats = pair_stats.groupBy("updatedate", "cuscode").agg(
        *sum_exprs, count_if(is_usable).alias("pair_count")
    )
    customer_row_count = when(isnotnull("cuscode"), col("row_count")).otherwise(0)
    run_stats = customer_stats.groupBy("updatedate").agg(
        *sum_exprs,
        count("cuscode").alias("customers"),
        F.sum("pair_count").alias("pair_count"),
        F.max(customer_row_count).alias("largest_customer_rows"),
    )
    run_day = to_day("updatedate")
    run_no = row_number().over(Window.partitionBy(run_day).orderBy("updatedate"))
    # The collected array has one entry per day, so it stays small regardless of log volume.
    run_days = log.select(run_day.alias("day")).distinct().agg(collect_list("day"))
    run_stats = run_stats.withColumn("run_no", run_no).withColumn(
        "run_days", run_days.scalar()
    )
    gap_days = datediff(
        run_day, array_max(F.filter("run_days", lambda day: day < run_day))
    )
    return run_stats.select(
        "updatedate",
        "run_no",
        when(col("run_no") == 1, gap_days).otherwise(0).alias("days_since_previous"),
        "row_count",
        "customers",
        "pair_count",
        *count_cols[1:],
        "largest_customer_rows",
    )


def missed_buyers(purchases: DataFrame, log: DataFrame, model: DataFrame) -> DataFrame:
    """Return buyers missing from the batch on the day after their purchase, with the likely reason.

    The reason is `no_run` if there was no run that day, `no_model` if their latest purchase is not
    in the model, and `not_seen` otherwise. Only days within the log's date range are considered.
    """
    served, date_range = materialize_and_measure(
        log.select("cuscode", to_day("updatedate").alias("run_day")).distinct(),
        first=F.min("run_day"),
        last=F.max("run_day"),
    )
    run_days = served.select("run_day")
    purchases_in_range = (
        filter_identified_purchases(purchases)
        .withColumn("run_day", day_after("createdate"))
        .filter(col("run_day").between(date_range["first"], date_range["last"]))
    )
    unserved = anti_join(purchases_in_range, served, ["cuscode", "run_day"])
    unserved = flag_presence(
        unserved, model.select("wareskucode"), ["wareskucode"], "modelled"
    )
    missed = unserved.groupBy("cuscode", "run_day").agg(
        F.max(struct("createdate", "modelled")).alias("last")
    )
    reason = (
        when(~col("had_run"), "no_run")
        .when(~col("last.modelled"), "no_model")
        .otherwise("not_seen")
    )
    return flag_presence(missed, run_days, ["run_day"], "had_run").select(
        "cuscode",
        "run_day",
        col("last.createdate").alias("last_purchase"),
        reason.alias("reason"),
    )


def find_stale_rows(serving: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return active users who have ordered since their list was last refreshed, per site."""
    last_refreshed = (
        serving.filter(col("status") == ACTIVE_STATUS)
        .filter("site_id is not null and user_id is not null")
        .groupBy(*SITE_USER_KEYS)
        .agg(F.max("update_date").alias("refreshed_at"))
    )
    orders = (
        filter_identified_purchases(purchases)
        .groupBy(col("cuscode").alias("user_id"), "ordercode")
        .agg(F.max("createdate").alias("createdate"))
    )
    return (
        skew_join(orders, last_refreshed, ["user_id"])
        .filter("refreshed_at is null or createdate > refreshed_at")
        .groupBy(*SITE_USER_KEYS, "refreshed_at")
        .agg(
            count("*").alias("orders_since"), F.max("createdate").alias("last_purchase")
        )
    )


def compute_product_exposure(
    serving: DataFrame, products: DataFrame, site_id: int = MAIN_SITE_ID
) -> DataFrame:
    """Return each catalogue product's active user counts and best list position on a site."""
    active_lists = serving.filter(
        (col("site_id") == site_id) & (col("status") == ACTIVE_STATUS)
    )
    per_user = (
        explode_list_entries(active_lists.filter("user_id is not null"), "user_id")
        .groupBy(col("product_id").alias("wareskucode"), "user_id")
        .agg(F.min("entry_no").alias("entry_no"))
    )
    per_product = per_user.groupBy("wareskucode").agg(
        count("*").alias("user_count"),
        count_if(col("entry_no") <= 5).alias("top_five_users"),
        F.min("entry_no").alias("best_position"),
    )
    exposure = products.select("wareskucode").join(per_product, "wareskucode", "left")
    return exposure.fillna(0, ["user_count", "top_five_users"])


def find_coverage_gaps(
    purchases: DataFrame,
    model: DataFrame,
    products: DataFrame,
    min_neighbours: int = Ranking.neighbours,
) -> DataFrame:
    """Return sales of purchased products with fewer than `min_neighbours` catalogue neighbours."""
    catalogue = products.select(col("wareskucode").alias("nextproductid"))
    neighbour_counts = (
        skew_join(
            model.select(*PAIR).distinct(), catalogue, ["nextproductid"], "left_semi"
        )
        .groupBy("wareskucode")
        .agg(count("*").alias("neighbour_count"))
    )
    sales = purchases.groupBy("wareskucode").agg(
        count_distinct("ordercode").alias("order_count"),
        F.sum("amt").cast(MONEY_TOTAL).alias("revenue"),
    )
    return (
        sales.join(neighbour_counts, "wareskucode", "left")
        .fillna(0, "neighbour_count")
        .filter(col("neighbour_count") < min_neighbours)
        .join(products, "wareskucode")
        .select("wareskucode", "warename", "neighbour_count", "order_count", "revenue")
    )


def compute_model_drift(
    log: DataFrame, model: DataFrame, limit: int = Ranking.neighbours
) -> DataFrame:
    """Compare each logged product's current top neighbours with those in its latest batch."""
    logged_pairs = log.groupBy(*PAIR).agg(F.max("updatedate").alias("updatedate"))
    last_logged = logged_pairs.groupBy("wareskucode").agg(
        F.max("updatedate").alias("last_logged")
    )
    previous_pairs = get_latest_rows(
        logged_pairs, ["wareskucode"], "updatedate"
    ).select(*PAIR, lit(False))
    current_pairs = top_neighbours(model.select(*PAIR, "frequency"), limit)
    all_pairs = current_pairs.select(*PAIR, lit(True).alias("is_new")).union(
        previous_pairs
    )
    changes = count_set_changes(all_pairs.filter("nextproductid is not null"), *PAIR)
    count_cols = ["kept", "added", "dropped"]
    return (
        last_logged.join(changes, "wareskucode", "left")
        .fillna(0, count_cols)
        .withColumn("overlap", try_divide("kept", sum(map(col, count_cols))))
    )
