"""Alternative recommendation lists built from the same candidates and weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, coalesce, col, desc

from nextbuy.functions.id_lists import collect_ordered_ids, format_id_list
from nextbuy.operators.candidates import ranking_neighbours
from nextbuy.operators.purchases import (
    VISIT_KEYS,
    best_sellers,
    filter_identified_purchases,
)
from nextbuy.operators.ranking import (
    get_max_weights,
    aggregate_lists,
    get_latest_batches,
    rank_groups,
    rank_latest_batch,
    add_weight,
)
from nextbuy.operators.skew import (
    get_latest_rows,
    anti_join,
    skew_join,
    top_n_per_group,
)
from nextbuy.operators.visits import compute_top_visit_weights
from nextbuy.rules import Ranking
from nextbuy.sources.scratch import materialize


def get_last_visit_products(purchases: DataFrame) -> DataFrame:
    """Return the distinct `(cuscode, createdate, wareskucode)` rows of each customer's last visit."""
    visit_products = filter_identified_purchases(purchases).select(
        *VISIT_KEYS, "wareskucode"
    )
    return get_latest_rows(
        materialize(visit_products.distinct()), ["cuscode"], "createdate"
    )


def build_last_visit_lists(
    purchases: DataFrame, model: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Build a list for every customer with a purchase, from their last visit regardless of its age."""
    neighbours = add_weight(
        ranking_neighbours(model, ranking.neighbours), ranking.full_support
    )
    scored, num_partitions = compute_top_visit_weights(
        get_last_visit_products(purchases), neighbours, ranking
    )
    scored = scored.repartition(num_partitions, "cuscode")
    lists = aggregate_lists(
        rank_groups(scored, VISIT_KEYS, ranking.list_size), "createdate"
    )
    return lists.withColumnRenamed("createdate", "last_purchase")


def build_unpurchased_lists(
    log: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Build lists without delisted or already purchased products; lower-ranked candidates move up."""
    scored = add_weight(get_latest_batches(log), ranking.full_support)
    catalogue = products.select(col("wareskucode").alias("nextproductid"))
    in_catalogue = skew_join(scored, catalogue, ["nextproductid"], "left_semi")
    purchased = purchases.withColumnRenamed("wareskucode", "nextproductid")
    unpurchased = anti_join(in_catalogue, purchased, ["cuscode", "nextproductid"])
    return aggregate_lists(rank_groups(unpurchased, ["cuscode"], ranking.list_size))


def build_padded_lists(
    log: DataFrame, orders: DataFrame, contents: DataFrame, ranking: Ranking = Ranking()
) -> DataFrame:
    """Build a full-length list for every known customer: personalized entries, then best sellers.

    Fetching `list_size` best sellers is always enough: each one dropped as a duplicate corresponds
    to a position that is already filled.
    """
    personalized = (
        rank_latest_batch(log, ranking)
        .groupBy("cuscode")
        .agg(collect_ordered_ids("nextproductid").alias("own"))
    )
    customers = (
        orders.select("cuscode").union(log.select("cuscode")).dropna().distinct()
    )
    personalized_ids = coalesce("own", array().cast("array<bigint>"))
    padded_ids = array_union(
        personalized_ids, best_sellers(contents, ranking.list_size).scalar()
    )
    return customers.join(personalized, "cuscode", "left").select(
        col("cuscode").alias("user_id"),
        format_id_list(F.slice(padded_ids, 1, ranking.list_size)).alias("recommends"),
        F.size(personalized_ids).alias("own_count"),
    )


def build_product_audiences(
    log: DataFrame, size: int = 100, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return each product's top `size` customers, ranked by its weight in their latest batch."""
    valid_candidates = get_latest_batches(log).filter(
        "nextproductid is not null and tgoods is not null"
    )
    max_weights = get_max_weights(
        add_weight(valid_candidates, ranking.full_support), ["cuscode"]
    )
    top = top_n_per_group(
        max_weights,
        ["nextproductid"],
        [desc("weight"), "cuscode"],
        size,
        "audience_rank",
    )
    return top.select("nextproductid", "audience_rank", "cuscode", "weight")
