"""Weighted candidates per customer visit, exploded only in the task that aggregates them.

Each purchased product is shuffled as one row with its neighbours in arrays. Only large visits, such
as a bulk account's, are exploded before the shuffle and spread across tasks by recommended product.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode_outer,
    get,
    inline_outer,
    struct,
    transform,
    when,
)

from nextbuy.functions.times import to_day
from nextbuy.operators.lanes import TimeBuckets
from nextbuy.operators.purchases import VISIT_KEYS
from nextbuy.operators.ranking import get_max_weights, get_latest_top_n
from nextbuy.operators.skew import flag_presence, skew_join
from nextbuy.rules import Ranking
from nextbuy.sources.scratch import materialize

CANDIDATES_PER_TASK = 1_000_000
LARGE_VISIT = 1000


def compute_visit_weights(
    purchases: DataFrame,
    neighbours: DataFrame,
    ranking: Ranking,
    extra_candidates: DataFrame | None = None,
) -> tuple[DataFrame, TimeBuckets]:
    """Return the maximum weight per visit and recommended product, and the time buckets used.

    Rows are `(lane, cuscode, createdate, nextproductid, weight)`, where `lane` is the bucket id, and
    are partitioned by visit day. A purchased product without weighted `neighbours` yields a row
    with a null product, so its visit is retained. `extra_candidates` adds further visit candidates.
    """
    purchases = materialize(purchases.select(*VISIT_KEYS, "wareskucode"))
    visits = purchases.select(*VISIT_KEYS)
    period = to_day("createdate").alias("period")
    if extra_candidates is not None:
        extra_candidates = materialize(extra_candidates)
        visits = visits.union(extra_candidates.select(*VISIT_KEYS))
    purchases_per_task = math.ceil(CANDIDATES_PER_TASK / max(ranking.neighbours, 1))
    buckets = TimeBuckets.of(visits.select(period), purchases_per_task)
    large_visits = (
        visits.groupBy(*VISIT_KEYS).count().filter(col("count") > LARGE_VISIT)
    )
    large_visits = materialize(large_visits.drop("count"))

    candidate_struct = struct("nextproductid", "weight")
    neighbour_lists = neighbours.groupBy("wareskucode").agg(
        collect_list(candidate_struct).alias("offers")
    )
    purchases = flag_presence(purchases, large_visits, VISIT_KEYS, "is_large")
    candidates = skew_join(purchases, neighbour_lists, ["wareskucode"], "left")
    candidates = candidates.select(*VISIT_KEYS, "is_large", "offers")
    if extra_candidates is not None:
        extra_candidates = flag_presence(
            extra_candidates, large_visits, VISIT_KEYS, "is_large"
        )
        candidates = candidates.union(
            extra_candidates.select(*VISIT_KEYS, "is_large", array(candidate_struct))
        )

    singleton_arrays = transform("offers", lambda x: array(x))
    chunks = when(col("is_large"), singleton_arrays).otherwise(array("offers"))
    chunked = candidates.select(
        *VISIT_KEYS, "is_large", explode_outer(chunks).alias("bundle")
    )
    chunked = chunked.select(
        *VISIT_KEYS, "is_large", period, "bundle.nextproductid", "bundle.weight"
    )
    partitioned = buckets.deal(
        chunked, "cuscode", when(col("is_large"), get("nextproductid", 0))
    )
    scored = partitioned.select(
        "lane", *VISIT_KEYS, inline_outer(arrays_zip("nextproductid", "weight"))
    )
    return get_max_weights(scored, ["lane", *VISIT_KEYS]), buckets


def compute_top_visit_weights(
    purchases: DataFrame, neighbours: DataFrame, ranking: Ranking
) -> tuple[DataFrame, int]:
    """Return the `compute_visit_weights` rows that can enter a list, and a partition count for them.

    Each customer, even a bulk account, keeps at most `ranking.list_size` rows per bucket.
    """
    max_weights, buckets = compute_visit_weights(purchases, neighbours, ranking)
    top_rows = get_latest_top_n(
        max_weights, ["lane", "cuscode"], "createdate", ranking.list_size
    )
    return top_rows.drop("lane", "list_position"), buckets.count
