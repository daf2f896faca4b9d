"""Metrics computed from bounded-size sketches, each with a documented error bound."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    zeroifnull,
)

from nextbuy.functions.scores import is_finite
from nextbuy.functions.times import to_day
from nextbuy.operators.baskets import PAIR, History
from nextbuy.operators.ranking import add_weight
from nextbuy.operators.skew import hash_salt
from nextbuy.rules import Ranking

_COUNTERS_PER_FREQUENT_PAIR = 20


def build_daily_reach_sketches(log: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the customers per recommended product and run day.

    At the default precision a sketch takes at most 16 KiB and has a relative error of about 0.8%.
    """
    valid_rows = log.filter("cuscode is not null and nextproductid is not null")
    return valid_rows.groupBy(
        "nextproductid", to_day("updatedate").alias("run_day")
    ).agg(hll_sketch_agg("cuscode", precision).alias("customers"))


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into each product's `run_days` and approximate distinct customer count."""
    merged_sketch = hll_union_agg("customers", allowDifferentLgConfigK=True)
    return sketches.groupBy("nextproductid").agg(
        count("*").alias("run_days"), hll_sketch_estimate(merged_sketch).alias("reach")
    )


def estimate_weight_quantiles(
    log: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
    ranking: Ranking = Ranking(),
) -> DataFrame:
    """Estimate weight percentiles per run, with a relative rank error of at most `1 / accuracy`."""
    scored = add_weight(log.filter(is_finite("tgoods")), ranking.full_support)
    fractions = [percentile / 100 for percentile in percentiles]
    run_stats = scored.groupBy("updatedate").agg(
        count("*").alias("row_count"),
        percentile_approx("weight", fractions, accuracy).alias("weight"),
        lit(list(percentiles)).alias("pct"),
    )
    quantiles = run_stats.select(
        "updatedate", "row_count", inline(arrays_zip("pct", "weight"))
    )
    return quantiles.select("updatedate", "pct", "row_count", "weight")


def find_frequent_transitions(
    purchases: DataFrame, inverse_support: int = 5000
) -> DataFrame:
    """Return the product pairs that make up at least `1 / inverse_support` of all transitions.

    The first pass counts pairs into a fixed number of hash buckets. A frequent pair always falls in
    a frequent bucket, so the second pass counts only the pairs in those buckets (Fang et al.,
    1998). The resulting counts are exact.
    """
    history = History.of(purchases)
    transition_count = history.steps.agg(
        zeroifnull(F.sum(col("size") * col("next_size")))
    )
    total = transition_count.first()[0]

    def find_frequent_keys(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).count().filter(col("count") * inverse_support >= total)

    # A pair cannot occur more often than either product, so prune infrequent products before pairing.
    history = history.only(find_frequent_keys(history.items, "wareskucode"))
    bucket = hash_salt(PAIR, _COUNTERS_PER_FREQUENT_PAIR * inverse_support).alias(
        "counter"
    )
    transitions = history.transitions().select(*PAIR, bucket)
    # Safe to broadcast: at most `inverse_support` buckets can reach the threshold.
    frequent_buckets = broadcast(find_frequent_keys(transitions, "counter"))
    return find_frequent_keys(
        transitions.join(frequent_buckets, "counter", "left_semi"), *PAIR
    ).select(
        *PAIR,
        col("count").alias("estimated_frequency"),
        lit(total).cast("long").alias("total_transitions"),
    )
