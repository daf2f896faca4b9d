"""Named queries that use approximate algorithms for counts, quantiles and similarity."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.jobs.reach import estimate_reach, build_daily_sketches
from nextbuy.operators.similarity import find_similar_products
from nextbuy.operators.sketches import (
    find_frequent_transitions,
    estimate_weight_quantiles,
)
from nextbuy.plans import sql
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop


def approx_candidate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per candidate product from persisted daily sketches."""
    sketch_path = new_scratch_dir(spark, "reach_sketches")
    build_daily_sketches(Shop(spark, data_dir), sketch_path)
    return estimate_reach(spark, sketch_path)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate weight quantiles per run to detect drift caused by model changes."""
    return estimate_weight_quantiles(Shop(spark, data_dir).table("candidate_log"))


def approx_frequent_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent next-purchase transitions without keeping a count for every pair."""
    return find_frequent_transitions(Shop(spark, data_dir).purchases())


APPROX_FREQUENT_TRANSITIONS_SQL = f"""
WITH {sql.BASKETS_CTE}
SELECT wareskucode, nextproductid, count(*) AS estimated_frequency,
       (sum(count(*)) OVER ())::BIGINT AS total_transitions
FROM transitions GROUP BY wareskucode, nextproductid
QUALIFY estimated_frequency * 5000 >= total_transitions
"""


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with Jaccard-similar next-purchase sets, such as pack-size variants."""
    return find_similar_products(Shop(spark, data_dir).table("item_model"))


APPROX_SIMILAR_PRODUCTS_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY wareskucode) AS size
    FROM (SELECT DISTINCT wareskucode, nextproductid FROM item_model)
    WHERE wareskucode IS NOT NULL AND nextproductid IS NOT NULL QUALIFY size >= 5
)
SELECT a.wareskucode AS product_a, b.wareskucode AS product_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (nextproductid) WHERE a.wareskucode < b.wareskucode
GROUP BY product_a, product_b, a.size, b.size HAVING similarity >= 0.5
"""
