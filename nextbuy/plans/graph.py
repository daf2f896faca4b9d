"""Named queries that run graph algorithms on the item model."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import graph, walks
from nextbuy.plans import sql
from nextbuy.sources.shop import Shop

_STRENGTH_RANK = (
    "row_number() OVER (PARTITION BY source ORDER BY strength DESC, target)"
)


def extend_model_two_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-hop neighbours as extra candidates for products with sparse model coverage."""
    return walks.two_hop_neighbours(Shop(spark, data_dir).table("item_model"))


EXTEND_MODEL_TWO_HOPS_SQL = f"""
WITH {sql.EDGES_CTE}, kept AS (FROM edges QUALIFY {_STRENGTH_RANK} <= 20), paths AS (
    SELECT a.source AS wareskucode, b.target AS nextproductid, a.target AS via_product,
           a.strength * b.strength AS score
    FROM kept a JOIN kept b ON b.source = a.target
    WHERE b.target <> a.source
      AND NOT EXISTS (FROM kept d WHERE d.source = a.source AND d.target = b.target)
    QUALIFY row_number() OVER (PARTITION BY a.source, b.target ORDER BY score DESC, a.target) = 1
)
SELECT wareskucode,
       row_number() OVER (PARTITION BY wareskucode ORDER BY score DESC, nextproductid)::INT
           AS list_position,
       nextproductid, via_product, score
FROM paths QUALIFY list_position <= 20
"""


def recommend_by_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products using a three-step random walk from each customer's latest purchases."""
    shop = Shop(spark, data_dir)
    return walks.random_walk_lists(
        shop.table("candidate_log"), shop.table("item_model")
    )


def product_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the next-purchase graph."""
    return graph.pagerank(Shop(spark, data_dir).table("item_model"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities in the next-purchase graph."""
    return graph.detect_communities(Shop(spark, data_dir).table("item_model"))


def product_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the product graph, using only high-weight edges."""
    return graph.find_product_components(Shop(spark, data_dir).table("item_model"))


PRODUCT_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE strong AS (
    SELECT wareskucode AS a, nextproductid AS b FROM item_model
    WHERE wareskucode <> nextproductid AND isfinite(tgoods) AND tgoods >= 0.2
), links AS (SELECT DISTINCT * FROM (FROM strong UNION ALL SELECT b, a FROM strong)),
reached AS (
    SELECT a AS origin, a AS product_id FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = product_id WHERE b > origin
), labelled AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
"""
