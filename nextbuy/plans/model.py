"""Named queries that build, extend and validate the item model."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.jobs.model import build_model, validate_model, merge_day
from nextbuy.operators.chains import purchase_chains
from nextbuy.operators.namesakes import infer_cold_start_neighbours
from nextbuy.plans import sql
from nextbuy.plans.scenario import LAST_FULL_DAY
from nextbuy.sources.scratch import new_scratch_dir
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import store


def build_next_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-purchase model from order history and persist it for the daily job."""
    return build_model(Shop(spark, data_dir), new_scratch_dir(spark, "item_model"))


BUILD_NEXT_PURCHASE_MODEL_SQL = f"""
WITH {sql.BASKETS_CTE}, {sql.counted_model_cte()}
SELECT c.wareskucode, producttotalorder, notlastnum, nextproductid, warename AS nextproductname,
       frequency, tgoods
FROM counted c JOIN products p ON p.wareskucode = nextproductid
"""


def merge_day_into_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge one day's transitions into the model's pair counts."""
    return merge_day(
        Shop(spark, data_dir), new_scratch_dir(spark, "pair_counts"), LAST_FULL_DAY
    )


MERGE_DAY_INTO_MODEL_SQL = f"""
WITH {sql.BASKETS_CTE}, observed AS (
    SELECT wareskucode, nextproductid, count(*) AS seen FROM transitions
    WHERE next_createdate::DATE = DATE '{LAST_FULL_DAY}' GROUP BY ALL
), known AS (
    SELECT wareskucode, nextproductid, coalesce(max(frequency), 0) AS held FROM item_model
    WHERE wareskucode IS NOT NULL AND nextproductid IS NOT NULL GROUP BY ALL
)
SELECT wareskucode, nextproductid, coalesce(held, 0) + coalesce(seen, 0) AS frequency,
       coalesce(seen, 0) AS added,
       CASE WHEN held IS NULL THEN 'insert' WHEN seen > 0 THEN 'update' ELSE 'keep' END
           AS change_kind
FROM known FULL JOIN observed USING (wareskucode, nextproductid)
"""


def validate_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate an incoming model before use, counting failed rows per data quality rule."""
    return validate_model(
        Shop(spark, data_dir), new_scratch_dir(spark, "model_failures")
    )


VALIDATE_ITEM_MODEL_SQL = """
WITH flags AS (
    SELECT wareskucode IS NULL OR nextproductid IS NULL AS null_id,
           producttotalorder IS NULL OR notlastnum IS NULL OR frequency IS NULL OR tgoods IS NULL
               AS null_figure,
           tgoods < 0 OR tgoods > 1 OR isnan(tgoods) AS score_range,
           frequency < 1 OR frequency > notlastnum OR notlastnum > producttotalorder AS count_order,
           (wareskucode IS NOT NULL AND wareskucode NOT IN (SELECT wareskucode FROM products))
               OR (nextproductid IS NOT NULL
                   AND nextproductid NOT IN (SELECT wareskucode FROM products)) AS unknown_product,
           NOT null_id AND count(*) OVER (PARTITION BY wareskucode, nextproductid) > 1
               AS repeated_pair,
           wareskucode IS NOT NULL
               AND count(DISTINCT producttotalorder) OVER (PARTITION BY wareskucode) > 1
               AS mixed_support
    FROM item_model
), counts AS (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
SELECT rule_name, failed_rows, (SELECT count(*) FROM item_model) AS total_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule_name VALUE failed_rows)
"""


def mine_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four products bought in consecutive orders."""
    return purchase_chains(Shop(spark, data_dir).purchases())


MINE_PURCHASE_SEQUENCES_SQL = f"""
WITH RECURSIVE {sql.BASKETS_CTE}, chains AS (
    SELECT cuscode, basket_no, [wareskucode] AS ids FROM baskets
    UNION ALL
    SELECT b.cuscode, b.basket_no, list_append(ids, b.wareskucode)
    FROM chains c JOIN baskets b ON b.cuscode = c.cuscode AND b.basket_no = c.basket_no + 1
    WHERE len(ids) < 4
)
SELECT array_to_string(ids, ',') AS product_chain, len(ids)::INT AS chain_length,
       count(DISTINCT cuscode) AS customer_count
FROM chains WHERE len(ids) > 1 GROUP BY ids HAVING customer_count >= 3
"""


def borrow_neighbours_for_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist neighbours for cold-start products, copied from the most similarly named product."""
    shop = Shop(spark, data_dir)
    neighbours_df = infer_cold_start_neighbours(
        shop.table("products"), shop.table("item_model")
    )
    return store(neighbours_df, new_scratch_dir(spark, "borrowed_neighbours"))


BORROW_NEIGHBOURS_FOR_NEW_PRODUCTS_SQL = r"""
WITH usable AS (
    SELECT wareskucode AS donor_id, nextproductid,
           if(bool_or(frequency IS NULL), NULL, max(frequency)) AS frequency
    FROM item_model WHERE wareskucode IN (SELECT wareskucode FROM products)
                      AND nextproductid IN (SELECT wareskucode FROM products) GROUP BY ALL
), named AS (
    SELECT wareskucode, wareskucode IN (SELECT donor_id FROM usable) AS modelled,
           list_distinct(regexp_extract_all(
               translate(warename, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[\p{L}\p{Nd}]+'
           )) AS words
    FROM products
), uses AS (
    SELECT wareskucode, modelled, len(words) AS size, unnest(words) AS word FROM named
), donors AS (
    SELECT n.wareskucode, d.wareskucode AS donor_id,
           count(*) / (n.size + d.size - count(*)) AS similarity
    FROM uses n JOIN uses d USING (word) WHERE d.modelled AND NOT n.modelled
    GROUP BY n.wareskucode, d.wareskucode, n.size, d.size
    QUALIFY row_number() OVER (PARTITION BY n.wareskucode ORDER BY similarity DESC, donor_id) = 1
)
SELECT wareskucode, row_number() OVER (
           PARTITION BY wareskucode ORDER BY frequency DESC NULLS FIRST, nextproductid
       )::INT AS list_position, nextproductid, donor_id, similarity
FROM donors JOIN usable USING (donor_id) WHERE nextproductid <> wareskucode
QUALIFY list_position <= 20
"""
