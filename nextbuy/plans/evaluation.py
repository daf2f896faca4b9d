"""Named queries that evaluate recommendation lists against subsequent purchases."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.operators import evaluation
from nextbuy.plans import sql
from nextbuy.plans.scenario import HOLDOUT_START
from nextbuy.sources.shop import Shop

SWEEP_CUTOFF = "2024-06-24"

_LISTS_OF_EVERY_BATCH = sql.lists_cte("candidate_log", "cuscode, updatedate")


def next_order_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per run, how often a customer's next order contained a recommended product."""
    shop = Shop(spark, data_dir)
    return evaluation.count_next_order_hits(
        shop.table("candidate_log"), shop.purchases()
    )


NEXT_ORDER_HIT_RATE_SQL = f"""
WITH {sql.BASKETS_CTE}, {_LISTS_OF_EVERY_BATCH}, targets AS (
    SELECT l.cuscode, updatedate, min(basket_no) AS basket_no
    FROM lists l LEFT JOIN baskets b ON b.cuscode = l.cuscode AND createdate >= updatedate
    GROUP BY ALL
), outcomes AS (
    SELECT t.cuscode, t.updatedate, t.basket_no, min(list_position) AS first_hit
    FROM targets t LEFT JOIN baskets b USING (cuscode, basket_no)
    LEFT JOIN ranked r
        ON r.cuscode = t.cuscode AND r.updatedate = t.updatedate AND nextproductid = b.wareskucode
    GROUP BY ALL
)
SELECT updatedate, count(*) AS list_count, count(basket_no) AS followed,
       count(first_hit) AS hit_count,
       avg(coalesce(1 / first_hit, 0)) FILTER (basket_no IS NOT NULL) AS mean_reciprocal_rank
FROM outcomes GROUP BY updatedate
"""


def backtest_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders before a cutoff and evaluate on each customer's first holdout order."""
    return evaluation.backtest(Shop(spark, data_dir).purchases(), HOLDOUT_START)


BACKTEST_MODEL_HOLDOUT_SQL = f"""
WITH {sql.BASKETS_CTE}, {sql.counted_model_cte(HOLDOUT_START)}, kept AS (
    FROM counted QUALIFY row_number() OVER (
        PARTITION BY wareskucode ORDER BY frequency DESC, nextproductid
    ) <= 20
), candidates AS (FROM training JOIN kept USING (wareskucode) WHERE NOT has_next),
{sql.lists_cte("candidates")}, targets AS (
    SELECT cuscode, list(wareskucode) AS bought FROM baskets
    SEMI JOIN (SELECT cuscode, max(basket_no) + 1 AS basket_no FROM training GROUP BY cuscode)
        USING (cuscode, basket_no)
    GROUP BY cuscode
)
SELECT cuscode, count(list_position)::INT AS list_length,
       (count(*) FILTER (list_contains(bought, nextproductid)))::INT AS hit_count,
       min(list_position) FILTER (list_contains(bought, nextproductid)) AS first_hit
FROM targets LEFT JOIN ranked USING (cuscode) GROUP BY cuscode
"""


def sweep_ranking_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over damping thresholds and list sizes, counting post-cutoff hits."""
    shop = Shop(spark, data_dir)
    return evaluation.run_parameter_sweep(
        shop.table("candidate_log"), shop.purchases(), SWEEP_CUTOFF
    )


SWEEP_RANKING_PARAMETERS_SQL = f"""
WITH {sql.PURCHASES_CTE}, {sql.newest_cte(f"updatedate < TIMESTAMP '{SWEEP_CUTOFF}'")},
tried AS (SELECT *, unnest([30, 100, 300, 1000]) AS threshold FROM newest),
{sql.lists_cte("tried", "cuscode, threshold", "threshold")}, judged AS (
    SELECT threshold, cuscode, list_position, EXISTS (
        FROM purchases p WHERE p.cuscode = r.cuscode AND p.wareskucode = r.nextproductid
          AND createdate >= TIMESTAMP '{SWEEP_CUTOFF}'
    ) AS hit
    FROM ranked r
), grid AS (
    SELECT *, unnest([5, 10, 30]) AS list_size
    FROM (SELECT unnest([30, 100, 300, 1000]) AS threshold)
)
SELECT g.threshold, list_size, count(cuscode) AS recommended, count(*) FILTER (hit) AS hit_count,
       count(DISTINCT cuscode) FILTER (hit) AS customers_hit
FROM grid g LEFT JOIN judged j ON j.threshold = g.threshold AND list_position <= list_size
GROUP BY ALL
"""


def attribute_revenue_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by the product's position in the buyer's list as of purchase time."""
    shop = Shop(spark, data_dir)
    return evaluation.compute_revenue_by_position(
        shop.table("candidate_log"), shop.purchases()
    )


ATTRIBUTE_REVENUE_TO_LISTS_SQL = f"""
WITH {sql.PURCHASES_CTE}, {_LISTS_OF_EVERY_BATCH},
batches AS (SELECT DISTINCT cuscode, updatedate FROM candidate_log), sales AS (
    SELECT *, (
        SELECT max(updatedate) FROM batches b
        WHERE b.cuscode = p.cuscode AND updatedate <= createdate
    ) AS batch
    FROM purchases p WHERE createdate IS NOT NULL
)
SELECT createdate::DATE AS order_day,
       if(batch IS NULL, -1, coalesce(r.list_position, 0)) AS list_position,
       count(*) AS line_count, sum(amt)::DECIMAL(28, 2) AS revenue
FROM sales s LEFT JOIN ranked r
    ON r.cuscode = s.cuscode AND r.updatedate = batch AND r.nextproductid = s.wareskucode
GROUP BY 1, 2
"""


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and p90 time until the buyer's next order for each product."""
    return evaluation.compute_reorder_intervals(Shop(spark, data_dir).purchases())


TIME_TO_NEXT_ORDER_SQL = f"""
WITH {sql.BASKETS_CTE}, times AS (SELECT DISTINCT cuscode, basket_no, createdate FROM baskets),
sorted_waits AS (
    SELECT wareskucode, count(*) AS wait_count,
           list_sort(list((epoch_us(t.createdate) - epoch_us(b.createdate)) // 1000000)) AS waits
    FROM baskets b JOIN times t ON t.cuscode = b.cuscode AND t.basket_no = b.basket_no + 1
    GROUP BY wareskucode
)
SELECT wareskucode, wait_count, waits[(wait_count + 1) // 2] AS median_seconds,
       waits[(9 * wait_count + 9) // 10] AS p90_seconds
FROM sorted_waits
"""
