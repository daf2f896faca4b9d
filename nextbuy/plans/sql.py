"""Common table expressions (CTEs) used to compose the reference SQL for each named query.

They favour simplicity over scalability, using windows over entire groups, so that they stay
independent of the Spark implementation and do not reproduce its bugs.
"""

PURCHASES_CTE = """purchases AS (
    SELECT o.ordercode, o.cuscode, o.createdate, p.wareskucode, p.warename, l.qty, l.amt,
           o.netamt, o.ordersource AS originid
    FROM shop_orders o
    JOIN order_lines l ON l.ordercode = o.ordercode
    JOIN products p ON p.wareskucode = l.warecode
    WHERE l.amt > 0 AND o.ordersource IN (1, 2, 13, 14, 15, 20, 21) AND o.orderstatus NOT IN (0, 10)
), identified AS (
    FROM purchases WHERE cuscode IS NOT NULL AND createdate IS NOT NULL
)"""

BASKETS_CTE = f"""{PURCHASES_CTE}, baskets AS (
    SELECT DISTINCT cuscode, createdate, ordercode, wareskucode,
           dense_rank() OVER (PARTITION BY cuscode ORDER BY createdate, ordercode) AS basket_no
    FROM identified
), transitions AS (
    SELECT a.cuscode, a.basket_no, a.wareskucode, b.wareskucode AS nextproductid,
           b.createdate AS next_createdate
    FROM baskets a JOIN baskets b ON b.cuscode = a.cuscode AND b.basket_no = a.basket_no + 1
)"""

NEIGHBOURS_CTE = """neighbours AS (
    SELECT *, row_number() OVER (
        PARTITION BY wareskucode
        ORDER BY frequency DESC NULLS FIRST, nextproductid NULLS FIRST, tgoods NULLS FIRST,
                 producttotalorder NULLS FIRST, notlastnum NULLS FIRST, nextproductname NULLS FIRST
    )::INT AS neighbour_rank
    FROM item_model WHERE wareskucode IS NOT NULL QUALIFY neighbour_rank <= 20
)"""

EDGES_CTE = """edges AS (
    SELECT wareskucode AS source, nextproductid AS target, max(tgoods) AS strength
    FROM item_model WHERE wareskucode <> nextproductid AND isfinite(tgoods) AND tgoods > 0
    GROUP BY ALL
)"""

FILE_LISTS_CTE = """parsed AS (
    SELECT line_id, file_name,
           CASE WHEN regexp_full_match(split_part(line_text, chr(9), 1), '[+-]?[0-9]+')
                THEN try_cast(split_part(line_text, chr(9), 1) AS BIGINT) END AS user_id,
           nullif(split_part(line_text, chr(9), 2), '') AS recommends
    FROM list_file_lines
), lists AS (
    SELECT user_id, recommends FROM parsed WHERE user_id IS NOT NULL AND recommends IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_id DESC) = 1
)"""


def weight_expr(threshold: str = "300") -> str:
    """Build the expression for the support-damped weight of a model or candidate log row."""
    return f"""CASE WHEN producttotalorder <= {threshold}
        THEN (tgoods * producttotalorder) / {threshold} ELSE tgoods END"""


def between(column: str, start: str, end: str) -> str:
    """Build a predicate for the half-open time range `[start, end)`."""
    return f"{column} >= TIMESTAMP '{start}' AND {column} < TIMESTAMP '{end}'"


def newest_cte(
    condition: str = "true", source: str = "candidate_log", time: str = "updatedate"
) -> str:
    """Build the `newest` CTE: each non-null customer's latest rows matching `condition`."""
    return f"""newest AS (
    FROM {source} WHERE cuscode IS NOT NULL AND {condition}
    QUALIFY rank() OVER (PARTITION BY cuscode ORDER BY {time} DESC) = 1
)"""


def lists_cte(
    source: str = "newest", keys: str = "cuscode", threshold: str = "300"
) -> str:
    """Build CTEs that deduplicate (`best`), rank (`ranked`) and aggregate (`lists`) candidates."""
    return f"""best AS (
    SELECT *, {weight_expr(threshold)} AS weight FROM {source}
    WHERE cuscode IS NOT NULL AND nextproductid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {keys}, nextproductid ORDER BY weight DESC NULLS FIRST, wareskucode, ordercode
    ) = 1
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY {keys} ORDER BY weight DESC NULLS FIRST, nextproductid
    )::INT AS list_position
    FROM best QUALIFY list_position <= 30
), lists AS (
    SELECT cuscode AS user_id, {keys},
           string_agg(nextproductid, ',' ORDER BY list_position) AS recommends
    FROM ranked GROUP BY {keys}
)"""


def generated_cte(condition: str) -> str:
    """Build the `generated` CTE: nightly candidate log rows for purchases matching `condition`."""
    return f"""{PURCHASES_CTE}, {NEIGHBOURS_CTE}, last_of_day AS (
    FROM purchases WHERE {condition}
    QUALIFY rank() OVER (PARTITION BY cuscode, createdate::DATE ORDER BY createdate DESC) = 1
), generated AS (
    SELECT cuscode, ordercode, wareskucode, warename, producttotalorder, wareskucode AS buywarecode,
           notlastnum, nextproductid, nextproductname, frequency, tgoods,
           createdate::DATE + INTERVAL 26 HOURS AS updatedate
    FROM last_of_day JOIN neighbours USING (wareskucode)
)"""


def publish_select(update_date: str, source: str = "lists") -> str:
    """Build the final SELECT, which returns the serving table with `source` upserted into it."""
    return f"""
SELECT u.site_id, u.user_id,
       CASE WHEN l.user_id IS NULL THEN u.recommends ELSE l.recommends END AS recommends, u.status,
       CASE WHEN l.user_id IS NULL THEN u.update_date ELSE {update_date} END AS update_date
FROM user_recs u LEFT JOIN {source} l ON l.user_id = u.user_id
UNION ALL
SELECT 1, user_id, recommends, 1, {update_date} FROM {source} l ANTI JOIN user_recs USING (user_id)
"""


def entries_cte(source: str) -> str:
    """Build the `entries` CTE: lists exploded into well-formed `product_id`s with `entry_no`."""
    return f"""pieces AS (
    SELECT *, unnest(string_split(recommends, ',')) AS piece,
           generate_subscripts(string_split(recommends, ','), 1)::INT AS entry_no
    FROM {source}
), entries AS (
    SELECT *, try_cast(trim(piece, ' ') AS BIGINT) AS product_id FROM pieces
    WHERE regexp_full_match(piece, ' *[0-9]+ *') AND product_id IS NOT NULL
)"""


def counted_model_cte(cutoff: str = "9999-12-31") -> str:
    """Build the `counted` CTE: the model from baskets before `cutoff`. Requires `BASKETS_CTE`."""
    return f"""training AS (
    SELECT *, basket_no < max(basket_no) OVER (PARTITION BY cuscode) AS has_next
    FROM baskets WHERE createdate < TIMESTAMP '{cutoff}'
), support AS (
    SELECT wareskucode, count(*) AS producttotalorder, count(*) FILTER (has_next) AS notlastnum
    FROM training GROUP BY ALL
), counted AS (
    SELECT wareskucode, producttotalorder, notlastnum, nextproductid, count(*) AS frequency,
           count(*) / notlastnum AS tgoods
    FROM transitions JOIN support USING (wareskucode) WHERE next_createdate < TIMESTAMP '{cutoff}'
    GROUP BY wareskucode, producttotalorder, notlastnum, nextproductid
)"""
