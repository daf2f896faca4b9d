"""Sample input tables and hand-computed expected results for one nightly run."""

from datetime import datetime

from nextbuy.rules import Ranking

RUN_TIME = "2015-08-11 02:00:00"
PUBLISHED_AT = datetime(2015, 8, 11, 3)
OLD_TIMESTAMP = datetime(2015, 1, 1)
RANKING_CONFIG = Ranking(neighbours=2, list_size=3)

# Fields: order code, customer ID, order time, channel, status, {product ID: amount paid}.
_ORDERS = [
    (1, 1, "2015-08-10 08:00:00", 1, 5, {103: 5}),  # eligible, but not the latest
    (2, 1, "2015-08-10 12:00:00", 2, 5, {101: 5, 102: 5}),
    (3, 1, "2015-08-10 18:00:00", 1, 10, {103: 5}),  # later, but filtered out by status
    (4, 2, "2015-08-10 23:59:59", 13, 5, {101: 5}),
    (5, 2, "2015-08-10 23:59:59", 21, 5, {103: 5}),  # same timestamp as order 4
    (6, 3, "2015-08-09 23:59:59", 1, 5, {101: 5}),  # one second before the daily window
    (
        7,
        3,
        "2015-08-11 00:00:00",
        1,
        5,
        {101: 5},
    ),  # at the window's exclusive upper bound
    (8, 3, "2015-08-10 09:00:00", 99, 5, {101: 5}),
    (9, 3, "2015-08-10 09:00:00", 1, None, {101: 5}),
    (10, 4, "2015-08-10 00:00:00", 1, 5, {102: 5}),
    (
        11,
        4,
        "2015-08-10 20:00:00",
        1,
        5,
        {101: 0, 999: 5},
    ),  # a free item and an unknown product
]

INPUT_TABLES = {
    "shop_orders": [(*order[:3], 5, *order[3:5]) for order in _ORDERS],
    "order_lines": [
        (order[0], product, 1, amount)
        for order in _ORDERS
        for product, amount in order[5].items()
    ],
    "products": [(101, "kettle"), (102, "teapot"), (103, "cup")],
    "item_model": [
        (101, 150, 1, 201, "", 9, 0.5),  # score is damped to 0.25
        (101, 150, 1, 202, "", 8, 0.25),
        (
            101,
            150,
            1,
            203,
            "",
            1,
            1.0,
        ),  # highest score, but outside the top 2 by frequency
        (
            102,
            600,
            1,
            202,
            "",
            7,
            0.1875,
        ),  # 202 would outrank 201 if its scores were summed
        (102, 600, 1, 101, "", 6, 0.75),  # already purchased
        (103, 300, 1, 204, "", 5, 0.25),  # tied with 201
        (103, 300, 1, 205, "", 4, None),  # a null score ranks first
    ],
    "user_recs": [
        (1, 1, "9", 0, OLD_TIMESTAMP),
        (2, 1, "8", 1, OLD_TIMESTAMP),
        (2, 2, "6", 1, OLD_TIMESTAMP),
        (1, 3, "7", 1, OLD_TIMESTAMP),
    ],
}

EXPECTED_CANDIDATE_COUNT = 10
EXPECTED_LISTS = [(1, "101,201,202"), (2, "205,201,204"), (4, "101,202")]
EXPECTED_SERVING_ROWS = [
    (1, 1, "101,201,202", 0, PUBLISHED_AT),
    (2, 1, "101,201,202", 1, PUBLISHED_AT),
    (2, 2, "205,201,204", 1, PUBLISHED_AT),
    (1, 3, "7", 1, OLD_TIMESTAMP),
    (1, 4, "101,202", 1, PUBLISHED_AT),
]
