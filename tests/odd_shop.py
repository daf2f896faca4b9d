"""Generate a small shop dataset that covers data quality edge cases.

It includes nulls in every nullable column, duplicate rows and keys, ties, timestamps on every
boundary used by the named queries, non-finite scores, extreme ids, a skewed customer and product
that each account for a third of the rows, and two consecutive very large orders. All text,
including corrupt lines, is synthetic.
"""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
MAX_ID = 2**63 - 1

BULK_CUSTOMER, BEST_SELLER = 7, 9
CUSTOMERS = [*range(1, 45), 0, -3, MAX_ID]
COMMON_PRODUCTS = [*range(1, 16), 0, -2, 100, MAX_ID]
CATALOGUE = sorted({*COMMON_PRODUCTS, *range(16, 90)})
DELISTED_PRODUCTS = [900, 901]

PRODUCT_NAMES = [
    None,
    "",
    " padded ",
    "it's",
    "50%_/",
    "a\tb",
    "two\nlines",
    "茶壶",
    "😀",
    "Ａ",
]
PRODUCT_NAMES += ["\u00e9", "e\u0301"]
BOUNDARY_TIMES = [
    "2024-03-10 02:30:00",
    "2024-06-15 23:30:00",
    "2024-06-17 00:00:00",
    "2024-06-19 23:59:59",
    "2024-06-24 00:00:00",
    "2024-06-26 14:05:52",
    "2024-06-29 23:59:59",
    "2024-06-30 00:00:00",
    "2024-06-30 23:59:59",
    "2024-07-01 00:00:00",
]
RUN_TIMES = [
    "2024-06-16 02:00:04",
    "2024-06-17 00:00:00",
    "2024-06-20 02:00:02",
    "2024-06-20 09:41:17",
    "2024-06-21 00:00:00",
    "2024-06-24 00:00:00",
    "2024-06-26 02:00:06",
    "2024-06-26 14:05:52",
    "2024-06-29 23:59:59",
    "2024-06-30 00:00:00",
    "2024-07-01 02:00:00",
    "2024-07-01 02:30:00",
]
EDGE_CASE_ENTRIES = [
    "",
    "null",
    " 3 ",
    "007",
    "'4",
    "+5",
    "-2",
    "6.0",
    "\t8",
    "8\n",
    "٣",
    "9" * 19,
]
EDGE_CASE_KEYS = [
    "007",
    "+5",
    "-3",
    "-0",
    " 4",
    "4 ",
    "4.0",
    "\ufeff6",
    "",
    "x",
    "٣",
    "5\n",
    str(2**63),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of all eight tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    orders, lines = generator.orders()
    return {
        "shop_orders": orders,
        "order_lines": lines,
        "products": [
            (product, generator.choice(PRODUCT_NAMES)) for product in CATALOGUE
        ],
        "item_model": generator.model(),
        "candidate_log": generator.log(),
        "list_file_lines": generator.file_lines(),
        "user_recs": generator.serving(),
        "bought_together": generator.bought_together(),
    }


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 12)
        self.shuffle(rows)
        return rows

    def customer(self) -> int | None:
        return (
            BULK_CUSTOMER
            if self.random() < 1 / 3
            else self.maybe(self.choice(CUSTOMERS))
        )

    def product(self) -> int:
        pool = self.choice(
            [[BEST_SELLER], COMMON_PRODUCTS, CATALOGUE + DELISTED_PRODUCTS]
        )
        return self.choice(pool)

    def time(self) -> datetime | str | None:
        if self.random() < 0.2:
            return self.maybe(self.choice(BOUNDARY_TIMES))
        micros = self.choice([0, 0, 1, 999_999])
        return datetime(2024, 5, 25) + timedelta(
            hours=self.randrange(900), microseconds=micros
        )

    def id_list(self) -> str | None:
        pools = [
            CATALOGUE,
            CATALOGUE,
            COMMON_PRODUCTS,
            DELISTED_PRODUCTS,
            EDGE_CASE_ENTRIES,
        ]
        length = self.choice([0, 1, 5, 12, 45])
        return self.maybe(
            ",".join(str(self.choice(self.choice(pools))) for _ in range(length))
        )

    def orders(self) -> tuple[list, list]:
        order_ids = [*range(600), *self.sample(range(600), 40)]
        headers = [
            (
                order_id,
                self.customer(),
                self.time(),
                self.maybe(self.choice(["-1.50", "0", "9999999999999999.99"])),
                self.maybe(self.choice([1, 2, 13, 14, 15, 20, 21, 99])),
                self.maybe(self.choice([0, 10, *[5] * 14])),
            )
            for order_id in order_ids
        ]
        lines = [
            (
                self.maybe(self.randrange(620)),
                self.maybe(self.product()),
                self.maybe(self.choice([-1, 1, 2])),
                self.maybe(self.choice(["0", "-4.20", "0.01", *["19.99"] * 9])),
            )
            for _ in range(1900)
        ]
        for order_id in (1000, 1001):
            headers.append((order_id, 11, "2024-06-10 10:10:10", 1, 1, 5))
            lines += [
                (order_id, product, 1, 1) for product in self.sample(CATALOGUE, 70)
            ]
        return self.with_repeats(headers), self.with_repeats(lines)

    def suggestion(self) -> tuple:
        edge_case_score = self.choice([None, NAN, INF, -INF, 0.0, -1.0, 2.5])
        return (
            self.maybe(self.choice([0, 30, 150, 299, 300, 301, 2000])),
            self.maybe(self.choice([1, 20, 400])),
            self.maybe(self.choice([self.product(), self.choice(CATALOGUE)])),
            self.choice(PRODUCT_NAMES),
            self.maybe(self.choice([0, 1, 1, 2, 3, 30])),
            (
                edge_case_score
                if self.random() < 0.08
                else self.choice([*range(1, 20), 20]) / 100
            ),
        )

    def model(self) -> list:
        rows = [(self.maybe(self.product()), *self.suggestion()) for _ in range(900)]
        for variant, original, sample_rate in [
            (201, 1, 1),
            (202, 1, 1),
            (203, 1, 0.8),
            (204, 2, 0.6),
        ]:
            rows += [
                (variant, *r[1:])
                for r in rows
                if r[0] == original and self.random() < sample_rate
            ]
        return self.with_repeats(rows)

    def log(self) -> list:
        rows = []
        for _ in range(260):
            customer = self.customer()
            run_time = self.choice(RUN_TIMES)
            purchased_product = self.product()
            purchase = (
                customer,
                self.randrange(600),
                purchased_product,
                self.choice(PRODUCT_NAMES),
            )
            has_no_candidates = self.random() < 0.12
            for _ in range(self.choice([1, 8, 20, 50])):
                support, follow_up_count, product, *rest = self.suggestion()
                product = None if has_no_candidates else product
                rows.append(
                    (
                        *purchase,
                        support,
                        purchased_product,
                        follow_up_count,
                        product,
                        *rest,
                        run_time,
                    )
                )
        return self.with_repeats(rows)

    def file_lines(self) -> list:
        files = [
            f"rec_lists_2024-06-0{day}_2024-06-0{day + 1}.log" for day in (1, 2, 3)
        ]
        rows = []
        for line_id in self.sample(range(1000), 220):
            key = self.choice(self.choice([CUSTOMERS, range(40, 70), EDGE_CASE_KEYS]))
            fields = [str(key), self.id_list() or "", "extra"][
                : self.choice([1, 2, 2, 3])
            ]
            rows.append((line_id, self.choice(files), "\t".join(fields)))
        return rows

    def listing(self, owner_id: int) -> tuple:
        site = self.choice([1, 1, 1, 2, 3])
        status = self.choice([0, 1, 1, 1])
        return (
            self.maybe(site),
            self.maybe(owner_id),
            self.id_list(),
            self.maybe(status),
        )

    def serving(self) -> list:
        users = [*CUSTOMERS[::2], *range(60, 65), *[BULK_CUSTOMER] * 12]
        rows = [
            (*self.listing(self.choice(users)), self.maybe(self.time()))
            for _ in range(130)
        ]
        return self.with_repeats(rows)

    def bought_together(self) -> list:
        return self.with_repeats([self.listing(self.product()) for _ in range(200)])
