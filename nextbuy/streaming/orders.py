"""Streams that derive purchases, candidates and recommendation lists from incoming orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextbuy.functions.times import day_after
from nextbuy.operators.candidates import ranking_neighbours
from nextbuy.operators.purchases import (
    VISIT_KEYS,
    filter_eligible_orders,
    filter_identified_purchases,
    filter_paid_lines,
)
from nextbuy.operators.ranking import add_weight
from nextbuy.operators.skew import semi_join, get_latest_rows, anti_join, skew_join
from nextbuy.operators.visits import compute_top_visit_weights, compute_visit_weights
from nextbuy.rules import Ranking
from nextbuy.schemas import CODE, COUNT, DAY, ID, MONEY, PURCHASES, SCORE, TIME, columns
from nextbuy.sources.scratch import materialize
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, daily_partition_layout
from nextbuy.streaming.base import TableStream
from nextbuy.streaming.shortlists import SHORTLISTS_SCHEMA, merge_shortlists
from nextbuy.streaming.state import append_idempotent

_HEADERS_SCHEMA = columns(
    ordercode=ID, cuscode=ID, createdate=TIME, netamt=MONEY, originid=CODE
)
_LINES_SCHEMA = columns(ordercode=ID, wareskucode=ID, qty=COUNT, amt=MONEY)
_CANDIDATES_SCHEMA = columns(
    cuscode=ID, run_day=DAY, createdate=TIME, nextproductid=ID, weight=SCORE
)


class OrdersAndLinesToPurchases(TableStream):
    """Joins a stream of order headers with a stream of order lines and appends the purchases.

    Either side can be arbitrarily late, so the eligible rows of both are retained indefinitely.
    They are appended to Parquet tables to avoid a state store's per-row overhead. A micro-batch
    joins new lines to all headers and new headers to earlier lines, so each pair is emitted
    exactly once.
    """

    def __init__(self, shop: Shop, location: str):
        super().__init__(shop.spark, location)
        self.shop = shop
        if "salts" in self._purchases().notes:
            raise ValueError(
                f"{location} keeps its rows in a state store; use a new location"
            )

    def changes(self, orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        headers_df = filter_eligible_orders(orders_df, self.shop.eligibility)
        combined_df = headers_df.unionByName(
            filter_paid_lines(lines_df), allowMissingColumns=True
        )
        return combined_df.filter("ordercode is not null")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        headers_table = self.open("headers", _HEADERS_SCHEMA)
        lines_table = self.open("lines", _LINES_SCHEMA)
        new_headers_df = batch.filter("amt is null").select(_HEADERS_SCHEMA.names)
        new_lines_df = batch.filter("amt is not null").select(_LINES_SCHEMA.names)
        all_headers_df = _filter_to_order_range(
            headers_table.read(), new_lines_df
        ).union(new_headers_df)
        late_matches_df = skew_join(
            _filter_to_order_range(lines_table.read(), new_headers_df),
            new_headers_df,
            ["ordercode"],
        )
        joined_df = skew_join(new_lines_df, all_headers_df, ["ordercode"]).union(
            late_matches_df
        )
        purchases_df = skew_join(
            joined_df, self.shop.table("products"), ["wareskucode"]
        )
        # Commit purchases first: until then, both input tables must hold only earlier batches.
        append_idempotent(self._purchases(), purchases_df, batch_id)
        append_idempotent(headers_table, new_headers_df, batch_id)
        append_idempotent(lines_table, new_lines_df, batch_id)

    def result(self) -> DataFrame:
        return self._purchases().read()

    def _purchases(self) -> StoredTable:
        return self.open("purchases", PURCHASES)


class _CandidateStream(TableStream):
    """Consumes order headers; the shop's other tables are reloaded for each micro-batch."""

    def __init__(self, shop: Shop, location: str, ranking: Ranking = Ranking()):
        super().__init__(shop.spark, location)
        self.shop = shop
        self.ranking = ranking

    def changes(self, orders_df: DataFrame) -> DataFrame:
        return filter_identified_purchases(orders_df)

    def bought(self, orders_df: DataFrame) -> DataFrame:
        """Return the distinct products purchased in each visit in `orders_df`."""
        return materialize(
            self.shop.purchases_of(orders_df)
            .select(*VISIT_KEYS, "wareskucode")
            .distinct()
        )

    def neighbours(self, purchases_df: DataFrame) -> DataFrame:
        """Return the weighted top neighbours of the purchased products."""
        model_df = semi_join(
            self.shop.table("item_model"), purchases_df, ["wareskucode"]
        )
        neighbours_df = ranking_neighbours(model_df, self.ranking.neighbours)
        return add_weight(neighbours_df, self.ranking.full_support)


class OrdersToLists(_CandidateStream):
    """Maintains each customer's recommendation list based on their latest order."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        purchases_df = self.bought(batch)
        column_mapping = {"cuscode": "user_id", "createdate": "as_of"}
        latest_df = get_latest_rows(purchases_df, ["cuscode"], "createdate")
        scored_df, num_partitions = compute_top_visit_weights(
            latest_df, self.neighbours(purchases_df), self.ranking
        )
        scored_df = scored_df.withColumnsRenamed(column_mapping)
        buyers_df = purchases_df.withColumnsRenamed(column_mapping)
        lists_table = self._lists()
        existing_df = lists_table.look_up(buyers_df, ["user_id"])
        merged_df = merge_shortlists(
            existing_df, scored_df, self.ranking.list_size, num_partitions
        )
        lists_table.amend(materialize(merged_df), ["user_id"])

    def result(self) -> DataFrame:
        return (
            self._lists()
            .read()
            .selectExpr("user_id", "recommends", "as_of as last_purchase")
        )

    def _lists(self) -> StoredTable:
        return self.open("lists", SHORTLISTS_SCHEMA)


class OrdersToDailyCandidates(_CandidateStream):
    """Maintains each customer's weighted candidates per run day.

    A late order rewrites only the partition for its run day, and only the affected customers in
    that partition are recomputed.
    """

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["cuscode", "run_day"]
        purchases_df = self.bought(batch).withColumn("run_day", day_after("createdate"))
        table = self._candidates()
        run_days = table.partitions_of(purchases_df)
        existing_df = table.read(run_days)
        affected_df = semi_join(existing_df, purchases_df, group_keys)

        visit_keys = [*group_keys, "createdate"]
        visits_df = purchases_df.select(visit_keys).union(
            affected_df.select(visit_keys)
        )
        last_visits_df = visits_df.groupBy(group_keys).agg(
            F.max("createdate").alias("createdate")
        )
        latest_purchases_df = skew_join(
            purchases_df, last_visits_df, visit_keys, "left_semi"
        )
        retained_df = skew_join(affected_df, last_visits_df, visit_keys, "left_semi")
        merged_df, _ = compute_visit_weights(
            latest_purchases_df,
            self.neighbours(purchases_df),
            self.ranking,
            retained_df,
        )
        merged_df = merged_df.withColumn("run_day", day_after("createdate")).select(
            existing_df.columns
        )
        unchanged_df = anti_join(existing_df, purchases_df, group_keys).hint(
            "rebalance", "run_day"
        )
        table.replace(unchanged_df.union(merged_df), run_days, regroup=False)

    def result(self) -> DataFrame:
        return (
            self._candidates()
            .read()
            .filter("nextproductid is not null")
            .drop("createdate")
        )

    def _candidates(self) -> StoredTable:
        return self.open(
            "candidates", _CANDIDATES_SCHEMA, daily_partition_layout("run_day")
        )


def _filter_to_order_range(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter `existing_df` to the `ordercode` range of `incoming_df` to enable data skipping."""
    min_ordercode, max_ordercode = incoming_df.agg(
        F.min("ordercode"), F.max("ordercode")
    ).first()
    return existing_df.filter(col("ordercode").between(min_ordercode, max_ordercode))
