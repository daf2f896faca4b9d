"""Detects purchases of suggested products from the candidate log and order streams."""

from pyspark.sql import DataFrame

from nextbuy.functions.times import shift_days
from nextbuy.operators.baskets import basket_items
from nextbuy.operators.conversions import (
    SUGGESTION_KEYS,
    find_conversions,
    get_distinct_suggestions,
)
from nextbuy.operators.purchases import filter_identified_purchases
from nextbuy.operators.skew import semi_join, anti_join
from nextbuy.schemas import BASKET_ITEMS, COUNT, ID, TIME, columns
from nextbuy.sources.scratch import materialize
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, daily_partition_layout
from nextbuy.streaming.base import TableStream
from nextbuy.streaming.log_news import is_commit_feed, read_log_changes
from nextbuy.streaming.state import append_idempotent

_SUGGESTIONS_SCHEMA = columns(cuscode=ID, updatedate=TIME, nextproductid=ID)
_CONVERSIONS_SCHEMA = columns(
    cuscode=ID,
    updatedate=TIME,
    nextproductid=ID,
    first_purchase=TIME,
    order_count=COUNT,
)


class LogAndOrdersToConversions(TableStream):
    """Maintains one row per suggestion that the customer purchased within `days`.

    Lateness is unbounded, so a stream-stream join would have to hold the whole log in the state
    store. Both sides are stored as date-partitioned tables instead. A micro-batch reads only the
    partitions within its attribution window and recomputes only the affected customer-product
    pairs. A full recompute is needed only when rows are deleted from a versioned log.
    """

    def __init__(self, shop: Shop, location: str, days: int = 7):
        super().__init__(shop.spark, location)
        self.shop = shop
        self.days = days

    def changes(self, log_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        suggestions_df = (
            log_df
            if is_commit_feed(log_df)
            else log_df.select(*SUGGESTION_KEYS).dropna()
        )
        return suggestions_df.unionByName(
            filter_identified_purchases(orders_df), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        suggestions_table = self.open(
            "suggestions", _SUGGESTIONS_SCHEMA, daily_partition_layout("updatedate")
        )
        purchases_table = self.open(
            "purchases", BASKET_ITEMS, daily_partition_layout("createdate")
        )
        orders_df = batch.filter("createdate is not null")
        new_purchases_df = materialize(basket_items(self.shop.purchases_of(orders_df)))
        append_idempotent(purchases_table, new_purchases_df, batch_id)
        self._take_in(suggestions_table, batch, batch_id)

        conversions_table = self._conversions()
        if (log_changes := read_log_changes(batch, conversions_table.notes)).rewritten:
            all_conversions_df = find_conversions(
                suggestions_table.read(), purchases_table.read(), self.days
            )
            conversions_table.replace(all_conversions_df, notes=suggestions_table.notes)
            return
        new_suggestions_df = (
            suggestions_table.read([])
            if log_changes.added is None
            else get_distinct_suggestions(log_changes.added)
        )
        run_days = set(suggestions_table.partitions_of(new_suggestions_df))
        run_days |= shift_days(
            purchases_table.partitions_of(new_purchases_df), range(-self.days, 1)
        )
        run_days &= set(suggestions_table.days("updatedate", None, None))
        order_days = shift_days(run_days, range(self.days + 1))

        pair_keys = ["cuscode", "nextproductid"]
        purchase_keys = ["cuscode", "wareskucode"]
        affected_pairs_df = new_suggestions_df.select(pair_keys).union(
            new_purchases_df.select(purchase_keys)
        )
        purchases_df = semi_join(
            purchases_table.read(order_days),
            affected_pairs_df.toDF(*purchase_keys),
            purchase_keys,
        )
        recomputed_df = find_conversions(
            suggestions_table.read(run_days), purchases_df, self.days
        )
        unchanged_df = anti_join(
            conversions_table.read(run_days), affected_pairs_df, pair_keys
        )
        conversions_table.replace(
            unchanged_df.unionByName(recomputed_df), run_days, suggestions_table.notes
        )

    def result(self) -> DataFrame:
        return self._conversions().read()

    def _take_in(
        self, suggestions_table: StoredTable, batch: DataFrame, batch_id: int
    ) -> None:
        """Sync the suggestions table with the candidate log."""
        log_changes = read_log_changes(batch, suggestions_table.notes)
        if log_changes.rewritten:
            suggestions_table.replace(
                get_distinct_suggestions(log_changes.rewritten.read()),
                notes=log_changes.notes,
            )
        elif log_changes.notes:
            suggestions_table.append(
                get_distinct_suggestions(log_changes.added), log_changes.notes
            )
        elif log_changes.added is not None:
            append_idempotent(
                suggestions_table, get_distinct_suggestions(log_changes.added), batch_id
            )

    def _conversions(self) -> StoredTable:
        return self.open(
            "conversions", _CONVERSIONS_SCHEMA, daily_partition_layout("updatedate")
        )
