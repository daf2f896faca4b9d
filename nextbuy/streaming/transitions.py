"""Incrementally maintains next-purchase transition counts from a stream of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, stack, when

from nextbuy.operators.baskets import (
    BASKET,
    BASKET_ORDER,
    PAIR,
    History,
    basket_items,
    basket_summary,
    steps_from,
)
from nextbuy.operators.ordered import add_preceding_max
from nextbuy.operators.purchases import filter_identified_purchases
from nextbuy.operators.skew import get_latest_rows, anti_join, skew_join
from nextbuy.schemas import BASKET_ITEMS, COUNT, ID, columns
from nextbuy.sources.scratch import materialize, materialize_and_measure
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable
from nextbuy.streaming.base import TableStream
from nextbuy.streaming.state import (
    append_idempotent,
    build_batch_metadata,
    is_batch_committed,
)

_CUSTOMER_KEYS = ["cuscode"]
_COUNTS_SCHEMA = columns(wareskucode=ID, nextproductid=ID, frequency=COUNT)


class OrdersToTransitionCounts(TableStream):
    """Adds transitions for new baskets and retracts those invalidated by late-arriving baskets."""

    def __init__(self, shop: Shop, location: str):
        super().__init__(shop.spark, location)
        self.shop = shop

    def changes(self, orders_df: DataFrame) -> DataFrame:
        return filter_identified_purchases(orders_df)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(basket_items(self.shop.purchases_of(batch)))
        history_table = self.open("baskets", BASKET_ITEMS)
        latest_table = self.open("latest", BASKET_ITEMS)
        last_visits_df = materialize(latest_table.look_up(incoming_df, _CUSTOMER_KEYS))
        # Commit the counts first: their deltas are computed against the baskets before this batch.
        if not is_batch_committed(counts_table := self._counts(), batch_id):
            deltas_df = materialize(
                compute_count_deltas(
                    _load_affected_history(history_table, last_visits_df, incoming_df),
                    incoming_df,
                )
            )
            grouped_pairs = (
                counts_table.look_up(deltas_df, PAIR)
                .unionByName(deltas_df)
                .groupBy(*PAIR)
            )
            totals_df = grouped_pairs.agg(F.sum("frequency").alias("frequency"))
            counts_table.amend(totals_df, PAIR, build_batch_metadata(batch_id))
        append_idempotent(history_table, incoming_df, batch_id, order_by=BASKET)
        latest_df = get_latest_rows(
            last_visits_df.unionByName(incoming_df), _CUSTOMER_KEYS, "createdate"
        )
        latest_table.amend(latest_df.distinct(), _CUSTOMER_KEYS)

    def result(self) -> DataFrame:
        return self._counts().read().filter("frequency > 0")

    def _counts(self) -> StoredTable:
        return self.open("counts", _COUNTS_SCHEMA)


def compute_count_deltas(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each pair's signed `frequency` delta from adding `incoming_df` to `existing_df`."""
    items_df = materialize(
        existing_df.withColumn("is_old", lit(True))
        .unionByName(incoming_df.withColumn("is_old", lit(False)))
        .groupBy(*BASKET, "wareskucode")
        .agg(bool_or("is_old").alias("is_old"))
    )
    baskets_df = items_df.groupBy(*BASKET).agg(
        count("*").alias("size"), bool_or("is_old").alias("is_old")
    )
    any_basket = basket_summary()
    old_basket = when(col("is_old"), basket_summary())
    predecessors_df = add_preceding_max(
        baskets_df, ["cuscode"], BASKET_ORDER, now=any_basket, was=old_basket
    )

    # If a basket's predecessor changed, add the new transition (+1) and retract the old one (-1).
    signed_predecessors = stack(lit(2), col("now"), lit(1), col("was"), lit(-1))
    changed_df = (
        predecessors_df.withColumn("was", when(col("is_old"), col("was")))
        .filter("not now <=> was")
        .select(*BASKET, "size", signed_predecessors.alias("previous", "sign"))
    )
    history = History.along(
        items_df.drop("is_old"), steps_from(changed_df, "previous", "sign")
    )
    deltas_df = (
        history.transitions().groupBy(*PAIR).agg(F.sum("sign").alias("frequency"))
    )
    return deltas_df.filter("frequency != 0")


def _load_affected_history(
    history_table: StoredTable, last_visits_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Load each customer's stored items from the last visit before their earliest incoming order.

    This is usually just their latest visit. The history table is read only for late orders.
    """
    earliest_df = incoming_df.groupBy("cuscode").agg(
        F.min("createdate").alias("earliest")
    )
    late_df = skew_join(last_visits_df, earliest_df, _CUSTOMER_KEYS).filter(
        "createdate >= earliest"
    )
    late_df = late_df.select(earliest_df.columns).distinct()
    late_df, metrics = materialize_and_measure(late_df, rows=count("*"))
    if not metrics["rows"]:
        return last_visits_df
    history_df = materialize(
        skew_join(
            history_table.look_up(late_df, _CUSTOMER_KEYS), late_df, _CUSTOMER_KEYS
        )
    )
    previous_visit_time = F.max(
        when(col("createdate") < col("earliest"), col("createdate"))
    )
    start_time = coalesce(previous_visit_time, F.min("earliest"))
    start_times_df = history_df.groupBy("cuscode").agg(start_time.alias("start"))
    affected_df = skew_join(history_df, start_times_df, _CUSTOMER_KEYS).filter(
        "createdate >= start"
    )
    return anti_join(last_visits_df, late_df, _CUSTOMER_KEYS).union(
        affected_df.select(last_visits_df.columns)
    )
