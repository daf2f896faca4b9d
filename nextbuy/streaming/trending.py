"""Maintains the top products by order count per sliding window, from a stream of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_sub, desc, explode, sequence

from nextbuy.functions.times import to_day, shift_days
from nextbuy.operators.skew import semi_join, top_n_per_group
from nextbuy.schemas import CODE, COUNT, DAY, ID, columns
from nextbuy.sources.pruning import build_pruning_predicate
from nextbuy.sources.scratch import materialize
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import daily_partition_layout
from nextbuy.streaming.base import TableStream
from nextbuy.streaming.state import append_idempotent

_SALES_SCHEMA = columns(day=DAY, wareskucode=ID, ordercode=ID)
_TRENDING_SCHEMA = columns(
    window_start=DAY, list_position=CODE, wareskucode=ID, order_count=COUNT
)
_ENTRY_KEYS = ["window_start", "wareskucode"]


class OrdersToTrending(TableStream):
    """Counts distinct orders per product and window, and ranks the counts.

    Sales are partitioned by day. Each micro-batch recomputes counts only for its own products,
    reading the partitions that share a window with its orders. Counts never decrease, so a
    window's new top N can be derived from its previous top N and the recomputed counts.
    The order lines and the catalogue are reloaded for each micro-batch.
    """

    def __init__(self, shop: Shop, location: str, days: int = 7, size: int = 30):
        super().__init__(shop.spark, location)
        self.shop = shop
        self.days = days
        self.size = size

    def changes(self, orders: DataFrame) -> DataFrame:
        return orders.filter("createdate is not null")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        purchases = self.shop.purchases_of(batch).withColumn(
            "day", to_day("createdate")
        )
        new_sales = materialize(purchases.select(_SALES_SCHEMA.names).distinct())
        sales_table = self.open("sales", _SALES_SCHEMA, daily_partition_layout("day"))
        append_idempotent(sales_table, new_sales, batch_id, order_by=["wareskucode"])

        partitions = shift_days(
            sales_table.partitions_of(new_sales), range(1 - self.days, self.days)
        )
        windowed_sales = self._in_windows(
            sales_table.read(partitions).filter(
                build_pruning_predicate(new_sales, "wareskucode")
            )
        )
        affected_sales = semi_join(
            windowed_sales, self._in_windows(new_sales), _ENTRY_KEYS
        )
        counts = affected_sales.groupBy(_ENTRY_KEYS).agg(
            count_distinct("ordercode").alias("order_count")
        )

        trending_table = self.open("trending", _TRENDING_SCHEMA)
        order_by = [desc("order_count"), "wareskucode"]
        candidates = (
            top_n_per_group(counts, ["window_start"], order_by, self.size)
            .unionByName(trending_table.read().drop("list_position"))
            .groupBy(_ENTRY_KEYS)
            .agg(F.max("order_count").alias("order_count"))
        )
        trending_table.replace(
            top_n_per_group(
                candidates, ["window_start"], order_by, self.size, "list_position"
            )
        )

    def result(self) -> DataFrame:
        return self.open("trending", _TRENDING_SCHEMA).read()

    def _in_windows(self, sales: DataFrame) -> DataFrame:
        window_starts = sequence(date_sub("day", self.days - 1), "day")
        return sales.withColumn("window_start", explode(window_starts))
