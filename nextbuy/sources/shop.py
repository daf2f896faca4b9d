"""Catalog of the shop's input tables, which are always read with explicit schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextbuy import schemas
from nextbuy.functions.times import TimeLike, in_time_range
from nextbuy.operators.purchases import (
    filter_eligible_orders,
    order_contents,
    build_purchase_lines,
)
from nextbuy.operators.skew import semi_join
from nextbuy.rules import EligibilityRules
from nextbuy.sources.stored import StoredTable, daily_partition_layout

# Caps the micro-batch size for a backlog, so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Shop:
    """Input table locations and the eligibility rules applied to orders.

    Tables default to `<folder>/<name>.parquet` unless overridden in `locations`. A location can
    hold plain Parquet or a versioned table, so one job's output can be another's input.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    eligibility: EligibilityRules = EligibilityRules()

    def location(self, name: str) -> str:
        """Return the path of the named table."""
        if name in self.locations:
            return str(self.locations[name]).rstrip("/")
        if not self.folder:
            raise ValueError(f"no location given for table {name}")
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, verify: bool = False) -> DataFrame:
        """Read a table.

        The Parquet reader fills missing columns with nulls. With `verify`, the schema in the file
        footers is validated first, and a missing or mistyped column raises `SchemaError`.
        """
        schema = schemas.TABLES[name]
        location = self.location(name)
        versioned_table = StoredTable(self.spark, location, schema)
        if versioned_table.exists:
            return versioned_table.read().select(schema.names)
        if verify:
            actual_schema = (
                self.spark.read.option("mergeSchema", True).parquet(location).schema
            )
            schemas.require_columns(actual_schema, schema, name)
        return self.spark.read.schema(schema).parquet(location)

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a streaming file source.

        The candidate log is the only versioned table that can be streamed. Its files include
        uncommitted and superseded runs, so its stream emits commits instead of rows; see
        `streaming.log_news.read_log_changes`.
        """
        location = self.location(name)
        reader = self.spark.readStream.schema(schemas.TABLES[name])
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if (versioned_table := StoredTable(self.spark, location)).exists:
            if name != "candidate_log":
                raise ValueError(f"{name} must be plain Parquet to be read as a stream")
            return versioned_table.commits()
        # The file source only accepts a single file as a glob, which also matches directories.
        parent, separator, basename = location.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{basename}}}")

    def log_days(self, start: date | None, end: date | None) -> DataFrame:
        """Read the candidate log for run dates in `[start, end)`, pruning any daily partitions."""
        versioned_table = StoredTable(
            self.spark, self.location("candidate_log"), schemas.CANDIDATE_LOG
        )
        if versioned_table.layout == daily_partition_layout("updatedate"):
            return versioned_table.read(versioned_table.days("updatedate", start, end))
        return self.table("candidate_log").filter(
            in_time_range("updatedate", start, end)
        )

    def purchases(
        self, start: TimeLike | None = None, end: TimeLike | None = None
    ) -> DataFrame:
        """Return eligible purchase lines, optionally only for orders placed in `[start, end)`."""
        if start is None and end is None:
            return self._purchases(self.table("shop_orders"), self.table("order_lines"))
        return self.purchases_of(self.orders_placed(start, end))

    def orders_placed(self, start: TimeLike | None, end: TimeLike | None) -> DataFrame:
        """Return the order headers with `createdate` in `[start, end)`."""
        return self.table("shop_orders").filter(in_time_range("createdate", start, end))

    def purchases_of(self, orders: DataFrame) -> DataFrame:
        """Return the eligible purchase lines for the given order headers, such as one day's.

        Order lines have no timestamp, so a plain join would scan their full history. Order codes
        tend to increase over time, so a range filter on them lets the scan skip most files.
        Correctness does not depend on that ordering.
        """
        min_ordercode, max_ordercode = orders.agg(
            F.min("ordercode"), F.max("ordercode")
        ).first()
        lines = self.table("order_lines").filter(
            col("ordercode").between(min_ordercode, max_ordercode)
        )
        return self._purchases(orders, lines)

    def order_contents(self) -> DataFrame:
        """Return the distinct `(ordercode, wareskucode)` of `purchases`, avoiding join fan-out."""
        orders = filter_eligible_orders(self.table("shop_orders"), self.eligibility)
        lines = semi_join(self.table("order_lines"), orders, ["ordercode"])
        return order_contents(lines, self.table("products"))

    def _purchases(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        return build_purchase_lines(
            orders, lines, self.table("products"), self.eligibility
        )
