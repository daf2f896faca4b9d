"""Jobs that store daily customer sketches and estimate reach using only those sketches."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.functions.times import TimeLike, parse_day_range
from nextbuy.operators.sketches import build_daily_reach_sketches, reach_from_sketches
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, daily_partition_layout


def build_daily_sketches(
    shop: Shop,
    location: str,
    begin: TimeLike | None = None,
    end: TimeLike | None = None,
) -> None:
    """Build sketches for the run days in `[begin, end)`, overwriting existing data for those days."""
    begin, end = parse_day_range(begin, end)
    table = StoredTable(shop.spark, location, layout=daily_partition_layout("run_day"))
    sketches_df = build_daily_reach_sketches(shop.log_days(begin, end))
    table.replace(sketches_df, table.days("run_day", begin, end))


def estimate_reach(
    spark: SparkSession,
    location: str,
    begin: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Estimate how many distinct customers had each product as a candidate in `[begin, end)`."""
    table = StoredTable(spark, location, layout=daily_partition_layout("run_day"))
    return reach_from_sketches(
        table.read(table.days("run_day", *parse_day_range(begin, end)))
    )
