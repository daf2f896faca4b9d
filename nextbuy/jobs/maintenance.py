"""Jobs that create, prune and repair versioned tables."""

from pyspark.sql import DataFrame, SparkSession

from nextbuy.functions.times import TimeLike, as_time, in_time_range
from nextbuy.jobs.candidate_log import LOG_LAYOUT
from nextbuy.operators.serving import clean_lists, split_duplicates
from nextbuy.schemas import TIME, columns, require_columns
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, daily_partition_layout

LAYOUTS = {
    "candidate_log": LOG_LAYOUT,
    "shop_orders": daily_partition_layout("createdate"),
}


def copy_table(shop: Shop, table_name: str, location: str) -> None:
    """Copy an input table to a new versioned table that jobs can modify."""
    table = StoredTable(shop.spark, location, layout=LAYOUTS.get(table_name))
    if table.exists:
        raise FileExistsError(f"there is a stored table at {location} already")
    table.replace(shop.table(table_name))


def delete_time_range(
    spark: SparkSession, location: str, column: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Delete a versioned table's rows with `start <= column < end` and return the remaining rows.

    Rows with a null timestamp are kept. Only partitions with deleted rows are rewritten.
    """
    delete_condition = in_time_range(column, as_time(start), as_time(end))
    table = StoredTable(spark, location)
    df = table.read()
    require_columns(df.schema, columns(**{column: TIME}), location)
    if affected_partitions := table.partitions_of(df.filter(delete_condition)):
        table.replace(
            table.read(affected_partitions).filter(~delete_condition),
            affected_partitions,
        )
    return table.read()


def clean_serving(shop: Shop, serving_location: str) -> DataFrame:
    """Remove malformed, delisted and duplicate ids from the served lists and return the table."""
    serving = StoredTable(shop.spark, serving_location)
    serving.replace(clean_lists(serving.read(), shop.table("products")))
    return serving.read()


def deduplicate_serving(
    spark: SparkSession, serving_location: str, quarantine_location: str
) -> DataFrame:
    """Deduplicate by site and user and return the retained rows with their `removed_rows`.

    Duplicates are appended to the quarantine table first, once per serving table version, so a
    failure between the two commits neither loses rows nor quarantines them twice.
    """
    serving = StoredTable(spark, serving_location)
    deduplicated, duplicates = split_duplicates(serving.read())
    quarantine = StoredTable(spark, quarantine_location)
    source_path = str(serving.root)
    if quarantine.notes.get(source_path) != serving.version:
        quarantine.append(duplicates, notes={source_path: serving.version})
    serving.replace(deduplicated)
    return deduplicated
