"""Erase customers from every table that references them and record a per-customer receipt."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from nextbuy.operators.skew import flag_presence, semi_join
from nextbuy.schemas import TABLES
from nextbuy.sources.scratch import materialize_and_measure, release
from nextbuy.sources.stored import StoredTable, open_existing

# Maps each table that references customers to its row-count column in the receipt.
RECEIPT_COLUMNS = {
    "user_recs": "serving_rows",
    "candidate_log": "log_rows",
    "list_file_lines": "file_lines",
    "shop_orders": "order_rows",
}


class ErasureIncompleteError(RuntimeError):
    """Raised when data folders still contain a customer requested for erasure."""

    def __init__(self, folders: list[str]):
        super().__init__(f"requested customers remain in: {', '.join(folders)}")
        self.folders = folders


def erase_customers(customers: DataFrame, locations: Mapping[str, str]) -> DataFrame:
    """Erase the ids in a single-column DataFrame from the tables in `RECEIPT_COLUMNS`.

    The customers' orders are kept as guest orders and their other rows are deleted. Returns a
    receipt with the affected row count per customer and table. The receipt is persisted before any
    change, so repeating a request, even after a failure, completes it and returns the same receipt.

    Erasure also covers earlier table versions, but the job deletes only those that this process
    wrote. If older folders still contain a requested customer, it raises `ErasureIncompleteError`
    with their paths, which the storage owner must delete before rerunning the job.
    """
    spark = customers.sparkSession
    tables = {
        name: open_existing(spark, locations[name], TABLES[name])
        for name in RECEIPT_COLUMNS
    }
    receipt = _build_receipt(customers, tables)
    requested_ids = receipt.select("user_id")

    remaining_folders = []
    for name, table in tables.items():
        if affected_partitions := table.partitions_of(
            _flag_erased_rows(name, table.read(), requested_ids).filter("erased")
        ):
            table.replace(
                _erase_customer_rows(
                    name, table.read(affected_partitions), requested_ids
                ),
                affected_partitions,
            )
        table.remove_own_superseded()
        remaining_folders += _find_folders_with_customers(name, table, requested_ids)
    if remaining_folders:
        raise ErasureIncompleteError(remaining_folders)
    return receipt


def _build_receipt(
    customers: DataFrame, tables: Mapping[str, StoredTable]
) -> DataFrame:
    ids = customers.toDF("id").select(col("id").cast("long").alias("user_id"))
    requested_ids, digest = materialize_and_measure(
        ids.dropna().distinct(),
        count=count("*"),
        hash=F.hex(bit_xor(xxhash64("user_id"))),
    )
    receipt_path = tables["user_recs"].root / "_erasures/{count}-{hash}".format(
        **digest
    )
    receipt = StoredTable(customers.sparkSession, str(receipt_path))
    if not receipt.exists:
        customer_refs = [
            table.read().select(
                _customer_id_column(name).alias("user_id"), lit(name).alias("table")
            )
            for name, table in tables.items()
        ]
        count_exprs = [
            count_if(col("table") == name).alias(column)
            for name, column in RECEIPT_COLUMNS.items()
        ]
        matched_refs = semi_join(
            reduce(DataFrame.union, customer_refs), requested_ids, ["user_id"]
        )
        row_counts = requested_ids.join(
            matched_refs.groupBy("user_id").agg(*count_exprs), "user_id", "left"
        )
        receipt.replace(row_counts.fillna(0))
    release(requested_ids)
    return receipt.read()


def _find_folders_with_customers(
    table_name: str, table: StoredTable, requested_ids: DataFrame
) -> list[str]:
    """Scan all data folders, current or superseded, and list those with a requested customer."""
    data_dir = table.root / "data"
    if not data_dir.children():
        return []
    folder = regexp_extract("_metadata.file_path", ".*/data/(.+)/", 1)
    df = table.read_folders(data_dir.children()).withColumn("folder", folder)
    matched_folders = (
        _flag_erased_rows(table_name, df, requested_ids)
        .filter("erased")
        .select("folder")
        .distinct()
    )
    return sorted(f"{data_dir}/{row.folder}" for row in matched_folders.collect())


def _erase_customer_rows(
    table_name: str, df: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    flagged = _flag_erased_rows(table_name, df, requested_ids)
    if table_name == "shop_orders":
        return flagged.withColumn("cuscode", when(~col("erased"), col("cuscode")))
    return flagged.filter("not erased")


def _flag_erased_rows(
    table_name: str, df: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    return flag_presence(
        df.withColumn("owner", _customer_id_column(table_name)),
        requested_ids,
        ["owner"],
        "erased",
    )


def _customer_id_column(table_name: str) -> Column:
    """Return the customer id. File lines, even if malformed, use the first integer before any tab."""
    if table_name == "list_file_lines":
        first_field = substring_index("line_text", "\t", 1)
        return regexp_extract(first_field, "-?[0-9]+", 0).try_cast("long")
    return col("user_id" if table_name == "user_recs" else "cuscode")
