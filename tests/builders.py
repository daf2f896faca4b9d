"""Test data builders. Rows are tuples or dicts; columns missing from a dict are null."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from nextbuy.functions.times import as_time
from nextbuy.schemas import MONEY, TABLES, TIME

Rows = Iterable[Mapping | Sequence]


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table. Timestamps may be strings and monetary values plain numbers."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in records)
    data = {
        f.name: [_coerce_value(row.get(f.name), f.dataType) for row in records]
        for f in schema
    }
    return pa.table(data, schema=to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows and a StructType or DDL schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write every shop table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_log_row(
    customer_id: int | None,
    run_time: str,
    product_id: int | None,
    score: float | None,
    **overrides: object,
) -> dict:
    """Build a candidate-log row. Its weight equals its score unless `overrides` sets a support."""
    purchase_fields = {"ordercode": 1, "wareskucode": 1, "buywarecode": 1}
    candidate_fields = {
        "cuscode": customer_id,
        "updatedate": run_time,
        "nextproductid": product_id,
        "tgoods": score,
    }
    return purchase_fields | candidate_fields | overrides


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return `df` with a filter that fails any task that evaluates it."""
    return df.where(assert_true(rand() > 1, "task failed on purpose").isNull())


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if data_type == TIME:
        return as_time(value)
    return Decimal(str(value)) if data_type == MONEY else value
