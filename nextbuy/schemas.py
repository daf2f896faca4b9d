"""Table schemas. Timestamps are local wall-clock times without a time zone (TIMESTAMP_NTZ)."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = COUNT = LongType()
CODE = IntegerType()
DAY = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SCORE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaError` unless `actual` has every `expected` column with a matching type."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name.lower(), 'missing')}"
        for field in expected
        if actual_types.get(field.name.lower()) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")


SHOP_ORDERS = columns(
    ordercode=ID,
    cuscode=ID,
    createdate=TIME,
    netamt=MONEY,
    ordersource=CODE,
    orderstatus=CODE,
)
ORDER_LINES = columns(ordercode=ID, warecode=ID, qty=COUNT, amt=MONEY)
PRODUCTS = columns(wareskucode=ID, warename=TEXT)
ITEM_MODEL = columns(
    wareskucode=ID,
    producttotalorder=COUNT,
    notlastnum=COUNT,
    nextproductid=ID,
    nextproductname=TEXT,
    frequency=COUNT,
    tgoods=SCORE,
)
CANDIDATE_LOG = columns(
    cuscode=ID,
    ordercode=ID,
    wareskucode=ID,
    warename=TEXT,
    producttotalorder=COUNT,
    buywarecode=ID,
    notlastnum=COUNT,
    nextproductid=ID,
    nextproductname=TEXT,
    frequency=COUNT,
    tgoods=SCORE,
    updatedate=TIME,
)
LIST_FILE_LINES = columns(line_id=ID, file_name=TEXT, line_text=TEXT)
USER_RECS = columns(
    site_id=CODE, user_id=ID, recommends=TEXT, status=CODE, update_date=TIME
)
BOUGHT_TOGETHER = columns(site_id=CODE, goodsid=ID, recommends=TEXT, status=CODE)

PURCHASES = columns(
    ordercode=ID,
    cuscode=ID,
    createdate=TIME,
    wareskucode=ID,
    warename=TEXT,
    qty=COUNT,
    amt=MONEY,
    netamt=MONEY,
    originid=CODE,
)
BASKET_ITEMS = columns(cuscode=ID, createdate=TIME, ordercode=ID, wareskucode=ID)
REJECTED_LINES = columns(line_id=ID, file_name=TEXT, line_text=TEXT, reason=TEXT)

TABLES = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "item_model": ITEM_MODEL,
    "candidate_log": CANDIDATE_LOG,
    "list_file_lines": LIST_FILE_LINES,
    "user_recs": USER_RECS,
    "bought_together": BOUGHT_TOGETHER,
}
