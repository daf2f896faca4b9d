"""Column expressions for candidate weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, when


def support_adjusted_weight(full_support: int | Column) -> Column:
    """Return the transition score, scaled down linearly for products with low support.

    A score estimated from only a few orders is mostly noise. Null support leaves the score
    unchanged, and a null score gives a null weight.
    """
    score = col("tgoods")
    support = col("producttotalorder")
    return when(support <= full_support, score * support / full_support).otherwise(
        score
    )


def max_weight() -> Column:
    """Aggregate to the maximum `weight`. Null ranks above every number, as in list ranking."""
    return when(every(col("weight").isNotNull()), F.max("weight"))


def is_finite(column: str) -> Column:
    """Check that a value is finite. False for NaN too, which Spark orders above infinity."""
    return F.abs(column) < float("inf")
