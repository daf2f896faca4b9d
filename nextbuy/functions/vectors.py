"""Arithmetic on low-dimensional vectors stored in array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def dot(left: str, right: str, dimensions: int) -> Column:
    """Compute the dot product, unrolled because higher-order array functions lack codegen."""
    terms = (
        f"double({left}[{index}]) * {right}[{index}]" for index in range(dimensions)
    )
    return expr(" + ".join(terms))
