"""Pushdown predicates that let scans of sorted Parquet data skip most files and pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

MAX_IN_LIST_VALUES = 256


def build_pruning_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate on an integer column that matches at least the non-null keys in `keys_df`.

    Join keys are not pushed down to file scans, so a small key set is expanded into equality
    predicates that Parquet checks against its page index. A large key set would touch most pages
    anyway, so it yields an always-true predicate.
    """
    rows = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .limit(MAX_IN_LIST_VALUES + 1)
        .collect()
    )
    if len(rows) > MAX_IN_LIST_VALUES:
        return lit(True)
    return expr(" or ".join(f"`{column}` = {int(row[0])}L" for row in rows) or "false")
