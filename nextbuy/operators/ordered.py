"""Skew-resistant ordered operations, such as running totals and as-of joins.

A window function sorts a whole group in one task. Here the rows are range-partitioned evenly, so a
hot key spans many partitions. Each partition runs its own window, and one summary row per
partition carries the group's state across the partition boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from nextbuy.operators.skew import skew_join
from nextbuy.sources.scratch import materialize_and_measure

SortOrder = Sequence[Column | str]


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row.

    `order_by` must be unique within a group.
    """

    def null_safe_sum(*terms: Column) -> Column:
        return sum(coalesce(term, lit(0)) for term in terms)

    preceding = _aggregate_preceding_rows(
        rows, keys, order_by, {output_col: value}, F.sum, null_safe_sum
    )
    return preceding.withColumn(output_col, null_safe_sum(col(output_col), value))


def add_running_xor(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add the cumulative XOR of each value within each group, including the current row."""

    def null_safe_xor(left: Column, right: Column) -> Column:
        return zeroifnull(left).bitwiseXOR(zeroifnull(right))

    preceding = _aggregate_preceding_rows(
        rows, keys, order_by, values, bit_xor, null_safe_xor
    )
    return preceding.withColumns(
        {name: null_safe_xor(col(name), value) for name, value in values.items()}
    )


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number each group's rows from 1. `order_by` must be unique within a group."""
    return add_running_total(rows, keys, order_by, lit(1), output_col)


def add_preceding_max(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add each value's maximum over the group's preceding rows, or null if there are none.

    For a struct that starts with the `order_by` columns, this is equivalent to `lag`.
    """
    return _aggregate_preceding_rows(rows, keys, order_by, values, F.max, greatest)


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_cols: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Join each row to the `event_cols` of its group's latest event at or before `time_col`.

    With `forward`, use the first event at or after `time_col` instead. `event_cols` starts with the
    event timestamp; any further columns break ties. Unmatched rows get nulls.
    """
    agg_fn, merge_fn = (F.min, least) if forward else (F.max, greatest)
    deduped_events = events.groupBy(*keys, col(event_cols[0]).alias(time_col)).agg(
        agg_fn(struct(*event_cols)).alias("_event")
    )
    lookups = rows.select(*keys, time_col).distinct()
    timeline = deduped_events.unionByName(lookups, allowMissingColumns=True).dropna(
        subset=[*keys, time_col]
    )

    is_lookup = col("_event").isNull()
    order_by = [desc(time_col) if forward else asc(time_col), is_lookup]
    values = {"_match": col("_event")}
    matches = _aggregate_preceding_rows(
        timeline, keys, order_by, values, agg_fn, merge_fn
    )
    matches = matches.filter(is_lookup).select(*keys, time_col, "_match.*")
    return skew_join(rows, matches, [*keys, time_col], "left")


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `agg_fn` of each value over the group's preceding rows; `merge_fn` merges partial results."""
    # Range bounds are sampled, so materialize the partitions before anything depends on them.
    partitioned, metrics = materialize_and_measure(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        last=F.max("_slice"),
    )
    row_window = _preceding_rows_window([*keys, "_slice"], order_by)
    local_aggs = partitioned.withColumns(
        {name: agg_fn(value).over(row_window) for name, value in values.items()}
    )
    if not metrics["last"]:
        return local_aggs.drop("_slice")

    summaries = partitioned.groupBy(*keys, "_slice").agg(
        *(agg_fn(value).alias(name) for name, value in values.items())
    )
    partition_window = _preceding_rows_window(keys, ["_slice"])
    prefix_aggs = [agg_fn(name).over(partition_window).alias(name) for name in values]
    carry = summaries.select(
        "_slice",
        struct(*keys).alias("_group"),
        count("*").over(partition_window).alias("_earlier_slices"),
        struct(*prefix_aggs).alias("_so_far"),
    ).filter("_earlier_slices > 0")

    # Only a partition's first group can start earlier, so `carry` has at most one row per partition.
    carried_state = when(struct(*keys) == col("_group"), col("_so_far"))
    return local_aggs.join(broadcast(carry), "_slice", "left").select(
        *rows.columns,
        *(merge_fn(col(name), carried_state[name]).alias(name) for name in values)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
