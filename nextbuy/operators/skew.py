"""Skew-resistant joins and per-group operations.

A bulk account, a best seller or a null key can account for a third of a table. Each helper
documents how it avoids processing such a hot key in a single task.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from nextbuy.session import get_shuffle_partitions
from nextbuy.sources.scratch import materialize_and_measure

TILE_ROWS = 256

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_PRE_CUT_SALTS = 1024
_LEAST_BLOCK_FILL = 1 / 16


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    position_col: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `position_col` if given.

    Spark applies a small limit before the shuffle, so a hot key sends only `limit` rows from each
    task. Limits too large for that optimization are first applied to salted subgroups.
    """

    def apply_limit(
        df: DataFrame, partition_cols: Sequence[Column | str], rank_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return df.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= limit
        )

    if limit > int(rows.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        salt = hash_salt(rows.columns, _PRE_CUT_SALTS)
        rows = apply_limit(rows, [*keys, salt], "_position").drop("_position")
    return apply_limit(rows, keys, position_col or "_position").drop("_position")


def get_latest_rows(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return all rows at each group's latest `time`. Null keys form a group; null times are dropped.

    A rank window would send every tied row of a hot key to one task. Instead, the maximum is
    pre-aggregated and joined back with a join that Spark can split.
    """
    max_times = rows.groupBy(*keys).agg(F.max(time).alias(time))
    max_times = max_times.toDF(*(f"_newest_{name}" for name in max_times.columns))
    key_conditions = [col(key).eqNullSafe(col(f"_newest_{key}")) for key in keys]
    return rows.join(
        max_times, [*key_conditions, col(time) == col(f"_newest_{time}")], "left_semi"
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark does not split a skewed partition when an adjacent aggregate or window reuses the join's
    partitioning. Adding the keys' hash as a join key prevents that reuse without changing the
    result. Spark still decides by size whether to broadcast. Only an inner join is split on both
    sides, so for other join types `lookup` should have few rows per key.
    """
    key_hash = F.hash(*keys)
    left = rows.withColumn("_route", key_hash)
    right = lookup.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`, including rows with a null key."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_anti").select(
        rows.columns
    )


def flag_presence(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the row's `keys` match a row of `lookup`."""
    flagged_keys = lookup.toDF(*keys).distinct().withColumn(flag_col, lit(True))
    return skew_join(rows, flagged_keys, keys, "left").fillna(False, flag_col)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting large groups into tiles of bounded output size.

    Spark detects skew from a task's input size, so it misses a key with modest input and huge
    output. Rows should be distinct. `size_cols` names two of the `keys` that hold the group's
    row counts on the left and right; if it is omitted, the groups are counted first.
    """
    if size_cols is None:
        large_groups, metrics = materialize_and_measure(
            _find_large_groups(left, right, keys), rows=count("*")
        )
        if not metrics["rows"]:
            return left.join(right, list(keys))
        left, right = (
            skew_join(side, large_groups, keys, "left") for side in (left, right)
        )
    left_size_col, right_size_col = size_cols or ("_left_rows", "_right_rows")
    left_tiles = _tile_count(left_size_col)
    right_tiles = _tile_count(right_size_col)
    left = left.withColumns(
        {
            "_down": hash_salt(left.columns, left_tiles),
            "_across": explode_salts(right_tiles),
        }
    )
    right = right.withColumns(
        {
            "_down": explode_salts(left_tiles),
            "_across": hash_salt(right.columns, right_tiles),
        }
    )
    tile_keys = [*keys, "_down", "_across"]
    left, right = (
        repartition_for_fanout(side.drop("_left_rows", "_right_rows"), *tile_keys)
        for side in (left, right)
    )
    return left.join(right.hint("merge"), tile_keys).drop("_down", "_across")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by `keys` or round-robin, before a fan-out step.

    Otherwise Spark would size the partitions for the small input rather than the large output.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def compute_block_count(spark: SparkSession, total: int, most: int) -> int:
    """Return the number of blocks needed to hold `total` with a maximum block size of `most`.

    The count is raised to use idle cores, as long as the blocks do not become too small.
    """
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, int(total / most / _LEAST_BLOCK_FILL)
    )
    return max(math.ceil(total / most), min_parallelism, 1)


def group_by_block(rows: DataFrame, blocks: int) -> GroupedData:
    """Group by the `block` column, an int in `[0, blocks)`, with one partition per block."""
    return rows.repartitionById(blocks, "block").groupBy("block")


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    blocks: int,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both sides with `group_by_block` and apply `combine`. Either side may be empty."""
    # Re-alias to avoid ambiguous column references when both sides derive from the same DataFrame.
    right = right.select(*(col(name).alias(name) for name in right.columns))
    cogrouped = group_by_block(left, blocks).cogroup(group_by_block(right, blocks))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: combine(left_table, right_table), schema
    )


def hash_salt(columns: Sequence[str], parts: int | Column) -> Column:
    """Return a salt in `[0, parts)` that is deterministic per row, so task retries reproduce it."""
    return pmod(xxhash64(*columns), lit(parts)).cast("int")


def explode_salts(parts: int | Column) -> Column:
    """Replicate the row once for each salt in `[0, parts)`."""
    return explode(sequence(lit(0), (lit(parts) - 1).cast("int")))


def _tile_count(size: str) -> Column:
    return greatest(ceil(col(size) / TILE_ROWS), lit(1))


def _find_large_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    left_keys = left.select(*keys, lit(True).alias("_on_left"))
    right_keys = right.select(*keys, lit(False).alias("_on_left"))
    return (
        left_keys.unionByName(right_keys)
        .groupBy(*keys)
        .agg(
            count_if("_on_left").alias("_left_rows"),
            count_if(~col("_on_left")).alias("_right_rows"),
        )
        .filter(greatest("_left_rows", "_right_rows") > TILE_ROWS)
    )
