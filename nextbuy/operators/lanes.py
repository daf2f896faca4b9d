"""Bounded-size partitioning of rows before a fan-out, keeping each period's rows together."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, pmod, xxhash64

from nextbuy.functions.arrays import lengths_to_offsets
from nextbuy.operators.skew import compute_block_count


@dataclass(frozen=True)
class TimeBuckets:
    """Consecutive periods split into `count` buckets of `width` rows, with one task per bucket.

    A large period spans many buckets and small periods share one, so a time-partitioned table can
    be written from the buckets in few files and without another shuffle.
    """

    periods: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame, max_rows: int) -> TimeBuckets:
        """Compute buckets for `df` from its non-null `period` column, such as a day."""
        sizes = (
            df.groupBy("period")
            .agg(F.count("*").alias("_rows"))
            .toArrow()
            .sort_by("period")
        )
        *offsets, total_rows = lengths_to_offsets(sizes["_rows"].to_numpy()).tolist()
        periods = sizes.append_column("_start", pa.array(offsets, pa.int64()))
        count = compute_block_count(df.sparkSession, total_rows, max_rows)
        return cls(
            df.sparkSession.createDataFrame(periods), count, total_rows // count + 1
        )

    def deal(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Repartition `df` by bucket id (`lane`); rows with equal `period` and `keys` share a bucket."""
        position = col("_start") + pmod(xxhash64(*keys), col("_rows"))
        bucketed = df.join(broadcast(self.periods), "period")
        bucketed = bucketed.select(
            *df.columns, floor(position / self.width).cast("int").alias("lane")
        )
        return bucketed.repartitionById(self.count, "lane")
