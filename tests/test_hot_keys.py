"""Test that the skew helpers match standard Spark results and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, spark_partition_id

from nextbuy.operators import ordered, skew
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.plans import get_executed_plan

HOT_KEY = 0


@pytest.fixture
def events(spark):
    """Return distinct `(key, at, amount)` rows, about half of which have the hot key."""
    rng = random.Random(1)
    keys = [*[HOT_KEY] * 10, None, *range(-4, 5)]
    rows = [
        (rng.choice(keys), at, rng.randrange(9)) for at in rng.sample(range(5000), 600)
    ]
    return make_df(spark, "key long, at long, amount long", rows)


def max_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("slices", ["1", "6"])
def test_running_aggregates_match_window_functions(
    events, many_partitions, configure, slices
):
    configure({"spark.sql.shuffle.partitions": slices})
    window = Window.partitionBy("key").orderBy("at")
    totals = ordered.add_running_total(events, ["key"], ["at"], col("amount"), "total")
    assert_same_rows(totals, events.withColumn("total", F.sum("amount").over(window)))
    previous = ordered.add_preceding_max(events, ["key"], ["at"], previous=col("at"))
    assert_same_rows(previous, events.withColumn("previous", lag("at").over(window)))


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(spark, events, many_partitions, forward):
    event_rows = events.collect()
    lookups = [
        (key, at + offset) for key, at, _ in event_rows[:60] for offset in (-1, 0, 0, 1)
    ]
    lookups += [(HOT_KEY, None), (HOT_KEY, -1), (HOT_KEY, 9999), (77, 5)]

    def find_nearest_time(key, time):
        if key is None or time is None:
            return None
        times = [at for event_key, at, _ in event_rows if event_key == key]
        if forward:
            return min((at for at in times if at >= time), default=None)
        return max((at for at in times if at <= time), default=None)

    lookups_df = make_df(spark, "key long, time long", lookups)
    joined = ordered.as_of_join(lookups_df, events, ["key"], "time", ["at"], forward)
    assert_same_rows(
        joined, [(*lookup, find_nearest_time(*lookup)) for lookup in lookups]
    )


def test_top_n_is_exact_above_window_group_limit_threshold(events, configure):
    expected = skew.top_n_per_group(events, ["key"], ["at"], 40, "place").collect()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    assert_same_rows(
        skew.top_n_per_group(events, ["key"], ["at"], 40, "place"), expected
    )


def test_aqe_splits_skewed_partitions_for_skew_join_but_not_plain_join(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "if(id % 3 = 0, id % 500, 0) as key", "id"
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()

    def get_aggregate_plan(joined):
        return get_executed_plan(joined.groupBy("key").sum("id", "count"))

    assert "skew=true" not in get_aggregate_plan(skewed_df.join(lookup_df, "key"))
    assert "skew=true" in get_aggregate_plan(
        skew.skew_join(skewed_df, lookup_df, ["key"])
    )


def test_tiled_join_spreads_hot_key_across_partitions(
    events, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_ROWS", 20)
    left = events.select("key", "at")
    right = events.filter("amount < 3").toDF("key", "other", "n")
    tiled = skew.tiled_join(left, right, ["key"])
    assert_same_rows(tiled, left.join(right, "key"))
    assert max_partition_share(tiled) < 0.3
