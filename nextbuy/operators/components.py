"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from nextbuy.operators.skew import skew_join
from nextbuy.sources.scratch import materialize_and_measure, release


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `(node, component)` for each node in the two-column edge list, ignoring self-loops.

    Each component is labelled with its smallest node. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge to a star centred on that node. The number of iterations is
    logarithmic in the path length, and no step collects a node's adjacency list.
    """
    input_edges = pairs.toDF("a", "b").filter("a != b")
    edges, metrics = materialize_and_measure(
        input_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct(),
        links=count("*"),
    )
    changed_count = metrics["links"]
    while changed_count:
        large_star_edges, large_star_metrics = materialize_and_measure(
            _large_star(edges), moved=count_if("moved")
        )
        release(edges)
        edges, small_star_metrics = materialize_and_measure(
            _small_star(large_star_edges), moved=count_if("moved")
        )
        release(large_star_edges)
        changed_count = large_star_metrics["moved"] + small_star_metrics["moved"]
    roots = edges.select("low", col("low").alias("component")).distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    is_moved = col("low") != col("smallest")
    high = when(is_moved, col("low")).otherwise(col("high"))
    return (
        skew_join(edges, _min_neighbours(edges), ["high"])
        .select(
            high.alias("high"), col("smallest").alias("low"), is_moved.alias("moved")
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
