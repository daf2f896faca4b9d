"""Graph algorithms on the product model: PageRank, connected components and community detection.

Every iteration is materialized to shared storage, which truncates the lineage and limits the cost
of a lost executor to its own tasks. Each table is released as soon as the next one is written.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    min_by,
    struct,
    try_divide,
    zeroifnull,
)

from nextbuy.functions.scores import is_finite
from nextbuy.operators.components import connected_components
from nextbuy.operators.skew import (
    explode_salts,
    hash_salt,
    skew_join,
    repartition_for_fanout,
)
from nextbuy.operators.walks import scored_edges
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

EDGES_PER_SHARD = 1000


def pagerank(
    model: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over edges weighted by `strength`, returning `(product_id, score)`."""
    with _partition_edges(scored_edges(model), own_strength=lit(0.0)) as (nodes, edges):
        node_count = max(nodes.count(), 1)
        transition_prob = zeroifnull(try_divide("strength", "total_strength"))
        scores = contributions = nodes.withColumn("score", lit(1 / node_count))
        for _ in range(iterations):
            previous = contributions
            contributions, metrics = materialize_and_measure(
                _send_messages(scores, edges)
                .groupBy("product_id")
                .agg(
                    F.sum(col("score") * transition_prob).alias("mass"),
                    F.max("shards").alias("shards"),
                ),
                moved=zeroifnull(F.sum("mass")),
            )
            release(previous)
            # Scores sum to 1, so spread the teleport and dangling-node mass evenly across all nodes.
            base_score = (1 - damping * metrics["moved"]) / node_count
            scores = contributions.withColumn(
                "score", base_score + damping * col("mass")
            )
    return scores.select("product_id", "score")


def detect_communities(model: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by synchronous label propagation, with edges weighted by frequency.

    Each product also votes for its own label with its maximum edge weight, which damps the
    oscillation of synchronous updates. Ties go to the smaller label.
    """
    valid_pairs = model.filter("wareskucode != nextproductid and frequency > 0")
    forward = valid_pairs.select("wareskucode", "nextproductid", "frequency")
    backward = valid_pairs.select("nextproductid", "wareskucode", "frequency")
    undirected_edges = (
        forward.union(backward)
        .toDF("source", "target", "strength")
        .groupBy("source", "target")
        .agg(F.max("strength").alias("strength"))
    )
    with _partition_edges(undirected_edges, own_strength=F.max("strength")) as (
        nodes,
        edges,
    ):
        labels = nodes.withColumn("label", col("product_id"))
        top_label = min_by("label", struct(-col("votes"), "label"))
        for _ in range(iterations):
            previous = labels
            labels = materialize(
                _send_messages(labels, edges)
                .groupBy("product_id", "label")
                .agg(F.sum("strength").alias("votes"), F.max("shards").alias("shards"))
                .groupBy("product_id")
                .agg(top_label.alias("label"), F.max("shards").alias("shards"))
            )
            release(previous)
    return _add_group_sizes(labels).toDF("product_id", "community_id", "community_size")


def find_product_components(model: DataFrame, min_score: float = 0.2) -> DataFrame:
    """Find connected components of products over edges that score at least `min_score`."""
    strong_edges = model.filter(is_finite("tgoods") & (col("tgoods") >= min_score))
    labels = connected_components(strong_edges.select("wareskucode", "nextproductid"))
    with_sizes = _add_group_sizes(labels.toDF("product_id", "label"))
    return with_sizes.toDF("product_id", "group_id", "group_size")


def _add_group_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").count()
    return skew_join(labels, sizes, ["label"]).select("product_id", "label", "count")


@contextmanager
def _partition_edges(
    edges: DataFrame, own_strength: Column
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Partition and cache the edges, so each iteration only shuffles node values and partial sums.

    A product's edges are split into shards of bounded size, and its value is replicated to each
    shard. Every product also gets a self-loop whose strength is the aggregate `own_strength`. The
    self-loop keeps products without incoming edges in the result and propagates their shard count.

    Yields the nodes as `(product_id, shards)` and the edges.
    """
    edges = materialize(edges)
    targets = edges.select(col("target").alias("source"))
    nodes = materialize(
        edges.unionByName(targets, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            (floor(count("target") / EDGES_PER_SHARD) + 1).alias("shards"),
            F.sum("strength").alias("total_strength"),
            own_strength.alias("own_strength"),
        )
    )
    outgoing = skew_join(edges, nodes, ["source"]).select(
        *edges.columns,
        "total_strength",
        hash_salt(["target"], col("shards")).alias("shard")
    )
    self_loops = nodes.withColumnRenamed("own_strength", "strength").withColumns(
        {"target": col("source"), "shard": lit(0)}
    )
    partitioned = repartition_for_fanout(
        outgoing.unionByName(self_loops, allowMissingColumns=True), "source", "shard"
    )
    partitioned = partitioned.sortWithinPartitions("source", "shard").persist()
    try:
        yield nodes.select(col("source").alias("product_id"), "shards"), partitioned
    finally:
        partitioned.unpersist()


def _send_messages(node_values: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per edge with its source node's values, keyed by the target's `product_id`."""
    senders = node_values.withColumn("shard", explode_salts(col("shards"))).drop(
        "shards"
    )
    senders = senders.withColumnRenamed("product_id", "source")
    return edges.join(senders, ["source", "shard"]).withColumnRenamed(
        "target", "product_id"
    )
