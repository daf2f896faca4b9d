"""Approximate nearest neighbours by greedy search in a neighbour graph.

Each query keeps a beam of the nearest nodes seen so far. A hop joins the nearest unvisited nodes to
their neighbourhoods, then joins those neighbours to their vectors. A query finishes once every node
in its beam has been visited.
"""

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    size,
    xxhash64,
    zeroifnull,
    zip_with,
)

from nextbuy.functions.arrays import vectors_to_matrix
from nextbuy.llm.neighbour_graph import (
    NeighbourGraph,
    build_graph,
    add_sequential_index,
    select_valid_vectors,
)
from nextbuy.llm.neighbour_hops import expand_beams
from nextbuy.operators.skew import (
    explode_salts,
    hash_salt,
    skew_join,
    repartition_for_fanout,
    top_n_per_group,
)
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

DEFAULT_BEAM_WIDTH = 160
TILE_VECTORS = 2048

_ROUNDING_TOLERANCE = 1e-12
_SCORED_NODES_SCHEMA = "query_id long, node long, score double"

logger = logging.getLogger(__name__)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.92,
    beam: int = DEFAULT_BEAM_WIDTH,
    **graph_options: float,
) -> DataFrame:
    """Index `embeddings` and `search` them, with a measured recall of at least `min_recall`.

    Recall at a fixed beam width drops as the table grows, so the beam is doubled until
    `measure_recall` reaches the target. If recall stops improving, part of the graph is unreachable
    and the search falls back to `exact_search`. Raises `RuntimeError` rather than returning a
    result below `min_recall`.
    """
    graph = build_graph(embeddings, **graph_options)
    recall = -1.0
    while True:
        results = materialize(search(graph, queries, k, beam))
        previous_recall = recall
        recall = measure_recall(results, embeddings, queries, k)
        logger.info("a beam of %d finds %.3f of the nearest neighbours", beam, recall)
        if recall >= min_recall:
            return results
        release(results)
        if recall <= previous_recall:
            break
        beam *= 2

    logger.warning(
        "recall stays at %.3f, below %.3f; searching exactly", recall, min_recall
    )
    results = materialize(exact_search(graph, queries, k))
    if (recall := measure_recall(results, embeddings, queries, k)) < min_recall:
        release(results)
        raise RuntimeError(
            f"exact search has a recall of {recall:.3f}, below {min_recall:.3f}"
        )
    return results


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = DEFAULT_BEAM_WIDTH,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each `(query_id, embedding)` row.

    Returns `(query_id, rank, vec_id, score)`. The score is the inner product in double precision,
    and ties are broken by the smaller id. The indexed row with the same id as a query is an entry
    point for its search and is excluded from its results. Invalid queries return no rows, and
    query ids are deduplicated. A wider `beam` improves recall.
    """
    shortlist_size = 2 * (k + 1)
    beam = max(beam, shortlist_size)
    entry_points = (
        graph.nodes.select("node")
        .orderBy(xxhash64("node"))
        .limit(shortlist_size)
        .collect()
    )
    query_nodes = graph.members.withColumnRenamed("vec_id", "query_id")
    valid_queries = add_sequential_index(
        select_valid_vectors(queries, "query_id"), "query_id", "number"
    )
    initial_frontier = array_compact(
        array("node", *(lit(row.node) for row in entry_points))
    )
    next_beams = beams = valid_queries.join(query_nodes, "query_id", "left").select(
        "number",
        "query_id",
        col("vector").alias("query"),
        array().cast("array<long>").alias("ids"),
        array().cast("array<double>").alias("scores"),
        initial_frontier.alias("frontier"),
    )
    # Most early candidates are soon evicted, so the first hops expand only the nearest few.
    for width in itertools.count(shortlist_size + 1, shortlist_size):
        previous_beams = beams
        beams, beam_stats = materialize_and_measure(
            next_beams,
            queries=count("*"),
            visits=F.sum(least(size("frontier"), lit(width))),
        )
        release(previous_beams)
        if not beam_stats["visits"]:
            break
        next_beams = expand_beams(graph, beams, beam, width, **beam_stats)

    candidates = beams.select(
        "query_id", "query", explode(F.slice("ids", 1, shortlist_size)).alias("node")
    )
    return _expand_to_nearest_vectors(graph, candidates, k)


def exact_search(graph: NeighbourGraph, queries: DataFrame, k: int = 20) -> DataFrame:
    """Like `search`, but score every query against every node, in tiles of bounded size."""
    shortlist_size = 2 * (k + 1)
    dimension = graph.dimension

    def find_nearest_in_tile(tile_queries: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        query_matrix = vectors_to_matrix(tile_queries["query"], dimension).astype(float)
        scores = query_matrix @ vectors_to_matrix(nodes["vector"], dimension).T
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :shortlist_size]
        return pa.table(
            {
                "query_id": tile_queries["query_id"].to_numpy().repeat(top_k.shape[1]),
                "node": nodes["node"].take(top_k.ravel()),
                "score": np.take_along_axis(scores, top_k, axis=1).ravel(),
            }
        )

    valid_queries = select_valid_vectors(queries, "query_id").withColumnRenamed(
        "vector", "query"
    )
    query_partitions, node_partitions = (
        math.ceil(df.count() / TILE_VECTORS) or 1 for df in (valid_queries, graph.nodes)
    )
    left = valid_queries.withColumns(
        {
            "down": hash_salt(["query_id"], query_partitions),
            "across": explode_salts(node_partitions),
        }
    )
    right = graph.nodes.withColumns(
        {
            "down": explode_salts(query_partitions),
            "across": hash_salt(["node"], node_partitions),
        }
    )
    tile_keys = ("down", "across")
    left, right = (
        repartition_for_fanout(side, *tile_keys).groupBy(*tile_keys)
        for side in (left, right)
    )
    scored = left.cogroup(right).applyInArrow(
        find_nearest_in_tile, _SCORED_NODES_SCHEMA
    )
    candidates = top_n_per_group(
        scored, ["query_id"], [desc("score"), "node"], shortlist_size
    ).drop("score")
    return _expand_to_nearest_vectors(
        graph, candidates.join(valid_queries, "query_id"), k
    )


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_size: int = 200,
) -> float:
    """Return the recall@k of `results`, counting ties as hits, or 1 if there are no neighbours.

    Ground truth is computed by brute force over all rows for `sample_size` pseudo-random queries.
    """
    shuffled = select_valid_vectors(queries, "query_id").orderBy(xxhash64("query_id"))
    sample = shuffled.limit(sample_size).toArrow()
    if not len(sample):
        return 1.0
    query_ids = sample["query_id"].to_numpy()
    query_matrix = vectors_to_matrix(
        sample["vector"], pc.max(pc.list_value_length(sample["vector"])).as_py()
    )

    def find_nearest_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                query_matrix.astype(float)
                @ vectors_to_matrix(batch["vector"], query_matrix.shape[1]).T
            )
            top_k = np.argsort(-scores, axis=1)[:, : k + 1]
            yield pa.record_batch(
                {
                    "query_id": query_ids.repeat(top_k.shape[1]),
                    "vec_id": batch["vec_id"].take(top_k.ravel()),
                    "score": np.take_along_axis(scores, top_k, axis=1).ravel(),
                }
            )

    vectors = select_valid_vectors(embeddings, "vec_id")
    scored = vectors.mapInArrow(
        find_nearest_in_batches, "query_id long, vec_id long, score double"
    )
    threshold = F.min(col("score") - _ROUNDING_TOLERANCE * F.abs("score")).alias("bar")
    ground_truth = (
        _rank_top_k(scored, k)
        .groupBy("query_id")
        .agg(threshold, count("*").alias("wanted"))
    )
    hits = ground_truth.join(results, "query_id", "left").groupBy("query_id", "wanted")
    hits = hits.agg(count_if(col("score") >= col("bar")).alias("hits"))
    return hits.agg(coalesce(F.sum("hits") / F.sum("wanted"), lit(1.0))).first()[0]


def _expand_to_nearest_vectors(
    graph: NeighbourGraph, candidates: DataFrame, k: int
) -> DataFrame:
    scored = skew_join(candidates, graph.nodes, ["node"]).select(
        "query_id", "node", _inner_product()
    )
    first_members = top_n_per_group(graph.members, ["node"], ["vec_id"], k + 1)
    return _rank_top_k(skew_join(scored, first_members, ["node"]), k)


def _inner_product() -> Column:
    products = zip_with(
        "query", "vector", lambda a, b: a.cast("double") * b.cast("double")
    )
    total = aggregate(products, lit(0.0), lambda acc, x: acc + zeroifnull(x))
    return total.alias("score")


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    non_self_matches = scored.filter("vec_id != query_id")
    top_k = top_n_per_group(
        non_self_matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
