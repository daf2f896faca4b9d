"""Tests for graph-based nearest neighbour search against a brute-force reference."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from nextbuy.llm import queries
from nextbuy.llm.neighbour_graph import build_graph
from nextbuy.llm.neighbour_search import measure_recall, find_nearest_neighbours, search
from tests.compare import assert_same_rows
from tests.plans import rows_moved

SCHEMA = "vec_id long, embedding array<float>"


def reference_nearest_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return rows


def test_query_reaches_90_percent_recall_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = queries.read_table(spark, data_dir, "embeddings")
    vectors = {row.vec_id: row.embedding for row in embeddings.collect()}
    expected = reference_nearest_neighbours(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    result_df = queries.graph_neighbours(spark, data_dir)
    actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    hits = [
        (actual[query_id, n], score)
        for query_id, _, n, score in expected
        if (query_id, n) in actual
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(math.isclose(got, want, rel_tol=1e-12) for got, want in hits)

    query_df = embeddings.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    recall = measure_recall(result_df.filter("rank <= 10"), embeddings, query_df)
    assert recall == pytest.approx(0.5, abs=0.01)


def test_widens_beam_when_recall_is_too_low(spark, data_root, caplog):
    embeddings = queries.read_table(spark, str(data_root / "sf0.01"), "embeddings")
    vectors = {row.vec_id: row.embedding for row in embeddings.collect()}
    query_df = embeddings.filter("vec_id < 40").withColumnRenamed("vec_id", "query_id")
    with caplog.at_level("INFO", "nextbuy.llm.neighbour_search"):
        result_df = find_nearest_neighbours(
            embeddings, query_df, k=5, min_recall=0.75, beam=12, degree=8
        )
    expected = {
        (query_id, n)
        for query_id, _, n, _ in reference_nearest_neighbours(vectors, range(40), 5)
    }
    hits = expected & {(row.query_id, row.vec_id) for row in result_df.collect()}
    assert "a beam of 24" in caplog.text and len(hits) >= 0.75 * len(expected)


def test_falls_back_to_exact_search_on_disconnected_graph(spark, monkeypatch):
    vectors = {n: [float(n % 13 - 6), float(n % 11 - 5), 1.0] for n in range(160)}
    embeddings = spark.createDataFrame(list(vectors.items()), SCHEMA).coalesce(2)
    query_df = embeddings.filter("vec_id < 60").withColumnRenamed("vec_id", "query_id")
    graph = build_graph(embeddings, settled_share=1)
    disconnected_graph = replace(
        graph, links=graph.links.withColumn("circle", array("node"))
    )
    monkeypatch.setattr(
        "nextbuy.llm.neighbour_search.build_graph", lambda _: disconnected_graph
    )
    monkeypatch.setattr("nextbuy.llm.neighbour_search.TILE_VECTORS", 5, raising=False)
    result_df = find_nearest_neighbours(embeddings, query_df, k=5)
    assert_same_rows(result_df, reference_nearest_neighbours(vectors, range(60), 5))


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    vectors = {n: [1.0, 0.5] for n in range(100, 160)}
    vectors |= {
        1: [2.0**100, 0.0],
        2: [-1.0, 2.0],
        3: [0.5, 1.0],
        4: [3.0],
        -7: [0.0, -1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 10),
        (2, [-1.0, 2.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    embeddings = embeddings.withColumns({"vector": lit("clash"), "node": lit(0)})
    graph = build_graph(embeddings)
    query_df = embeddings.withColumnRenamed("vec_id", "query_id")
    assert_same_rows(
        search(graph, query_df, k=5), reference_nearest_neighbours(vectors, vectors, 5)
    )
    assert (
        search(graph, query_df.filter("query_id = 2"), k=100).count()
        == len(vectors) - 1
    )


def test_keeps_smallest_vector_for_duplicate_id(spark):
    vectors = {1: [1.0, 0.0], 2: [4.0, 4.0], 3: [1.0, 0.0], 4: [0.0, 2.0]}
    embeddings = spark.createDataFrame(
        [*vectors.items(), (1, [4.0, 4.0])], SCHEMA
    ).coalesce(1)
    result_df = search(
        build_graph(embeddings), embeddings.withColumnRenamed("vec_id", "query_id"), k=3
    )
    assert_same_rows(result_df, reference_nearest_neighbours(vectors, vectors, 3))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert search(
        build_graph(embeddings), embeddings.withColumnRenamed("vec_id", "query_id")
    ).isEmpty()


def test_shuffles_vectors_and_edges_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("nextbuy.llm.neighbour_graph.BLOCK_BYTES", 1 << 20)
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(1500, 8)).tolist()))
    embeddings = spark.createDataFrame(list(vectors.items()), SCHEMA).coalesce(2)
    query_df = embeddings.filter("vec_id < 50").withColumnRenamed("vec_id", "query_id")
    with rows_moved(spark, tmp_path / "events") as metrics:
        actual = {
            (row.query_id, row.vec_id)
            for row in search(build_graph(embeddings), query_df).collect()
        }
    expected = {
        (query_id, n)
        for query_id, _, n, _ in reference_nearest_neighbours(vectors, range(50), 20)
    }
    assert len(actual & expected) >= 0.99 * len(expected)
    assert metrics["shuffled"] < 80 * len(vectors)
