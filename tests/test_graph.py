"""Test the graph algorithms against single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from nextbuy.operators import graph
from nextbuy.plans import graph as queries
from nextbuy.schemas import CANDIDATE_LOG, ITEM_MODEL
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.plans import get_executed_plan


@pytest.fixture(autouse=True)
def tiny_shards(monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 7)


def iter_model_pairs(shop):
    for row in shop.table("item_model").collect():
        pair = (row.wareskucode, row.nextproductid)
        if None not in pair and pair[0] != pair[1]:
            yield *pair, row


def get_edge_strengths(shop):
    edges = defaultdict(dict)
    for source, target, row in iter_model_pairs(shop):
        if row.tgoods is not None and 0 < row.tgoods < math.inf:
            edges[source][target] = max(row.tgoods, edges[source].get(target, 0))
    return edges


def propagate_mass(masses, edges):
    propagated = Counter()
    for source, mass in masses.items():
        for target, strength in edges.get(source, {}).items():
            propagated[target] += mass * strength / sum(edges[source].values())
    return propagated


def test_pagerank(odd_shop):
    edges = get_edge_strengths(odd_shop)
    nodes = set(edges).union(*edges.values())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        received, dangling_mass = propagate_mass(scores, edges), sum(
            scores[node] for node in nodes - set(edges)
        )
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (received[n] + dangling_mass / len(nodes))
            for n in nodes
        }
    assert dangling_mass > 0
    result = queries.product_graph_pagerank(odd_shop.spark, odd_shop.folder)
    assert_same_rows(result, scores.items())


def test_pagerank_iteration_shuffles_scores_and_sums_but_not_edges(
    odd_shop, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialize = graph.materialize_and_measure
    plans = []

    def record_plan(df, **metrics):
        plans.append(get_executed_plan(df))
        return materialize(df, **metrics)

    monkeypatch.setattr(graph, "materialize_and_measure", record_plan)
    graph.pagerank(odd_shop.table("item_model"), iterations=2)
    assert "InMemoryTableScan" in plans[-1] and plans[-1].count("Exchange") == 2


def test_communities(make_shop):
    rng = random.Random(1)

    def make_random_edge():
        source = rng.randrange(120)
        target = rng.choice(
            [*[source // 8 * 8 + rng.randrange(8)] * 8, 0, source + 8, None]
        )
        frequency = rng.choice([None, 0, 1, 1, 2, 2, 3])
        return {"wareskucode": source, "nextproductid": target, "frequency": frequency}

    shop = make_shop(item_model=[make_random_edge() for _ in range(700)])
    edges = defaultdict(dict)
    for source, target, row in iter_model_pairs(shop):
        if row.frequency:
            edges[source][target] = edges[target][source] = max(
                row.frequency, edges[source].get(target, 0)
            )

    def select_label(node, labels):
        votes = Counter({labels[node]: max(edges[node].values())})
        for neighbour, weight in edges[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {node: node for node in edges}
    for _ in range(10):
        labels = {node: select_label(node, labels) for node in edges}
    sizes = Counter(labels.values())
    assert len(sizes) > 5
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert_same_rows(queries.product_communities(shop.spark, shop.folder), expected)


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(1).sample(range(1000, 1300), 300)
    edges = [*pairwise(chain), (5, 4)]
    model = make_df(spark, ITEM_MODEL, [(a, 1, 1, b, "", 1, 0.2) for a, b in edges])
    expected = [(4, 4, 2), (5, 4, 2), *((product, 1000, 300) for product in chain)]
    assert_same_rows(graph.find_product_components(model), expected)


def test_random_walk(odd_shop):
    top_edges = {
        source: dict(
            sorted(out_edges.items(), key=lambda edge: (-edge[1], edge[0]))[:10]
        )
        for source, out_edges in get_edge_strengths(odd_shop).items()
    }
    batches = defaultdict(lambda: defaultdict(set))
    for row in odd_shop.table("candidate_log").filter("cuscode is not null").collect():
        batches[row.cuscode][row.updatedate].add(row.wareskucode)
    lists = defaultdict(list)
    for row in sorted(
        queries.recommend_by_random_walk(odd_shop.spark, odd_shop.folder).collect()
    ):
        lists[row.cuscode].append(row)

    assert lists.keys() <= batches.keys()
    for customer, runs in batches.items():
        seed_products, scores, entries = runs[max(runs)], Counter(), lists[customer]
        masses = dict.fromkeys(seed_products, 1 / len(seed_products))
        for weight in (1 / 2, 1 / 4, 1 / 8):
            masses = propagate_mass(masses, top_edges)
            scores.update({product: weight * mass for product, mass in masses.items()})
        top_scores = [score for _, score in scores.most_common(30)]
        assert [entry.score for entry in entries] == pytest.approx(top_scores)
        assert [scores[entry.product_id] for entry in entries] == pytest.approx(
            top_scores
        )
        assert [entry.list_position for entry in entries] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({entry.product_id for entry in entries}) == len(entries)
