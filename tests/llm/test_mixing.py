"""Tests for token budget allocation (against hand-computed values) and mixture sampling."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from nextbuy.llm import queries
from nextbuy.llm.mixing import Recipe, allocate_budgets, sample_mixture
from tests.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string"
SUPPLY_SPECS = [
    ("web", "en", "a", 10_000),
    ("web", "en", "b", 20),
    ("web", "de", "a", 10_000),
    ("web", "xx", "a", 10_000),
    ("books", "en", "c", 100),
    ("books", "de", "c", 200),
]
RECIPE = Recipe(lang_weights={"en": 3, "xx": 0}, max_epochs=2)


@pytest.mark.parametrize(
    ("budget", "shares"),
    [
        (
            1000,
            [335, 40, 125, 200, 300],
        ),  # Shortfalls are redistributed among siblings.
        (
            2001,
            [1011, 40, 350, 200, 400],
        ),  # Budget moves to "web" only once "books" is exhausted.
        (10**15, [20_000, 40, 20_000, 200, 400]),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, budget, shares):
    schema = "domain string, lang string, source string, supply long"
    supply_df = spark.createDataFrame(SUPPLY_SPECS, schema).coalesce(1)
    weighted_leaves = [leaf for leaf in SUPPLY_SPECS if leaf[1] != "xx"]
    expected = [
        (*leaf, share) for leaf, share in zip(weighted_leaves, shares, strict=True)
    ]
    assert_same_rows(allocate_budgets(supply_df, RECIPE, budget), expected)


def test_samples_prefix_of_seeded_epoch_order_per_source(spark, many_partitions):
    rows = [
        (n, "w " * (1 + n % 9), "en", "hot" if n % 10 else "rare") for n in range(300)
    ]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    config = Recipe(tokens=700, max_epochs=3, seed=5)
    epoch_hashes = [
        xxhash64(lit(5), lit(epoch).cast("long"), "doc_id") for epoch in range(3)
    ]
    sort_keys = {
        row[0]: row[1:] for row in docs.select("doc_id", *epoch_hashes).collect()
    }

    expected = []
    for source in ("hot", "rare"):
        doc_ids, remaining_tokens = [n for n, *_, name in rows if name == source], 350
        for epoch, _, n in sorted(
            (e, sort_keys[n][e], n) for e in range(3) for n in doc_ids
        ):
            if n_taken := min(remaining_tokens, 1 + n % 9):
                expected.append((n, epoch, n_taken))
                remaining_tokens -= n_taken
    columns = "doc_id", "epoch", "n_taken"
    assert_same_rows(sample_mixture(docs, config).select(*columns), expected)
    assert collect_sorted_rows(
        sample_mixture(docs, replace(config, seed=6)).select(*columns)
    ) != sorted(expected)


def test_respects_budget_with_null_and_duplicate_ids(spark, many_partitions):
    rows = [(None, "w " * size, "en", "no ids") for size in range(1, 61)]
    rows += [(7, "w " * size, "en", "one id") for size in range(1, 61)]
    rows += [(8, "w " * 50, "en", "one row")] * 40
    sampled_df = sample_mixture(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), Recipe(tokens=3 * 410)
    )
    tokens_by_source = dict(
        sampled_df.groupBy("source").agg(F.sum("n_taken")).collect()
    )
    assert tokens_by_source == {"no ids": 410, "one id": 410, "one row": 40 * 11}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", "en", "s"),
    ]
    valid_rows.append((4, "w " * 100_000, "en", "s"))
    docs = spark.createDataFrame(
        [*valid_rows, (2, None, "en", "s"), (3, " ", "de", "t")], SCHEMA
    )
    docs = docs.coalesce(1).withColumns({"epoch": lit("old"), "draw": lit("own")})
    sampled_df = sample_mixture(docs, Recipe()).select(
        "doc_id", "text", "lang", "source", "epoch", "draw"
    )
    assert_same_rows(sampled_df, [(*row, 0, "own") for row in valid_rows])
    assert sample_mixture(docs.limit(0), Recipe()).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        Recipe(source_weights={"s": -1})


def test_query_matches_domain_weights(spark, data_root):
    sampled_df = queries.source_mixture(spark, str(data_root / "sf0.01"))
    tokens_by_domain = dict(
        sampled_df.groupBy("domain").agg(F.sum("n_taken")).collect()
    )
    weights = queries.MIXTURE_CONFIG.domain_weights
    tokens_per_weight = sum(tokens_by_domain.values()) / sum(weights.values())
    assert all(
        abs(tokens_by_domain[domain] - weight * tokens_per_weight) < 1
        for domain, weight in weights.items()
    )
