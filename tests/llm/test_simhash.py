"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from nextbuy.llm import queries, simhash
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def reference_close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, reference_close_pairs(distinct_fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, fingerprint)
        for doc_id, fingerprint in doc_fingerprints
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, other in docs_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_simhash_query_matches_brute_force_on_sample_and_edge_cases(
    spark, data_root, tmp_path
):
    sample_df = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    long_text = generate_prose(1, 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *(long_text + " " + generate_prose(2, n) for n in range(0, 60, 5)),
    ]
    rows = [*sample_df.select("doc_id", "text").collect(), *enumerate(texts, 1000)]
    rows += [
        (1003, "one"),
        (None, "ONE"),
        (None, "alone and without id"),
        (-5, long_text),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = expected_groups(rows)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == -5})
        > 1
    )
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("radius", "sections", "tile_size"), [(2, 1, 7), (3, 5, 2)])
def test_tiling_preserves_connected_components(spark, radius, sections, tile_size):
    rng = random.Random(1)
    fingerprints = {0, 1, -1, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_pairs(
        fingerprints_df, radius, sections, tile_size
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_close_pairs(fingerprints, radius)
    )


def test_section_count_grows_with_corpus_size():
    assert (
        simhash.choose_section_count(0, 2) == 1 < simhash.choose_section_count(10**6, 2)
    )
    assert simhash.choose_section_count(10**6, 2) < simhash.choose_section_count(
        10**10, 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(2, "a b c"), (1, "A B C"), (1, "A B C"), (3, "other"), (None, "no id")]
    docs_df = make_documents_df(spark, rows).withColumn("component_id", lit("own"))
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df),
        [(1, "A B C", "own"), (3, "other", "own")],
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
