"""Tests for passage deduplication against a reference index of all 50-word n-grams."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import lit, spark_partition_id

from nextbuy.llm import echoes, passage_search, queries, repeatable, workers
from nextbuy.llm.compact_windows import PassageMatchConfig, build_compact_windows
from nextbuy.llm.passages import remove_repeated_passages
from nextbuy.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.plans import rows_moved


def reference_repeated_words(texts):
    """Map each doc ID to the word positions covered by a 50-gram also found under a smaller ID."""
    first_doc_by_hash, positions = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, positions[doc_id] = split_words(text), set()
        for i in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                != doc_id
            ):
                positions[doc_id].update(range(i, i + 50))
    return positions


def find_removed_word_positions(text, row):
    spans = [
        (len(split_words(text[:start])), len(split_words(text[:end])))
        for start, end, _ in row.passages
    ]
    positions = {i for start, end in spans for i in range(start, end)}
    assert len(positions) == row.n_removed_words
    assert split_words(row.text) == [
        word for i, word in enumerate(split_words(text)) if i not in positions
    ]
    return positions


def test_each_passage_falls_in_exactly_one_window_with_its_minhash():
    rule = PassageMatchConfig(min_words=12, hashes=1, votes=1)
    words = split_words(
        generate_prose(1, 150) + " ha" * 60 + " " + generate_prose(1, 40)
    )
    windows = build_compact_windows([b"too short", " ".join(words).encode()], rule)
    starts = range(len(words) - 11)
    passage_windows = build_compact_windows(
        [" ".join(words[i : i + 12]).encode() for i in starts], rule
    )
    assert len(windows["text"]) < len(starts) / 3
    for i in starts:
        covers_start = (windows["first"] <= i) & (i <= windows["last"])
        assert np.array_equal(
            windows["signature"][covers_start], [passage_windows["signature"][i]]
        )


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage = split_words(generate_prose(100, 120))
    edited = [*passage[:40], "changed", *passage[41:85], "inserted", *passage[85:]]
    heavily_edited = [word if i % 8 else "other" for i, word in enumerate(passage)]
    passages_by_id = {
        1: passage,
        2: passage,
        3: edited,
        4: passage[:49],
        5: heavily_edited,
        6: passage[30:80],
    }
    texts = {
        n: f"😀 {generate_prose(n, 70)} {' '.join(p)}\n{generate_prose(-n - 50, 9)}"
        for n, p in passages_by_id.items()
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 10)) | {
        20: generate_prose(20, 30_000),
        21: generate_prose(20, 30_000),
    }
    texts[22] = " ".join(split_words(generate_prose(22, 60)) * 3)
    rows = [*texts.items(), (2, texts[2]), (None, texts[1])]
    docs = make_documents_df(spark, rows).withColumns(
        {"spans": lit(1), "version": lit(2)}
    )

    actual = remove_repeated_passages(docs).collect()
    expected_removals = {2: (120, 1), 3: (121, 1), 6: (50, 1), 21: (30_000, 20)}
    assert len(actual) == len(rows)
    for row in actual:
        original = texts.get(row.doc_id, texts[1]) or ""
        if row.doc_id in expected_removals:
            assert (
                len(find_removed_word_positions(original, row)),
                row.passages[0].source_id,
            ) == expected_removals[row.doc_id]
        else:
            assert (row.text, row.n_removed_words, row.passages) == (original, 0, [])


def test_finds_duplicate_whose_shingles_all_appear_in_earlier_documents(spark):
    passage = split_words(generate_prose(1000, 70))
    rng = random.Random(1)
    texts = {
        i: f"{generate_prose(i, 50)} {' '.join(passage[i : i + 5])}" for i in range(66)
    }
    for doc_id in range(100, 130):
        texts[doc_id] = (
            f"{generate_prose(doc_id, rng.randrange(60))} {' '.join(passage)}"
        )
    expected = reference_repeated_words(texts)
    assert sum(map(len, expected.values())) == 29 * 70
    for row in remove_repeated_passages(
        make_documents_df(spark, texts.items())
    ).collect():
        assert (
            find_removed_word_positions(texts[row.doc_id], row) == expected[row.doc_id]
        )


def generate_edit_chains(num_chains):
    """Generate chains of 60-word texts in which each text differs from the previous by one word."""
    texts = {}
    for chain in range(num_chains):
        words = split_words(generate_prose(2000 + chain, 60))
        texts[10 * chain] = " ".join(words)
        for step, position in enumerate((20, 40, 30, 12, 47), 1):
            words[position] = f"edit{step}"
            texts[10 * chain + step] = " ".join(words)
    return texts


def reference_similar_texts(texts):
    """Map each doc ID to the smaller IDs with a shingle Jaccard similarity of at least 0.8."""
    shingle_sets = {
        n: set(zip(*(split_words(text)[i:] for i in range(5))))
        for n, text in texts.items()
    }
    return {
        n: [
            m
            for m, other in shingle_sets.items()
            if m < n and len(shingles & other) >= 0.8 * len(shingles | other)
        ]
        for n, shingles in shingle_sets.items()
    }


def test_finds_near_duplicate_despite_earlier_less_similar_document(spark):
    texts = generate_edit_chains(40)
    expected = {
        n: (60, similar_ids)
        for n, similar_ids in reference_similar_texts(texts).items()
        if similar_ids
    }
    modified_df = remove_repeated_passages(
        make_documents_df(spark, texts.items())
    ).filter("n_removed_words > 0")
    actual = {
        row.doc_id: (
            row.n_removed_words,
            [passage.source_id for passage in row.passages],
        )
        for row in modified_df.collect()
    }
    assert len(actual) == len(expected) == 200
    assert actual == expected


def test_matches_near_duplicates_across_tiles_and_removes_only_copied_words(
    spark, monkeypatch
):
    monkeypatch.setattr("nextbuy.llm.passage_search.TILE_BYTES", 2048)
    chains = generate_edit_chains(5)
    similar_ids = reference_similar_texts(chains)
    texts = {
        n: f"{generate_prose(n, 100 + n)} {text} {generate_prose(500 + n, 70)}"
        for n, text in chains.items()
    }
    rows = [*texts.items(), (3, texts[3]), (3, generate_prose(900, 300)), (3, "short")]
    expected = [
        (
            (n, split_words(text)[: 100 + n] + split_words(text)[160 + n :])
            if similar_ids[n] and text == texts[n]
            else (n, split_words(text))
        )
        for n, text in rows
    ]
    actual = remove_repeated_passages(make_documents_df(spark, rows)).collect()
    assert sorted((row.doc_id, split_words(row.text)) for row in actual) == sorted(
        expected
    )


def test_removes_entire_near_duplicate_that_matches_only_at_full_length(spark):
    original = split_words(generate_prose(3000, 600))
    rewritten = [
        *original[:520],
        *split_words(generate_prose(3001, 36)),
        *original[556:585],
        "x",
        *original[586:],
    ]
    texts = {
        i: f"{generate_prose(i, 50)} {' '.join(original[i : i + 5])}"
        for i in range(596)
    }
    texts |= {1000: " ".join(original), 1001: " ".join(rewritten)}
    assert reference_similar_texts(texts)[1001] == [1000]
    modified_df = remove_repeated_passages(
        make_documents_df(spark, texts.items())
    ).filter("n_removed_words > 0")
    assert [(row.doc_id, row.n_removed_words) for row in modified_df.collect()] == [
        (1001, 600)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_query_removes_all_exact_duplicate_passages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = reference_repeated_words(texts)
    actual = queries.repeated_passages(spark, data_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (
            find_removed_word_positions(texts[row.doc_id], row) >= expected[row.doc_id]
        )
        assert all(source_id < row.doc_id for *_, source_id in row.passages)


def test_skips_comparison_of_documents_sharing_only_a_short_passage(spark, monkeypatch):
    original_tiles = passage_search._tiles
    compared_ids = set()
    chains = generate_edit_chains(3)

    def spy_tiles(excerpts):
        compared_ids.update(row.doc_id for row in excerpts.select("doc_id").collect())
        return original_tiles(excerpts)

    monkeypatch.setattr(passage_search, "_tiles", spy_tiles)
    texts = {
        n: f"{generate_prose(n, 80)} {generate_prose(5000, 30)} {generate_prose(-n - 500, 80)}"
        for n in range(100, 160)
    }
    result_df = remove_repeated_passages(
        make_documents_df(spark, (texts | chains).items())
    )
    modified_ids = {
        row.doc_id for row in result_df.filter("n_removed_words > 0").collect()
    }
    assert modified_ids == {
        n for n, similar_ids in reference_similar_texts(chains).items() if similar_ids
    }
    assert compared_ids and compared_ids <= chains.keys()


def test_unique_windows_are_not_shuffled_as_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("nextbuy.llm.repeatable.TEXT_BYTES_PER_BLOCK", 200_000)
    texts = {
        n: f"{generate_prose(n, 1000)} end{n} {generate_prose(5000, 50) if n % 2 else ''}"
        for n in range(100)
    }
    expected = reference_repeated_words(texts)
    assert sum(map(len, expected.values())) == 49 * 50
    with rows_moved(spark, tmp_path / "events") as metrics:
        actual = remove_repeated_passages(
            make_documents_df(spark, texts.items()).coalesce(2)
        ).collect()
    assert {
        row.doc_id: find_removed_word_positions(texts[row.doc_id], row)
        for row in actual
    } == expected
    windows = build_compact_windows(
        [text.encode() for text in texts.values()], PassageMatchConfig()
    )
    assert metrics["shuffled"] < len(windows["text"]) / 5


def test_tiling_shuffles_excerpts_once(spark, configure, tmp_path, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_tiles = passage_search._tiles
    call_stats = []
    chains = generate_edit_chains(10)

    def spy_tiles(excerpts):
        with rows_moved(spark, tmp_path / f"events{len(call_stats)}") as metrics:
            materialize(original_tiles(excerpts))
        # To size the tiles, each task also shuffles one partial aggregate per origin.
        num_partial_aggregates = (
            excerpts.select(spark_partition_id(), "origin").distinct().count()
        )
        call_stats.append(
            (metrics["shuffled"] - num_partial_aggregates, excerpts.count())
        )
        return original_tiles(excerpts)

    monkeypatch.setattr(passage_search, "_tiles", spy_tiles)
    modified_df = remove_repeated_passages(
        make_documents_df(spark, chains.items())
    ).filter("n_removed_words > 0")
    modified_ids = {row.doc_id for row in modified_df.collect()}
    assert modified_ids == {
        n for n, similar_ids in reference_similar_texts(chains).items() if similar_ids
    }
    num_shuffled, num_excerpts = call_stats[0]
    assert 0 < num_shuffled <= num_excerpts


def test_shingle_batches_stay_compact_with_large_ids():
    texts = {(1 << 60) + n: generate_prose(n, 500) for n in range(300)}
    input_batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    shingle_batches = repeatable._generate_shingle_batches(
        [input_batch], PassageMatchConfig(), blocks=500
    )
    assert sum(batch.nbytes for batch in shingle_batches) < 10 * 300 * 500


def test_finds_near_duplicates_across_full_int64_id_range(spark):
    ids = [-(1 << 63), -70_000, -1, 300, 1 << 40, (1 << 63) - 1]
    texts = dict(zip(ids, generate_edit_chains(1).values(), strict=True))
    actual = remove_repeated_passages(
        make_documents_df(spark, texts.items()).coalesce(1)
    ).collect()
    source_ids = {
        row.doc_id: [passage.source_id for passage in row.passages] for row in actual
    }
    assert source_ids == reference_similar_texts(texts)


def test_documents_without_duplicates_are_shuffled_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {n: generate_prose(n, 10) for n in range(2000)} | {
        2000: generate_prose(-1, 60),
        2001: generate_prose(-1, 60),
    }
    with rows_moved(spark, tmp_path / "events") as metrics:
        actual = remove_repeated_passages(
            make_documents_df(spark, texts.items())
        ).collect()
    assert {row.doc_id: row.text for row in actual} == texts | {2001: ""}
    assert metrics["shuffled"] < 1.5 * len(texts)


def test_only_long_words_are_hashed_individually(monkeypatch):
    original_hash = xxhash.xxh3_64_intdigest
    hashed_words = []
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda w: hashed_words.append(w) or original_hash(w),
    )
    text = " ".join([*(f"word{n}" for n in range(500)), "incomprehensibilities"])
    assert len(build_compact_windows([text.encode()], PassageMatchConfig())["text"]) > 0
    assert hashed_words == [b"incomprehensibilities"]


def reference_covered_words(positions, rule, max_gap):
    """Return the word positions covered by any sufficiently long and dense span of `positions`."""
    positions, covered = sorted(positions), set()
    for i, start in enumerate(positions):
        for count, end in enumerate(positions[i:], 1):
            if count > 1 and end - positions[i + count - 2] > max_gap:
                break
            if (
                rule.length
                <= (size := end - start + 1)
                <= count / rule.similarity + 1e-9
            ):
                covered.update(range(start, start + size + rule.shingle_words - 1))
    return covered


@pytest.mark.parametrize("similarity", [0.3, 0.8, 1.0])
def test_coverage_is_batched_per_block_and_respects_document_boundaries(
    monkeypatch, similarity
):
    rule = PassageMatchConfig(8, 2, similarity)
    rng = random.Random(1)
    rows, expected = [], {}
    for doc_id in range(-50, 150):
        density = rng.choice([0.1, 0.5, 0.9, 1])
        shared_positions = [
            i for i in range(rng.randrange(60)) if rng.random() < density
        ]
        seen_positions = [i for i in shared_positions if i % 30 >= doc_id % 15]
        rows += [(doc_id, i, i in seen_positions) for i in shared_positions]
        if covered := reference_covered_words(shared_positions, rule, np.inf):
            expected[doc_id] = [
                reference_covered_words(seen_positions, rule, rule.length),
                covered,
            ]
    rng.shuffle(rows)
    packed_positions = repeatable._pack_positions(
        np.zeros(len(rows), int), *map(np.array, zip(*rows, strict=True))
    )
    original_covered, calls = repeatable._covered, []
    monkeypatch.setattr(
        repeatable, "_covered", lambda *args: calls.append(1) or original_covered(*args)
    )

    actual = {
        row["doc_id"]: [
            set(np.flatnonzero(np.unpackbits(bytearray(row[name]))).tolist())
            for name in ("repeatable", "shared")
        ]
        for row in repeatable._build_document_bitmaps(
            packed_positions, rule
        ).to_pylist()
    }
    assert actual == expected
    assert len(calls) == 2


def test_window_collisions_are_stored_packed_and_explode_to_rows(spark):
    text = generate_prose(1, 1000)
    rule = PassageMatchConfig()
    docs = make_documents_df(spark, [(n, text) for n in range(3)]).select(
        "doc_id", "text"
    )
    collisions_df, collision_groups_df = echoes.find_window_collisions(
        docs, rule, blocks=2
    )
    assert collisions_df.count() + collision_groups_df.count() <= 2 * 2
    windows = build_compact_windows([text.encode()], rule)
    windows = zip(
        *(windows[name].tolist() for name in ("signature", "first", "last")),
        strict=True,
    )
    expected = [(n, 0, *window) for window in windows for n in (1, 2)]
    assert sorted(echoes.explode_collisions(collisions_df).collect()) == sorted(
        expected
    )


def test_gc_freeze_is_skipped_outside_spark_tasks():
    initial_freeze_count = gc.get_freeze_count()
    workers.freeze_loaded_modules.__wrapped__()
    assert gc.get_freeze_count() == initial_freeze_count
