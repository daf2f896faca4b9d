"""Tests for n-best segmentation against exhaustive enumeration, and for lossless round trips."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, lit
from sentencepiece import SentencePieceProcessor

from nextbuy.llm import pieces, queries
from nextbuy.llm.piece_lattice import Lattice
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

TOY_PIECES = [b"a", b"b", b" ", b"ab", b"ba", b"aa", b"aba", b" a", b"  ", "é".encode()]
TOY_IDS = {piece: 256 + i for i, piece in enumerate(TOY_PIECES)}


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(
        queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


def enumerate_segmentations(text):
    if not text:
        return [[]]
    prefix_matches = [
        (token_id, len(piece))
        for piece, token_id in TOY_IDS.items()
        if text.startswith(piece)
    ]
    return [
        [token_id, *rest]
        for token_id, size in prefix_matches or [(text[0], 1)]
        for rest in enumerate_segmentations(text[size:])
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab é茶", max_size=12), min_size=1, max_size=4),
    st.lists(st.integers(-4, -1), min_size=len(TOY_PIECES), max_size=len(TOY_PIECES)),
    st.integers(1, 7),
)
def test_n_best_matches_exhaustive_enumeration(texts, piece_scores, n):
    scores = [-9.0] * 256 + list(map(float, piece_scores))
    actual = pieces._compute_segmentations(
        Lattice(TOY_IDS, range(256), scores), pa.array(texts), n
    )
    for text, paths in zip(texts, actual.to_pylist(), strict=True):
        expected_scores = {
            tuple(ids): sum(scores[token_id] for token_id in ids)
            for ids in enumerate_segmentations(text.encode())
        }
        assert [path["score"] for path in paths] == sorted(
            expected_scores.values(), reverse=True
        )[:n]
        assert all(
            expected_scores[tuple(path["ids"])] == path["score"] for path in paths
        )
        assert len({tuple(path["ids"]) for path in paths}) == len(paths)


def test_encode_matches_full_lattice_n_best_and_round_trips(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "a ▁ mark", "x" * 3000, generate_prose(1, 20_000)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = make_documents_df(spark, rows).withColumns(
        {"ids": lit("old"), "paths": lit("own")}
    )
    encoded_df = pieces.encode(docs, vocabulary, 4)
    encoded_df = encoded_df.withColumn("back", pieces.decode("ids", vocabulary))
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    actual = encoded_df.collect()
    assert all(
        row.back == reference_tokenizer.decode(row.ids) == (row.text or "")
        for row in actual
    )

    lattice, expected = vocabulary.lattice(), []
    for doc_id, text in rows:
        paths = lattice.n_best([f" {text}".encode()] if text else [], 4)
        expected += [
            (doc_id, "own", rank, score) for rank, (score, _) in enumerate(paths, 1)
        ]
    assert_same_rows(encoded_df.select("doc_id", "paths", "rank", "score"), expected)


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary):
    lead_byte_id = vocabulary.byte_ids[0xC3]
    cases = [(None, None), ([], ""), ([1, 2], ""), ([lead_byte_id], "�")]
    cases += [([lead_byte_id, invalid_id], "� ⁇ ") for invalid_id in (None, -1, 10**6)]
    cases_df = spark.createDataFrame(cases, "ids array<int>, text string").coalesce(1)
    assert cases_df.filter(
        ~pieces.decode("ids", vocabulary).eqNullSafe(col("text"))
    ).isEmpty()
    assert pieces.encode(make_documents_df(spark, []), vocabulary).isEmpty()


def test_round_trip_flag_detects_mismatch(vocabulary):
    texts = pa.array([" a", " b"])
    paths = pieces._compute_segmentations(vocabulary.lattice(), texts, 1)
    flagged_paths = pieces._add_round_trip_flag(
        paths, pa.array([" a", " c"]), vocabulary.spelling_table()
    )
    assert flagged_paths.values.field("round_trip").to_pylist() == [True, False]


def test_every_sample_document_round_trips(spark, data_root):
    result_df = queries.best_segmentations(spark, str(data_root / "sf0.001"))
    summary_df = result_df.agg(
        count_distinct("doc_id"), F.max("rank"), bool_and("round_trip")
    )
    assert_same_rows(summary_df, [(200, 3, True)])
