"""Test that token files exactly match the tokenizer's output for the full texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from nextbuy.llm import queries, token_files
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,'<|é茶😀àZ7²×ßяώ"]
EDGE_CASE_CHARS += ["'s", "ll", "the", "<|endoftext|>"]


def reference_stored_tokens(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, ids))
        offset += len(ids)
    return expected


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [("byte_bpe_50k.json", 0, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_files_store_token_ids_in_order(
    spark, many_partitions, tmp_path, name, end_id, dtype
):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(EDGE_CASE_CHARS, k=80)) for _ in range(300)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_prose(1, 40_000)]),
        (3, "again"),
        (None, "no id"),
    ]
    rng.shuffle(rows)
    tokenizer_path = queries.resolve_tokenizer_path(name)
    output_dir = str(tmp_path / "store")
    docs_df = make_documents_df(spark, rows).withColumn("ids", lit("clash"))
    token_files.write_token_files(docs_df, output_dir, tokenizer_path, end_id)
    (tmp_path / "store/parts/lost-attempt.ids").write_bytes(b"\x01\x02")

    expected = reference_stored_tokens(rows, tokenizer_path, end_id)
    assert_same_rows(token_files.read_token_files(spark, output_dir), expected)
    parts = spark.read.parquet(f"{output_dir}/manifest").orderBy("base").collect()
    stored_ids = np.concatenate(
        [np.memmap(f"{output_dir}/parts/{p.name}.ids", dtype, "r") for p in parts]
    )
    assert len(parts) > 1 and stored_ids.tolist() == [
        token_id for *_, ids in expected for token_id in ids
    ]


def test_skewed_doc_id_is_split_across_tasks(spark, many_partitions, tmp_path):
    rows = [(None if n % 3 else n, generate_prose(n, 5)) for n in range(600)]
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    output_dir = str(tmp_path)
    token_files.write_token_files(
        make_documents_df(spark, rows), output_dir, tokenizer_path, 0
    )
    assert_same_rows(
        token_files.read_token_files(spark, output_dir),
        reference_stored_tokens(rows, tokenizer_path, 0),
    )
    assert (
        spark.read.parquet(f"{output_dir}/manifest").agg(F.max("n_docs")).first()[0]
        < 200
    )


def test_part_file_rolls_over_at_size_limit(spark, tmp_path):
    rows = [(n, generate_prose(n, 20)) for n in range(300)] + [(None, "")] * 200
    tokenizer_path = queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    output_dir = str(tmp_path)
    token_files.write_token_files(
        make_documents_df(spark, rows), output_dir, tokenizer_path, 0, part_bytes=1000
    )
    assert_same_rows(
        token_files.read_token_files(spark, output_dir),
        reference_stored_tokens(rows, tokenizer_path, 0),
    )
    parts = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len(parts) > 20 and max(part.n_tokens for part in parts) < 1500


def test_empty_store_reads_as_empty_and_is_not_overwritten(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        queries.resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    token_files.write_token_files(*write_args)
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        token_files.write_token_files(*write_args)


def test_token_ids_query_matches_tokenizer_output(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    reference_rows = reference_stored_tokens(
        rows, queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE), 0
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in reference_rows
    ]
    assert_same_rows(queries.stored_token_ids(spark, data_dir), expected)
