"""End-to-end pipeline tests on a synthetic corpus with one case for each stage."""

from pyspark.sql.functions import lit

import corpus_pipeline
from nextbuy.llm import pieces, queries
from nextbuy.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.collect())


def test_each_stage_applies_its_transformation(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 100) for doc_id in range(20)} | {
        20: generate_prose(20, 20_000)
    }
    # Fake password, used only to test redaction.
    texts[5] += " password = hunter2222"
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 100)) | {
        200: texts[1].upper(),
        201: texts[20] + " more",
    }
    rows = [
        (n, text, "en" if n % 2 else None, "src1", None)
        for n, text in (texts | edge_cases).items()
    ]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA).coalesce(2)
    docs = docs.withColumns(
        dict.fromkeys(["epoch", "kept", "original", "document"], lit("own"))
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert collect_doc_ids(filtered_df) == [0, *texts, 201] and collect_doc_ids(
        deduplicated_df
    ) == list(texts)

    texts[5] = texts[5].replace("hunter2222", "[SECRET]")
    expected = [(doc_id, text, len(text), "own") for doc_id, text in texts.items()]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars", "epoch"), expected)
    assert (
        collect_doc_ids(mixed_df) != list(texts)
        and mixed_df.exceptAll(redacted_df.union(redacted_df)).isEmpty()
    )

    vocabulary = pieces.Vocabulary.load(
        queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    decoded_df = encoded_df.filter("rank = 1").select(
        "doc_id", pieces.decode("ids", vocabulary)
    )
    assert_same_rows(decoded_df, mixed_df.select("doc_id", "text"))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
