"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. See the operators for how each handles null or empty
text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from nextbuy.llm import (
    mixing,
    pieces,
    quality,
    queries,
    secret_model,
    secret_scan,
    simhash,
)
from nextbuy.llm.expressions import select_id_and_text
from nextbuy.sources.scratch import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality.drop_rejected(docs, quality.STANDARD_POLICY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id; drop null ids."""
    return simhash.drop_near_duplicates(
        docs, queries.SIMHASH_RADIUS, queries.SIMHASH_SHINGLE_WORDS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` if present. Keeps all rows."""
    model = secret_model.train(secret_model.generate_labelled_samples(docs))
    redacted = secret_scan.redact_secrets(docs, model)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by mixture weight; those from small sources may appear twice."""
    mixture_input = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("original")
    )
    return mixing.sample_mixture(mixture_input, queries.MIXTURE_CONFIG).select(
        "original.*"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, rank, score, ids)` for the n-best segmentations of each row."""
    vocabulary = pieces.Vocabulary.load(
        queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    return pieces.encode(
        select_id_and_text(docs), vocabulary, queries.SEGMENTATIONS
    ).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs
