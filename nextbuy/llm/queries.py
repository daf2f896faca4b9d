"""Named queries that run each corpus operator on its full table with production settings.

Every query takes `(spark, data_dir)`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, length, lit, lower, lpad, size

from nextbuy.llm import (
    html_text,
    mixing,
    neighbour_search,
    passages,
    pieces,
    quality,
    secret_model,
    sharding,
    simhash,
    token_files,
)
from nextbuy.llm.expressions import select_id_and_text, text_or_empty
from nextbuy.sources.scratch import materialize, new_scratch_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
SIMHASH_RADIUS = 2
SIMHASH_SHINGLE_WORDS = 3
SEGMENTATIONS = 3

MIXTURE_CONFIG = mixing.Recipe(
    domains={
        "web": [f"src{i}" for i in range(10)],
        "books": [f"src{i}" for i in range(10, 15)],
        "news": [f"src{i}" for i in range(15, 18)],
        "science": ["src18", "src19"],
    },
    domain_weights={"web": 8, "books": 5, "news": 3, "science": 4},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 1},
    source_weights={"src0": 2},
    corpus_share=0.8,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and result under the standard policy."""
    metrics_df = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(metrics_df, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.accepts()).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = simhash.group_near_duplicates(
        docs, SIMHASH_RADIUS, SIMHASH_SHINGLE_WORDS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight size-balanced shards, with duplicates adjacent, and return the assignments."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = sharding.write_shards(
        docs, new_scratch_dir(spark, "shards"), 8, group_by=["text"]
    )
    return sharded_df.select(
        "doc_id",
        sharding.byte_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter("vec_id % 20 = 0").selectExpr(
        "vec_id as query_id", "embedding"
    )
    return neighbour_search.find_nearest_neighbours(embeddings_df, queries_df, k=20)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flat token files and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_dir(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top three SentencePiece segmentations, with a round-trip check."""
    vocabulary = pieces.Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL_FILE))
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    return pieces.encode(docs, vocabulary, SEGMENTATIONS, verify=True).select(
        "doc_id",
        "rank",
        "score",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        "round_trip",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report the removed spans."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for each training epoch to match the weights in `MIXTURE_CONFIG`."""
    sampled_df = mixing.sample_mixture(
        read_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    )
    return sampled_df.select("doc_id", *mixing.LEVELS, "epoch", "n_tokens", "n_taken")


NAMED_QUERIES = {
    query.__name__: query
    for query in (
        quality_verdicts,
        simhash_groups,
        balanced_shards,
        graph_neighbours,
        stored_token_ids,
        main_texts,
        best_segmentations,
        repeated_passages,
        source_mixture,
    )
}
