"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous one. A string's score is the
log-likelihood ratio of the random model to the identifier model. Sampling, counting and scoring
run in Spark SQL; the model size depends only on the alphabet.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from nextbuy.llm.expressions import constant_array, indices, bind_once, text_or_empty

# Characters used in keys and identifiers, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+",
    "/",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Words commonly found in source code identifiers, config keys and paths.
COMMON_NAME_WORDS = """
    abstract access account adapter address application array async attribute backup binary block
    buffer build button cache callback change channel check class client column config connection
    content context controller count create current custom database default delete display document
    download element enable error event exception export factory field file filter format function
    get global group handler header http image index input instance interface item json key layout
    length library list local manager map max message method model module name network number object
    offset option output package page parameter path policy process project property provider public
    query queue read request resource response result schema search server service session set size
    source sql status storage stream string system table test thread timeout type update url user
    utils value verify version view window with work write xml year zone
""".split()

_ASCII_SIZE = 128
_BACKOFF_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios for all ASCII bigrams, stored as a row-major matrix."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return an ASCII string's log-likelihood ratio in nats; positive means likely random."""
        lookup_table = constant_array(self.ratios, "double")

        def sum_log_ratios(codes: Column) -> Column:
            return aggregate(
                indices(size(codes) - 1),
                lit(0.0),
                lambda acc, i: acc
                + lookup_table[codes[i] * _ASCII_SIZE + codes[i + 1]],
            )

        return bind_once(
            transform(split(token, ""), lambda char: F.ascii(char)), sum_log_ratios
        )


def train(samples_df: DataFrame) -> SecretModel:
    """Fit both models on labelled rows `(sample, is_random)`.

    Rows containing nulls and bigrams with characters outside `ALPHABET` are ignored. With no
    samples, every string scores zero.
    """
    bigrams = explode(regexp_extract_all("sample", lit(r"(?=([\w+/-]{2}))"), 1))
    bigrams_df = samples_df.filter("is_random is not null").select(
        "is_random", bigrams.alias("pair")
    )
    counts_by_label = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "pair").count().collect()
    ):
        counts_by_label[is_random][bigram] = count

    random_probs = _estimate_bigram_probabilities(counts_by_label[True])
    identifier_probs = _estimate_bigram_probabilities(counts_by_label[False])
    ratios = [0.0] * _ASCII_SIZE**2
    for bigram, prob in random_probs.items():
        ratios[ord(bigram[0]) * _ASCII_SIZE + ord(bigram[1])] = round(
            math.log(prob / identifier_probs[bigram]), 4
        )
    return SecretModel(tuple(ratios))


def generate_labelled_samples(
    docs: DataFrame, sample_docs: int = 2000, names_per_doc: int = 10, seed: int = 0
) -> DataFrame:
    """Generate synthetic training data for a corpus that has no hand-labelled secrets.

    Negative samples are identifiers in common naming styles. They are built from
    `COMMON_NAME_WORDS` and, so that the corpus's languages are not scored as random, from corpus
    words: at most `names_per_doc` identifiers from each of about `sample_docs` distinct texts.
    Positive samples are `sample_docs * names_per_doc` random keys in common encodings.
    """
    spark = docs.sparkSession
    num_keys = sample_docs * names_per_doc
    text_hash = xxhash64(lit(seed), text_or_empty())
    sampled_df = docs.filter(pmod(text_hash, lit(max(docs.count(), 1))) < sample_docs)
    corpus_words = regexp_extract_all(lower(text_or_empty()), lit("[a-z]{2,}"), 0)
    corpus_words_df = sampled_df.select(
        text_hash.alias("draw"), corpus_words.alias("words")
    ).filter("size(words) > 0")
    common_words_df = spark.range(sample_docs).select(
        xxhash64(lit(seed), "id").alias("draw"),
        constant_array(COMMON_NAME_WORDS, "string").alias("words"),
    )
    exploded_df = corpus_words_df.union(common_words_df).withColumn(
        "name", explode(indices(lit(names_per_doc)))
    )
    identifiers_df = exploded_df.select(
        _generate_identifier(col("words"), xxhash64("draw", "name")).alias("sample")
    )
    negatives_df = identifiers_df.distinct().withColumn("is_random", lit(False))
    return negatives_df.union(
        _generate_random_keys(spark, num_keys, seed).withColumn("is_random", lit(True))
    )


def _generate_identifier(words: Column, row_hash: Column) -> Column:
    parts = [_pick_element(words, xxhash64(row_hash, lit(i))) for i in range(4)]
    number = pmod(row_hash, lit(3000)).cast("string")
    styles = array(
        concat(*parts),
        concat(parts[0], *map(initcap, parts[1:])),
        concat(upper(parts[0]), *map(initcap, parts[1:]), number),
        concat_ws("_", *parts),
        upper(concat_ws("_", *parts)),
        concat_ws("-", *parts[:2], number, *parts[2:]),
        concat_ws("/", parts[0], number, *parts[1:3], initcap(parts[3])),
        concat_ws("-", number, shiftrightunsigned(row_hash, 1).cast("string")),
    )
    return _pick_element(styles, xxhash64(row_hash))


def _generate_random_keys(spark: SparkSession, num_keys: int, seed: int) -> DataFrame:
    hexadecimal = sha2(concat_ws(":", lit(seed), "id"), 256)
    base64 = F.base64(unhex(hexadecimal))
    alphanumeric = translate(base64, "+/=", "")
    encodings = array(
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        lower(alphanumeric),
        upper(alphanumeric),
    )
    return spark.range(num_keys).select(
        _pick_element(encodings, col("id")).alias("sample")
    )


def _pick_element(options: Column, index: Column) -> Column:
    return get(options, pmod(index, size(options)).cast("int"))


def _estimate_bigram_probabilities(bigram_counts: Counter) -> dict[str, float]:
    """Estimate the probability of each bigram's second character given its first.

    Estimates are smoothed with a backoff model that is uniform within each character class, so
    that words from languages missing from the training data still score as words.
    """
    probabilities = {}
    for char_class in CHARACTER_CLASSES:
        transition_counts = [
            1 + sum(bigram_counts[a + b] for a in char_class for b in next_class)
            for next_class in CHARACTER_CLASSES
        ]
        for a in char_class:
            total = sum(bigram_counts[a + b] for b in ALPHABET)
            for next_class, count in zip(
                CHARACTER_CLASSES, transition_counts, strict=True
            ):
                backoff_prob = count / sum(transition_counts) / len(next_class)
                for b in next_class:
                    bigram_prob = (
                        bigram_counts[a + b] / total if total else backoff_prob
                    )
                    probabilities[a + b] = (
                        1 - _BACKOFF_WEIGHT
                    ) * bigram_prob + _BACKOFF_WEIGHT * backoff_prob
    return probabilities
