"""Document quality rules, with failures recorded as a bitmask.

Scanning the text is the expensive step, so it happens once: `compute_quality_metrics` measures each
document and sets one bit per failed rule. A policy is a versioned set of rules. Applying a policy
or running rule ablations needs only the small metrics table. Implemented entirely in Spark SQL.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from nextbuy.llm.expressions import (
    WORD_PATTERN,
    indices,
    bind_once,
    text_or_empty,
    split_words,
)

# Failure condition for each rule. A rule's position determines its bit in persisted metrics
# tables, so append new rules and changed thresholds at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines and 5 * n_repeat_words > n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "bullet_list": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_off": "10 * n_ellipsis_lines > 3 * n_lines",
    "unpunctuated": "2 * n_sentence_lines < n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules that a document must pass, with a version that is recorded in the output."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown_rules := set(self.rules) - set(RULES):
            raise ValueError(f"unknown quality rules: {sorted(unknown_rules)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def accepts(self) -> Column:
        """Return a predicate that is true for metrics rows that pass every rule in the policy."""
        return col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "symbol_heavy",
        "duplicate_lines",
        "few_letters",
        "shouting",
        "bullet_list",
        "trailing_off",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "unpunctuated", "too_long")
)


def compute_quality_metrics(
    docs: DataFrame, carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns, quality metrics and `failures` bitmask for each input row.

    Rows are evaluated independently with no shuffle, so duplicate rows and null ids are preserved.
    Null text is treated as empty: all counts are zero and it fails `too_short`. Texts are never
    truncated, and each is measured in O(n log n) time.
    """
    metrics_df = docs.select(*carry, inline(array(_measure_text(text_or_empty()))))
    failure_bits = (
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    return metrics_df.withColumn(
        "failures", reduce(operator.add, failure_bits).cast("long")
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy` version to a quality metrics table."""
    return metrics_df.withColumns(
        {"kept": policy.accepts(), "policy": lit(policy.version)}
    )


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Filter to rows that pass the policy, preserving all input columns regardless of name."""
    metrics_df = compute_quality_metrics(docs, carry=[struct("*").alias("document")])
    return apply_policy(metrics_df, policy).filter("kept").select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report the effect of toggling each rule that at least one document fails.

    `docs_failing` counts the documents that fail the rule. `docs_decided` and `words_decided`
    cover those that also pass all other rules in the policy: they would be kept if an `enforced`
    rule were disabled, or dropped if an unenforced rule were enabled. `always_with` and `ever_with`
    are bitmasks of the other rules failed by all and by any of the failing documents, respectively.
    """
    failure_counts_df = metrics_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = [
        struct(lit(name).alias("rule"), lit(bit).cast("long").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    other_failures = col("failures").bitwiseXOR(col("bit"))
    passes_other_rules = (other_failures.bitwiseAND(policy.mask) == 0).cast("long")
    return (
        failure_counts_df.select("*", inline(array(*rule_structs)))
        .filter(col("failures").bitwiseAND(col("bit")) != 0)
        .groupBy("rule", (col("bit").bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum("docs").alias("docs_failing"),
            F.sum(passes_other_rules * col("docs")).alias("docs_decided"),
            F.sum(passes_other_rules * col("words")).alias("words_decided"),
            bit_and(other_failures).alias("always_with"),
            bit_or(other_failures).alias("ever_with"),
        )
    )


def _measure_text(text: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars("[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+\z"),
            "n_sentence_lines": count_matching_lines(r"""[.!?"”»。]\s*+\z"""),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is serialized with its position appended, then sorted so duplicates are adjacent.
    """

    def count_covered_words(entries: Column, trigrams: Column) -> Column:
        duplicates = F.filter(
            entries,
            lambda _, i: (trigrams[i] == get(trigrams, i - 1))
            | (trigrams[i] == get(trigrams, i + 1)),
        )
        starts = transform(
            duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
        )
        positions = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
        return size(array_distinct(positions))

    def count_from_sorted(entries: Column) -> Column:
        trigrams = transform(entries, lambda entry: substring_index(entry, " ", 3))
        return bind_once(
            trigrams,
            lambda bound_trigrams: count_covered_words(entries, bound_trigrams),
        )

    indexed_trigrams = transform(
        indices(size(words) - 2),
        lambda i: concat_ws(
            " ", words[i], words[i + 1], words[i + 2], i.cast("string")
        ),
    )
    return bind_once(sort_array(indexed_trigrams), count_from_sorted)
