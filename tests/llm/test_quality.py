"""Test quality metrics against a pure-Python reference and labelled documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from nextbuy.llm import quality, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    uses_python_udf,
    split_words,
)
from tests.plans import get_executed_plan

CLEAN_TEXT = generate_prose(1, 120)
# Each text is built to violate only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(2, 49),
    "repetitive": " ".join(split_words(generate_prose(3, 30)) * 2),
    "odd_word_length": " ".join(word * 3 for word in split_words(CLEAN_TEXT)),
    "symbol_heavy": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(str(number * 7919) for number in range(60)),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f"- {line}" for line in CLEAN_TEXT.splitlines()),
    "trailing_off": CLEAN_TEXT.replace(".\n", "...\n"),
}
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    repetition_cases = ["a b c\n \na b c\n \na b c \n", "a b c1 x a b c 1", "a a a a"]
    repetition_cases.append("a b c\x01 a b c a b c")
    texts = [
        *EDGE_CASE_TEXTS,
        *repetition_cases,
        *LOW_QUALITY_TEXTS.values(),
        generate_prose(4, 60_000) + " " + CLEAN_TEXT * 2,
    ]
    rows = [*enumerate(texts), (None, "x"), (3, "one")]
    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, rows))
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(metrics_df.select("doc_id", *BASE_COLUMNS), expected)
    assert not uses_python_udf(metrics_df) and "Exchange" not in get_executed_plan(
        metrics_df
    )


def test_rule_violations_set_failure_bits_and_are_counted_in_ablations(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, generate_prose(2, 49).upper()]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, enumerate(texts))
    ).cache()
    bits = quality.RULE_BITS
    expected = [
        *(bits[name] for name in LOW_QUALITY_TEXTS),
        0,
        bits["too_short"] | bits["shouting"],
    ]
    enforced_failures = col("failures").bitwiseAND(quality.STANDARD_POLICY.mask)
    assert_same_rows(
        metrics_df.select("doc_id", enforced_failures), enumerate(expected)
    )
    assert (
        quality.apply_policy(metrics_df, quality.BASE_POLICY).filter("kept").count()
        == len(texts) - 3
    )

    uppercase_ablation = (
        quality.compute_rule_ablations(metrics_df).filter("rule = 'shouting'").first()
    )
    assert uppercase_ablation[1:] == (True, 2, 1, 120, 0, bits["too_short"])


def test_filtering_preserves_conflicting_columns_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None)])
    docs_df = docs_df.withColumns(
        {"kept": lit("a"), "failures": lit("b"), "document": lit("c")}
    )
    assert_same_rows(
        quality.drop_rejected(docs_df), [(1, CLEAN_TEXT, "a", "b", "c")] * 2
    )
    assert quality.compute_rule_ablations(
        quality.compute_quality_metrics(make_documents_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="unknown"):
        quality.QualityPolicy("typo-1", ("too_shrot",))


def test_quality_query_matches_reference_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    expected = []
    for doc in queries.read_table(spark, data_dir, "documents").collect():
        metrics = reference_quality_metrics(doc.text)
        expected.append(
            (doc.doc_id, *metrics, metrics[0] < 50 or 2 * metrics[4] > metrics[0])
        )
    assert_same_rows(
        verdicts_df.select("doc_id", *BASE_COLUMNS, "base_failed"), expected
    )

    labelled_df = verdicts_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    accuracy_df = labelled_df.filter("n_words >= 50").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] >= 0.99
