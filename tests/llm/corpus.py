"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.plans import get_executed_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "Ünï ÇÖDE 茶壶 😀 no\u00a0break\u2003em\u0085next\x1cfile \ufeffmark \x00nul",
    "  lead\n\n\ntrail  \r\n",
    "ha " * 300,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences totalling `num_words` random words. Different seeds share no long n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    separators = {6: ", ", 12: ". ", 0: ".\n"}
    return "".join(
        word + separators.get(i % 25, " ") for i, word in enumerate(words, 1)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a `(doc_id, text)` DataFrame coalesced to two partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
