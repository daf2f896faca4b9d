"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    split,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions; null texts become empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def split_words(text: Column) -> Column:
    """Split the text into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, and it inlines aliased columns
    during predicate pushdown. Either would recompute an array for each of its elements.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array of any size from one literal. `values` must be non-empty and comma-free."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
