"""Parse and format ranked lists, stored as comma-separated decimal product ids in rank order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    split,
    struct,
    when,
)

SEPARATOR = ","


def split_id_list(column: str) -> Column:
    """Split a comma-separated list into entries, including malformed ones."""
    return split(column, SEPARATOR)


def entry_id(entry: Column) -> Column:
    """Parse an entry of ASCII digits, optionally space-padded, as a long; null if invalid."""
    return when(entry.rlike(r"\A *[0-9]+ *\z"), entry.try_cast("long"))


def parse_signed_id(text: Column) -> Column:
    """Parse an unpadded, optionally signed ASCII integer as a long; null if invalid."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def collect_ordered_ids(column: str) -> Column:
    """Collect ids in `list_position` order. Groups must already be limited to the list size."""
    entries = collect_list(struct("list_position", col(column).alias("id")))
    return sort_array(entries).getField("id")


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string, skipping nulls."""
    return array_join(ids.cast("array<string>"), SEPARATOR)
