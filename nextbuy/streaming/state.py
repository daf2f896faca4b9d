"""Helpers for exactly-once micro-batch commits to a versioned table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nextbuy.sources.stored import StoredTable

_LAST_BATCH_METADATA_KEY = "last_batch"


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether `table` has a commit tagged by `build_batch_metadata` for this micro-batch."""
    return table.notes.get(_LAST_BATCH_METADATA_KEY, -1) >= batch_id


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the metadata that tags a commit with its micro-batch ID."""
    return {_LAST_BATCH_METADATA_KEY: batch_id}


def append_idempotent(
    table: StoredTable, df: DataFrame, batch_id: int, order_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch's rows unless a previous attempt already committed them."""
    if not is_batch_committed(table, batch_id):
        table.append(df, build_batch_metadata(batch_id), order_by)
    table.merge_small_writes(order_by)
