"""Change detection for the candidate log.

A plain-file log is append-only, and its stream carries the new rows. A versioned log also allows
deletes, and its stream carries only commit events. In that case the diff against the last processed
version is read from the table itself, so uncommitted files are never visible.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.schemas import CANDIDATE_LOG
from nextbuy.sources.stored import COMMITTED_TO, StoredTable

_LOG_FOLDERS_METADATA_KEY = "log_folders"


@dataclass(frozen=True)
class LogChanges:
    """Changes to the candidate log in one micro-batch.

    Attributes:
        added: The new rows, or None if the micro-batch contains no log commits.
        rewritten: The full log table if rows were also deleted, making `added` insufficient.
        notes: Metadata to commit with the stream's output and pass to the next
            `read_log_changes` call.
        lost_folders: Data folders removed from the log since the last processed version.
    """

    added: DataFrame | None
    rewritten: StoredTable | None = None
    notes: dict = field(default_factory=dict)
    lost_folders: frozenset[str] = frozenset()

    def lost_days(self) -> list[str] | None:
        """Return the run days with deleted rows, or None if the log is unpartitioned."""
        days = {folder.partition("=")[2] for folder in self.lost_folders}
        return None if "" in days else sorted(days)


def is_commit_feed(df: DataFrame) -> bool:
    """Return whether this stream or micro-batch carries commit events from a versioned log."""
    return COMMITTED_TO in df.columns


def read_log_changes(batch: DataFrame, metadata: Mapping) -> LogChanges:
    """Return the log changes in a micro-batch, given the `metadata` of the last applied changes."""
    if not is_commit_feed(batch):
        return LogChanges(batch)
    location, version = batch.agg(F.max(COMMITTED_TO), F.max("version")).first()
    if location is None:
        return LogChanges(None)
    # Pin the version so that a replayed micro-batch reads the same snapshot as its first attempt.
    log_table = StoredTable(batch.sparkSession, location, CANDIDATE_LOG)
    log_table.rewind(version)
    processed = frozenset(metadata.get(_LOG_FOLDERS_METADATA_KEY, ()))
    current = frozenset(log_table.folders)
    removed = processed - current
    added_df = log_table.read_folders(current - processed)
    return LogChanges(
        added_df,
        log_table if removed else None,
        {_LOG_FOLDERS_METADATA_KEY: sorted(current)},
        removed,
    )
