"""Streams that upsert into the serving table, reading and writing only the affected users."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextbuy.functions.times import TimeLike, to_day, timestamp_ntz_literal
from nextbuy.jobs.publishing import open_serving
from nextbuy.operators.list_lines import (
    POSITION,
    last_line_per_user,
    rejected_lines,
    valid_lines,
)
from nextbuy.operators.ranking import add_weight
from nextbuy.operators.serving import merge_lists, restore_original_rows
from nextbuy.operators.skew import semi_join, get_latest_rows
from nextbuy.rules import Ranking
from nextbuy.schemas import COUNT, ID, REJECTED_LINES, TEXT, USER_RECS, columns
from nextbuy.sources.list_files import number_lines
from nextbuy.sources.scratch import materialize
from nextbuy.sources.stored import StoredTable
from nextbuy.streaming.base import TableStream
from nextbuy.streaming.log_news import LogChanges, is_commit_feed, read_log_changes
from nextbuy.streaming.shortlists import SHORTLISTS_SCHEMA, merge_shortlists
from nextbuy.streaming.state import (
    append_idempotent,
    build_batch_metadata,
    is_batch_committed,
)

_USER_KEYS = ["user_id"]
_USER_BATCH_KEYS = ["user_id", "as_of"]
_ORIGINAL_ROWS_SCHEMA = StructType([*USER_RECS, *columns(batch=COUNT)])
_LATEST_LINES_SCHEMA = columns(
    user_id=ID, recommends=TEXT, file_name=TEXT, written=COUNT, line_id=ID
)


class _ServingStream(TableStream):
    """Publishes to the versioned table at `serving_location`, timestamping rows with `clock()`.

    Per-user state is committed last, so a failure only causes work to be repeated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        serving_location: str,
        clock: Callable[[], TimeLike] = datetime.now,
        ranking: Ranking = Ranking(),
    ):
        super().__init__(spark, location)
        self.serving_location = serving_location
        self.clock = clock
        self.ranking = ranking

    def serving(self) -> StoredTable:
        """Open the latest version of the serving table."""
        return open_serving(self.spark, self.serving_location)

    def result(self) -> DataFrame:
        return self.serving().read()

    def publish(
        self, serving_table: StoredTable, existing_df: DataFrame, lists_df: DataFrame
    ) -> None:
        """Upsert one list per user, given those users' existing rows in `serving_table`."""
        merged_df = merge_lists(
            existing_df, lists_df, timestamp_ntz_literal(self.clock())
        )
        serving_table.amend(materialize(merged_df), _USER_KEYS)


class LogToServing(_ServingStream):
    """Consumes the candidate log and republishes lists for the customers in each micro-batch.

    A log batch split across micro-batches is ranked as a whole, and a late-arriving older batch
    has no effect. When rows are deleted from a versioned log, the lists derived from them are
    re-ranked. Customers with no remaining candidates are restored to the rows they had before the
    stream first published to them.
    """

    def changes(self, log_df: DataFrame) -> DataFrame:
        ranking_cols = (
            "cuscode",
            "updatedate",
            "nextproductid",
            "tgoods",
            "producttotalorder",
        )
        return log_df if is_commit_feed(log_df) else log_df.select(*ranking_cols)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        users_table = self.open("users", SHORTLISTS_SCHEMA)
        if (
            is_batch_committed(users_table, batch_id)
            or (log_changes := read_log_changes(batch, users_table.notes)).added is None
        ):
            return
        metadata = log_changes.notes | build_batch_metadata(batch_id)
        scored_df = self._scored(log_changes.added)
        if log_changes.rewritten:
            users_table.replace(
                self._rank_again(users_table.read(), scored_df, log_changes, batch_id),
                notes=metadata,
            )
            return
        state_df = materialize(users_table.look_up(scored_df, _USER_KEYS))
        merged_df = merge_shortlists(state_df, scored_df, self.ranking.list_size)
        lists_df = materialize(
            merged_df.join(
                scored_df.select(_USER_BATCH_KEYS).distinct(),
                _USER_BATCH_KEYS,
                "left_semi",
            )
        )
        self._serve(lists_df, state_df, batch_id)
        users_table.amend(lists_df, _USER_KEYS, metadata)

    def _rank_again(
        self,
        state_df: DataFrame,
        added_df: DataFrame,
        log_changes: LogChanges,
        batch_id: int,
    ) -> DataFrame:
        """Republish users affected by a log rewrite from the full log; return all shortlists."""
        invalidated_days = log_changes.lost_days()
        stale_df = (
            state_df
            if invalidated_days is None
            else state_df.filter(to_day("as_of").isin(invalidated_days))
        )
        affected_users_df = materialize(
            stale_df.select(_USER_KEYS).union(added_df.select(_USER_KEYS)).distinct()
        )
        scored_df = semi_join(
            self._scored(log_changes.rewritten.read()), affected_users_df, _USER_KEYS
        )
        lists_df = materialize(
            merge_shortlists(state_df.limit(0), scored_df, self.ranking.list_size)
        )
        self._serve(lists_df, state_df, batch_id)

        if not (
            users_without_lists_df := affected_users_df.join(
                lists_df, _USER_KEYS, "left_anti"
            )
        ).isEmpty():
            # Do not restore users who have since been deleted from the serving table.
            serving_table = self.serving()
            users_to_restore_df = semi_join(
                users_without_lists_df, serving_table.read(), _USER_KEYS
            )
            originals_df = get_latest_rows(
                self._originals().read(), _USER_KEYS, "batch"
            ).drop("batch")
            serving_table.replace(
                restore_original_rows(
                    serving_table.read(), originals_df, users_to_restore_df
                )
            )
        return state_df.join(affected_users_df, _USER_KEYS, "left_anti").unionByName(
            lists_df
        )

    def _serve(self, lists_df: DataFrame, state_df: DataFrame, batch_id: int) -> None:
        serving_table = self.serving()
        existing_df = materialize(serving_table.look_up(lists_df, _USER_KEYS))
        originals_df = existing_df.join(state_df, _USER_KEYS, "left_anti")
        append_idempotent(
            self._originals(),
            originals_df.selectExpr("*", f"{batch_id}L as batch"),
            batch_id,
        )
        self.publish(serving_table, existing_df, lists_df)

    def _scored(self, log_df: DataFrame) -> DataFrame:
        valid_df = log_df.filter("cuscode is not null and nextproductid is not null")
        return add_weight(valid_df, self.ranking.full_support).selectExpr(
            "cuscode as user_id", "updatedate as as_of", "nextproductid", "weight"
        )

    def _originals(self) -> StoredTable:
        return self.open("originals", _ORIGINAL_ROWS_SCHEMA)


class ListFilesToServing(_ServingStream):
    """Consumes list-file lines from a table of lines or from `stream_list_files`.

    Each user's latest line is kept in state, so a late-arriving older file cannot overwrite a newer
    list. Malformed lines are written to the `quarantine` table and do not fail the stream.
    """

    def changes(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def land(self, batch: DataFrame) -> DataFrame:
        return super().land(
            batch if "line_id" in batch.columns else number_lines(batch)
        )

    def quarantine(self) -> StoredTable:
        """Open the table that records each rejected line once, with its source file and reason."""
        return self.open("quarantine", REJECTED_LINES)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        users_table = self.open("users", _LATEST_LINES_SCHEMA)
        serving_table = self.serving()
        if is_batch_committed(users_table, batch_id):
            return
        append_idempotent(self.quarantine(), rejected_lines(batch), batch_id)
        valid_df = valid_lines(batch)
        latest_df = last_line_per_user(
            valid_df.unionByName(users_table.look_up(valid_df, _USER_KEYS))
        )
        lists_df = materialize(
            latest_df.join(valid_df, [*_USER_KEYS, *POSITION], "left_semi")
        )
        self.publish(
            serving_table, serving_table.look_up(lists_df, _USER_KEYS), lists_df
        )
        users_table.amend(lists_df, _USER_KEYS, build_batch_metadata(batch_id))
