"""Operations on the serving table, which stores the lists shown in the shop by site and user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from nextbuy.functions.id_lists import entry_id, split_id_list, format_id_list
from nextbuy.functions.statements import build_insert_statement, build_update_statement
from nextbuy.operators.skew import semi_join, anti_join, skew_join, top_n_per_group
from nextbuy.rules import ACTIVE_STATUS, MAIN_SITE_ID
from nextbuy.schemas import USER_RECS
from nextbuy.sources.scratch import materialize

SITE_USER_KEYS = ("site_id", "user_id")


def filter_existing_users(lists: DataFrame, serving: DataFrame) -> DataFrame:
    """Return the incoming lists whose user has a serving row, regardless of site or status."""
    return _join_serving_users(lists, serving, "left_semi")


def filter_new_users(lists: DataFrame, serving: DataFrame) -> DataFrame:
    """Return the incoming lists whose user has no serving row."""
    return _join_serving_users(lists, serving, "left_anti")


def to_new_serving_rows(lists: DataFrame, published_at: Column) -> DataFrame:
    """Convert lists to serving rows with the defaults for new users: active, on the main site."""
    defaults = {
        "site_id": lit(MAIN_SITE_ID),
        "status": lit(ACTIVE_STATUS),
        "update_date": published_at,
    }
    return lists.withColumns(defaults).select(USER_RECS.names)


def merge_lists(
    serving: DataFrame, lists: DataFrame, published_at: Column
) -> DataFrame:
    """Return the serving table after upserting `lists`, which holds one list per user.

    The merge key is `user_id` alone: every row of an existing user gets the incoming list, even if
    its stored list is newer, and keeps its site and status. New users are inserted unless their
    list is empty. `published_at` may refer to columns of `lists`.

    This uses a left join plus an anti join because Spark cannot split a skewed full outer join. The
    lists are materialized once for both joins.
    """
    incoming = materialize(to_new_serving_rows(lists, published_at))
    inserts = filter_new_users(incoming.filter("recommends != ''"), serving)
    return _apply_list_updates(serving, incoming, lit(True)).unionByName(inserts)


def restore_lists(
    serving: DataFrame,
    history: DataFrame,
    originals: DataFrame,
    as_of: Column,
    restored_at: Column,
) -> DataFrame:
    """Return the serving table with each customer's list rolled back to its `history` at `as_of`.

    Only rows whose list changes get `restored_at` as their `update_date`. Customers whose history
    starts after `as_of` revert to their rows in `originals`.
    """
    has_started = col("valid_from") <= as_of
    valid_versions = history.filter(
        has_started & coalesce(col("valid_to") > as_of, lit(True))
    )
    is_changed = ~col("recommends").eqNullSafe(col("new.recommends"))
    restored = _apply_list_updates(
        serving, to_new_serving_rows(valid_versions, restored_at), is_changed
    )
    users_added_later = history.filter((col("version_no") == 1) & ~has_started)
    return restore_original_rows(restored, originals, users_added_later)


def restore_original_rows(
    serving: DataFrame, originals: DataFrame, users: DataFrame
) -> DataFrame:
    """Replace the serving rows of `users` with their `originals`, removing users who have none."""
    unaffected_rows = anti_join(serving, users, ["user_id"])
    return unaffected_rows.unionByName(semi_join(originals, users, ["user_id"]))


def build_change_statements(serving: DataFrame, lists: DataFrame) -> DataFrame:
    """Return the change type (update or insert) and SQL statement for each incoming list."""
    updates = filter_existing_users(lists, serving).select(
        "user_id", lit("update"), build_update_statement()
    )
    inserts = filter_new_users(lists, serving).select(
        "user_id", lit("insert"), build_insert_statement()
    )
    return updates.union(inserts).toDF("user_id", "change_kind", "sql_text")


def explode_list_entries(lists: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `recommends` into one row per valid entry, with `product_id` and 1-based `entry_no`.

    Malformed entries are dropped but still count towards the numbering.
    """
    entries = lists.select(
        *keep_cols, posexplode(split_id_list("recommends")).alias("index", "entry")
    )
    return entries.select(
        *keep_cols,
        entry_id(col("entry")).alias("product_id"),
        (col("index") + 1).alias("entry_no")
    ).filter("product_id is not null")


def diff_lists(serving: DataFrame, ranked: DataFrame) -> DataFrame:
    """Summarize the changes per user that publishing the ranked entries would make (a dry run).

    `stored_rows` is the number of rows it would update. `kept`, `added` and `dropped` compare the
    new list with the ids in all of the user's stored lists.
    """
    new_entries = ranked.select(
        col("cuscode").alias("user_id"),
        col("nextproductid").alias("product_id"),
        lit(True).alias("is_new"),
    )
    old_entries = explode_list_entries(serving, "user_id").select(
        "user_id", "product_id", lit(False)
    )
    changes = count_set_changes(
        new_entries.union(old_entries), "user_id", "product_id"
    ).filter("kept + added > 0")
    stored_counts = serving.groupBy("user_id").agg(count("*").alias("stored_rows"))
    return (
        changes.join(stored_counts, "user_id", "left")
        .fillna(0, "stored_rows")
        .select("user_id", "stored_rows", "kept", "added", "dropped")
    )


def count_set_changes(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Count the members `kept`, `added` and `dropped` per group, given rows flagged `is_new`."""
    membership = members.groupBy(group_col, member_col).agg(
        bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old")
    )
    return membership.groupBy(group_col).agg(
        count_if(col("in_new") & col("in_old")).alias("kept"),
        count_if(~col("in_old")).alias("added"),
        count_if(~col("in_new")).alias("dropped"),
    )


def clean_lists(serving: DataFrame, products: DataFrame) -> DataFrame:
    """Drop malformed, delisted and duplicate ids from every list, preserving order.

    Only the delisted ids are aggregated, keyed by a hash of their list. A group therefore never
    holds more than one list's ids, however many users share that list.
    """
    hashed_lists = serving.withColumn("digest", unhex(sha2("recommends", 256)))
    catalogue = products.select(col("wareskucode").alias("product_id"))
    delisted = (
        skew_join(
            explode_list_entries(hashed_lists, "digest"),
            catalogue,
            ["product_id"],
            "left_anti",
        )
        .groupBy("digest")
        .agg(collect_set("product_id").alias("delisted"))
    )
    ids = transform(split_id_list("recommends"), entry_id)
    valid_ids = array_except(ids, coalesce("delisted", array().cast("array<bigint>")))
    joined = skew_join(hashed_lists, delisted, ["digest"], "left")
    return joined.withColumn("recommends", format_id_list(valid_ids)).select(
        serving.columns
    )


def split_duplicates(serving: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by site and user, returning the kept rows and the rejected rows with a `reason`.

    The latest row is kept, with ties going to active rows; `removed_rows` counts its duplicates.
    Rows with a null site or user are rejected.
    """
    # Exact duplicates need a row id to tell them apart. Materialize it so both outputs see the same ids.
    rows = materialize(serving.withColumn("row_id", monotonically_increasing_id()))
    has_key = col("site_id").isNotNull() & col("user_id").isNotNull()
    sort_order = [
        desc("update_date"),
        desc("status"),
        asc_nulls_last("recommends"),
        "row_id",
    ]
    duplicate_counts = (
        rows.filter(has_key)
        .groupBy(*SITE_USER_KEYS)
        .agg((count("*") - 1).alias("removed_rows"))
    )
    deduplicated = materialize(
        top_n_per_group(rows.filter(has_key), SITE_USER_KEYS, sort_order, 1).join(
            duplicate_counts, list(SITE_USER_KEYS)
        )
    )
    reason = when(has_key, "duplicate").otherwise("null_key")
    rejected = rows.join(deduplicated, "row_id", "left_anti").withColumn(
        "reason", reason
    )
    return deduplicated.drop("row_id"), rejected.drop("row_id")


def _join_serving_users(lists: DataFrame, serving: DataFrame, how: str) -> DataFrame:
    """Join lists to the distinct users in the serving table.

    Both sides hold one row per user, so a plain join can reuse their partitioning.
    """
    return lists.join(serving.select("user_id").distinct(), "user_id", how).select(
        lists.columns
    )


def _apply_list_updates(
    serving: DataFrame, incoming: DataFrame, condition: Column
) -> DataFrame:
    """Update the list and timestamp of rows matching `condition` from their user's `new` row, if any."""
    update_cols = ("recommends", "update_date")
    changes = incoming.select("user_id", struct(*update_cols).alias("new"))
    new_values = when(condition, col("new"))
    updated = skew_join(serving, changes, ["user_id"], "left").withColumns(
        {name: coalesce(new_values[name], name) for name in update_cols}
    )
    return updated.select(USER_RECS.names)
