"""Test the delete, cleanup and deduplication jobs for versioned tables."""

import pytest

from nextbuy.jobs import maintenance
from nextbuy.sources.stored import StoredTable
from tests.compare import assert_same_rows
from tests.faults import Stopped, stopping_at_commit

START = "2024-03-08 23:30:00"
END = "2024-03-10 02:30:00"


@pytest.fixture
def orders(make_shop, tmp_path):
    timestamps = [
        "2024-03-01",
        START,
        "2024-03-09 12:00:00",
        "2024-03-10 02:29:59",
        END,
        None,
    ]
    rows = [
        {"ordercode": code, "createdate": timestamp}
        for code, timestamp in enumerate(timestamps)
    ]
    maintenance.copy_table(make_shop(shop_orders=rows), "shop_orders", str(tmp_path))
    return str(tmp_path)


@pytest.fixture
def serving(odd_shop, tmp_path):
    maintenance.copy_table(odd_shop, "user_recs", str(tmp_path / "serving"))
    return str(tmp_path / "serving")


def test_delete_uses_half_open_range_and_rewrites_only_affected_partitions(
    spark, orders
):
    files_before = set(StoredTable(spark, orders).read().inputFiles())
    for _ in range(2):
        remaining = maintenance.delete_time_range(
            spark, orders, "createdate", START, END
        )
        assert_same_rows(remaining.select("ordercode"), [(0,), (4,), (5,)])
    (rewritten_file,) = set(remaining.inputFiles()) - files_before
    assert "2024-03-10" in rewritten_file


@pytest.mark.parametrize(
    "column, end",
    [("createdate", "2024-03-10 24:00:00"), ("createdate", None), ("netamt", END)],
)
def test_delete_rejects_invalid_bound_or_column(spark, orders, column, end):
    with pytest.raises(ValueError):
        maintenance.delete_time_range(spark, orders, column, START, end)
    assert StoredTable(spark, orders).version == 1


def test_copy_does_not_overwrite_existing_table(odd_shop, serving):
    with pytest.raises(FileExistsError):
        maintenance.copy_table(odd_shop, "user_recs", serving)


def test_clean_serving_is_idempotent(odd_shop, serving):
    first_result = maintenance.clean_serving(odd_shop, serving)
    assert_same_rows(maintenance.clean_serving(odd_shop, serving), first_result)


def test_deduplication_accounts_for_every_row_after_interrupted_run(
    spark, odd_shop, serving
):
    quarantine_path = f"{serving}-removed"
    with stopping_at_commit(2), pytest.raises(Stopped):
        maintenance.deduplicate_serving(spark, serving, quarantine_path)
    deduplicated = maintenance.deduplicate_serving(spark, serving, quarantine_path)

    serving_df = StoredTable(spark, serving).read()
    quarantine_df = StoredTable(spark, quarantine_path).read()
    assert_same_rows(serving_df, deduplicated.drop("removed_rows"))
    assert_same_rows(
        serving_df.unionByName(quarantine_df.drop("reason")),
        odd_shop.table("user_recs"),
    )
    duplicate_count = quarantine_df.filter("reason = 'duplicate'").count()
    assert duplicate_count == deduplicated.groupBy().sum("removed_rows").first()[0]
