"""Test rejected order removal, serving table restores and customer data erasure."""

from datetime import datetime

import pytest

from nextbuy.jobs.corrections import restore_serving, remove_rejected_orders
from nextbuy.jobs.erasure import (
    RECEIPT_COLUMNS,
    ErasureIncompleteError,
    erase_customers,
)
from nextbuy.jobs.maintenance import copy_table
from nextbuy.operators.ranking import build_list_versions
from nextbuy.sources import stored
from nextbuy.sources.stored import StoredTable
from tests.builders import make_df, make_log_row
from tests.compare import assert_same_rows
from tests.faults import Stopped, stopping_at_commit

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 7, 1, 3)
LATER = datetime(2024, 7, 1, 4)
FIRST, SECOND = "2024-06-01", "2024-06-02"


def copy_shop_tables(shop, output_dir, table_names):
    for name in table_names:
        copy_table(shop, name, str(output_dir / name))
    return {name: str(output_dir / name) for name in table_names}


def test_rejected_order_removal_recovers_from_failure_between_commits(
    make_shop, tmp_path
):
    valid_rows = [
        make_log_row(1, FIRST, 5, 0.5),
        make_log_row(2, SECOND, 5, 0.5, ordercode=3),
    ]
    rejected_batches = [(1, SECOND), (2, FIRST), (3, SECOND), (4, SECOND)]
    shop = make_shop(
        shop_orders=[
            {"ordercode": o, "orderstatus": s} for o, s in [(2, 5), (2, 10), (3, None)]
        ],
        candidate_log=[
            *valid_rows,
            *(make_log_row(*batch, 6, 0.5, ordercode=2) for batch in rejected_batches),
        ],
        user_recs=[(2, 2, "9", 0, THEN), (2, 3, "9", 0, THEN)],
    )
    log_path, serving_path = copy_shop_tables(
        shop, tmp_path, ["candidate_log", "user_recs"]
    ).values()
    with stopping_at_commit(2), pytest.raises(Stopped):
        remove_rejected_orders(shop, log_path, serving_path, NOW)
    expected = [(1, 1, "5", 1, NOW), (2, 2, "9", 0, THEN), (2, 3, "", 0, NOW)]
    assert_same_rows(
        remove_rejected_orders(shop, log_path, serving_path, NOW), expected
    )
    remaining_df = (
        StoredTable(shop.spark, log_path).read().select("cuscode", "ordercode")
    )
    assert_same_rows(remaining_df, [(1, 1), (2, 3)])


@pytest.fixture
def personal_data(make_shop, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ["007\t1", "id 7.5", "-7\t1", "8\t7", "\t7", "7" * 30 + " 7"]
    shop = make_shop(
        shop_orders=[
            (1, 7, FIRST, 1, 1, 5),
            (2, 7, None, 1, 1, 5),
            (3, 8, SECOND, 1, 1, 5),
        ],
        candidate_log=[
            make_log_row(customer, FIRST, 5, 0.5) for customer in (7, 7, 7, None)
        ],
        list_file_lines=[
            (line_id, "a.log", line) for line_id, line in enumerate(lines)
        ],
        user_recs=[(1, 7, "5", 0, THEN), (1, 8, "7", 1, THEN)],
    )
    return copy_shop_tables(shop, tmp_path, RECEIPT_COLUMNS)


def test_interrupted_erasure_resumes_with_same_receipt(spark, personal_data):
    customers_df = make_df(spark, "id long", [(7,), (7,), (99,), (None,)])
    with stopping_at_commit(4), pytest.raises(Stopped):
        erase_customers(customers_df, personal_data)
    for _ in range(2):
        receipt_df = erase_customers(customers_df, personal_data)
        assert_same_rows(receipt_df, [(7, 1, 3, 2, 2), (99, 0, 0, 0, 0)])
    assert all(
        StoredTable(spark, location).version == 2 for location in personal_data.values()
    )

    def read_all_data_files(table_name, column):
        reader = spark.read.option("recursiveFileLookup", True)
        return reader.parquet(f"{personal_data[table_name]}/data").select(column)

    assert_same_rows(read_all_data_files("user_recs", "user_id"), [(8,)])
    assert_same_rows(read_all_data_files("candidate_log", "cuscode"), [(None,)])
    assert_same_rows(
        read_all_data_files("list_file_lines", "line_id"), [(2,), (3,), (4,), (5,)]
    )
    assert_same_rows(
        read_all_data_files("shop_orders", "cuscode"), [(None,), (None,), (8,)]
    )


def test_erasure_reports_but_does_not_delete_directories_from_previous_runs(
    spark, personal_data, monkeypatch
):
    monkeypatch.setattr(stored, "_written_by_this_run", set())
    with pytest.raises(ErasureIncompleteError) as exc_info:
        erase_customers(make_df(spark, "id long", [(7,)]), personal_data)
    assert len(exc_info.value.folders) >= len(personal_data)
    assert all(spark.read.parquet(folder).count() for folder in exc_info.value.folders)
