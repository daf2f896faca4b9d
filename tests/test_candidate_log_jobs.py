"""Test the jobs that generate, backfill, repair and compact the candidate log."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from nextbuy.jobs import candidate_log as jobs
from nextbuy.jobs.maintenance import copy_table
from nextbuy.operators.ranking import recommend
from tests import worked_example as example
from tests.builders import make_log_row
from tests.compare import assert_same_rows


@pytest.fixture
def shop(make_shop):
    return make_shop(
        **example.INPUT_TABLES,
        candidate_log=[make_log_row(9, "2015-08-01 02:00:00", 1, 0.5)]
    )


@pytest.fixture
def log(shop, tmp_path):
    copy_table(shop, "candidate_log", str(tmp_path / "log"))
    return str(tmp_path / "log")


def test_second_run_appends_to_log_without_changing_recommendations(shop, log):
    for run_time in (example.RUN_TIME, "2015-08-11 09:00:00"):
        batch_df = jobs.generate_candidates(shop, log, run_time, example.RANKING_CONFIG)
        assert batch_df.count() == example.EXPECTED_CANDIDATE_COUNT
    log_df = jobs.open_log(shop.spark, log).read()
    assert log_df.count() == 1 + 2 * example.EXPECTED_CANDIDATE_COUNT
    assert_same_rows(
        recommend(log_df, example.RANKING_CONFIG), [*example.EXPECTED_LISTS, (9, "1")]
    )


def test_failed_run_appends_nothing(shop, log, tmp_path):
    (tmp_path / "model").write_text("made up for the test: not a Parquet file")
    corrupt_shop = replace(shop, locations={"item_model": tmp_path / "model"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.generate_candidates(corrupt_shop, log, example.RUN_TIME)
    assert jobs.open_log(shop.spark, log).read().count() == 1


def test_output_is_sorted_by_customer_across_files(odd_shop, tmp_path, many_partitions):
    batch_df = jobs.generate_candidates(
        odd_shop, str(tmp_path), "2024-07-01 02:00:00", in_customer_order=True
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    customer_ids = [
        value for file in files for value in pq.read_table(file)["cuscode"].to_pylist()
    ]
    assert len(files) > 1 and len(customer_ids) == batch_df.count()
    assert customer_ids == sorted(
        customer_ids, key=lambda value: (value is not None, value)
    )


def test_backfill_matches_daily_runs_and_is_idempotent(shop, log, tmp_path):
    daily_log_path = str(tmp_path / "daily")
    for day in (10, 11, 12):
        jobs.generate_candidates(shop, daily_log_path, datetime(2015, 8, day, 2))
    jobs.backfill(shop, log)
    assert_same_rows(
        jobs.backfill(shop, log), jobs.open_log(shop.spark, daily_log_path).read()
    )


def test_backfill_preserves_days_outside_date_range(shop, log):
    backfilled_df = jobs.backfill(shop, log, "2015-08-11", "2015-08-12")
    assert_same_rows(
        backfilled_df.selectExpr("day(updatedate)").distinct(), [(1,), (11,)]
    )


def test_rerun_without_candidates_removes_previous_batch(shop, log):
    assert jobs.rerun_day(shop, log, "2015-08-01").isEmpty()


def test_compaction_preserves_recommendations_and_is_idempotent(odd_shop, tmp_path):
    copy_table(odd_shop, "candidate_log", str(tmp_path))
    compacted_df = jobs.compact(odd_shop.spark, str(tmp_path))
    assert_same_rows(
        recommend(compacted_df), recommend(odd_shop.table("candidate_log"))
    )
    assert_same_rows(jobs.compact(odd_shop.spark, str(tmp_path)), compacted_df)
