"""Test the ranking rules on inputs small enough to verify by hand."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextbuy.operators import ranking
from nextbuy.operators.carts import lookup_lists
from nextbuy.rules import Ranking
from nextbuy.schemas import BOUGHT_TOGETHER, CANDIDATE_LOG
from tests.builders import make_df, make_log_row
from tests.compare import assert_same_rows

MONDAY = "2024-06-17 02:00:00"
MONDAY_RERUN = "2024-06-17 09:00:00"
TUESDAY = "2024-06-18 02:00:00"


def test_weight_is_damped_only_below_full_support(spark):
    rows = [(support, 0.5) for support in (None, 0, 150, 300, 301)]
    scored = ranking.add_weight(
        make_df(spark, "producttotalorder long, tgoods double", rows)
    )
    expected = [(None, 0.5), (0, 0.0), (150, 0.25), (300, 0.5), (301, 0.5)]
    assert_same_rows(scored.drop("tgoods"), expected)


def test_weights_rank_null_then_nan_then_infinity(spark):
    scores = {1: 0.9, 2: float("inf"), 3: float("nan"), 4: None}
    rows = [
        make_log_row(1, MONDAY, product, score) for product, score in scores.items()
    ]
    log = make_df(spark, CANDIDATE_LOG, [*rows, make_log_row(1, MONDAY, 4, 0.1)])
    assert_same_rows(ranking.recommend(log), [(1, "4,3,2,1")])


def test_latest_batch_without_products_supersedes_older_batches_but_not_earlier_run_days(
    spark,
):
    log = make_df(
        spark,
        CANDIDATE_LOG,
        [make_log_row(1, MONDAY, 5, 0.5), make_log_row(1, TUESDAY, None, 0.5)],
    )
    assert ranking.recommend(log).isEmpty()
    assert_same_rows(ranking.recommend_by_run_day(log).drop("run_day"), [(1, "5")])


def test_reverting_to_earlier_list_creates_new_version(spark):
    runs = [(MONDAY, 5), (MONDAY_RERUN, 5), (TUESDAY, 6), ("2024-06-19 02:00:00", 5)]
    log = make_df(
        spark,
        CANDIDATE_LOG,
        [make_log_row(1, run_time, product, 0.5) for run_time, product in runs],
    )
    versions = ranking.build_list_versions(log).selectExpr(
        "version_no", "recommends", "day(valid_to)"
    )
    assert_same_rows(versions, [(1, "5", 18), (2, "6", 19), (3, "5", None)])


@pytest.mark.parametrize(
    "row_cap, expected", [(1, [(2, "9")]), (2, [(1, "5"), (2, "9")])]
)
def test_preview_row_cap_can_truncate_batch(spark, row_cap, expected):
    rows = [(2, TUESDAY, 9), (1, MONDAY_RERUN, 6), (1, MONDAY_RERUN, 5), (3, MONDAY, 7)]
    log = make_df(spark, CANDIDATE_LOG, [make_log_row(*row, 0.5) for row in rows])
    assert_same_rows(ranking.preview_recommendations(log, row_cap), expected)


def test_recommend_for_customers_accepts_id_or_dataframe(spark):
    log = make_df(
        spark,
        CANDIDATE_LOG,
        [make_log_row(customer, MONDAY, customer * 10, 0.5) for customer in (1, 2, 3)],
    )
    customers_df = make_df(spark, "anything int", [(1,), (3,), (3,), (None,), (8,)])
    assert_same_rows(ranking.recommend_for_customers(log, 2), [(2, "20")])
    assert_same_rows(
        ranking.recommend_for_customers(log, customers_df), [(1, "10"), (3, "30")]
    )


def test_lookup_returns_one_list_for_given_site_and_status(spark):
    rows = [
        (1, 56, "3", 1),
        (1, 56, "1,2", 1),
        (1, 56, None, 1),
        (1, 56, "0", 0),
        (2, 56, "4", 1),
    ]
    table = make_df(spark, BOUGHT_TOGETHER, rows)
    assert_same_rows(lookup_lists(table, 56), [(1, 56, "1,2")])
    assert_same_rows(lookup_lists(table, 56, site_id=2), [(2, 56, "4")])
    assert_same_rows(lookup_lists(table, 56, status=0), [(1, 56, "0")])


def reference_recommendations(rows, list_size):
    for customer in {row[0] for row in rows} - {None}:
        latest_run = max(
            run_time for row_customer, run_time, *_ in rows if row_customer == customer
        )
        candidates = [
            row[2:]
            for row in rows
            if row[:2] == (customer, latest_run) and row[2] is not None
        ]
        candidates.sort(
            key=lambda candidate: (
                candidate[1] is not None,
                -(candidate[1] or 0),
                candidate[0],
            )
        )
        if products := list(dict.fromkeys(product for product, _ in candidates))[
            :list_size
        ]:
            yield customer, ",".join(map(str, products))


CANDIDATE_STRATEGY = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([MONDAY, MONDAY_RERUN]),
    st.sampled_from([None, 2, 9, 10, 11, 100]),
    st.sampled_from([None, -1.0, 0.0, 0.25, 0.5]),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(CANDIDATE_STRATEGY, max_size=60),
    size=st.integers(1, 4),
    parts=st.integers(1, 4),
)
def test_lists_do_not_depend_on_row_order_or_partitioning(spark, rows, size, parts):
    log = make_df(
        spark, CANDIDATE_LOG, [make_log_row(*row) for row in rows]
    ).repartition(parts)
    lists = ranking.recommend(log, Ranking(list_size=size))
    assert_same_rows(lists, reference_recommendations(rows, size))
