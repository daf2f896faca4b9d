"""Test column expressions and argument parsing."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from nextbuy.functions import id_lists, statements, times
from nextbuy.rules import Ranking
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "value",
    [None, "", "2024-06-15 24:00:00", "2024-02-30", "15/06/2024", datetime.now(UTC)],
)
def test_rejects_invalid_timestamps(value):
    with pytest.raises(ValueError):
        times.as_time(value)


def test_date_parsing_rejects_timestamps_and_reversed_ranges():
    assert times.as_day("2024-06-15") == date(2024, 6, 15)
    with pytest.raises(ValueError):
        times.as_day("2024-06-15 10:00:00")
    with pytest.raises(ValueError):
        times.parse_day_range("2024-06-15", "2024-06-14")


def test_ranking_limits_must_be_positive():
    with pytest.raises(ValueError, match="full_support"):
        Ranking(full_support=0)


def test_dst_transitions_do_not_affect_ntz_timestamps(spark):
    dst_gap_timestamp = times.timestamp_ntz_literal("2024-03-10 02:30:00")
    earlier_timestamp = times.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 0, 0, 1))
    elapsed_seconds = times.seconds_between(earlier_timestamp, dst_gap_timestamp)
    result_df = spark.range(1).select(dst_gap_timestamp, elapsed_seconds)
    assert_same_rows(result_df, [(datetime(2024, 3, 10, 2, 30), 5399)])


def test_id_parsing_allows_signed_keys_and_space_padded_entries(spark):
    # The malformed ids are synthetic test data.
    cases = [
        ("007", 7, 7),
        ("+7", 7, None),
        ("-7", -7, None),
        (" 7 ", None, 7),
        ("7\n", None, None),
        ("7.0", None, None),
        ("٧", None, None),
        ("0" * 30 + "7", 7, 7),
        (str(2**63 - 1), 2**63 - 1, 2**63 - 1),
        (str(2**63), None, None),
    ]
    text_col = col("text")
    texts_df = make_df(spark, "text string", [case[:1] for case in cases])
    assert_same_rows(
        texts_df.select(
            text_col, id_lists.parse_signed_id(text_col), id_lists.entry_id(text_col)
        ),
        cases,
    )


def test_update_statement_escapes_only_single_quotes(spark):
    recommendations_df = make_df(
        spark, "user_id long, recommends string", [(1234567, "a'b%s_/\\")]
    )
    assert recommendations_df.select(statements.build_update_statement()).first()[
        0
    ] == (
        "update user_recs set recommends = 'a''b%s_/\\', update_date = now() "
        "where user_id = 1234567"
    )
