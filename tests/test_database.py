"""Test JDBC reads and writes against an embedded database private to this process."""

import math
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id
from nextbuy.schemas import ID, MONEY, TABLES, TEXT, TIME, columns
from nextbuy.sources.database import (
    JDBC_CONF_PREFIX,
    Database,
    embedded_database,
    trial_tables,
)
from tests import worked_example as example
from tests.builders import with_failing_tasks, make_df
from tests.compare import assert_same_rows

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 7, 1, 3)
LISTS_SCHEMA = columns(user_id=ID, recommends=TEXT)
IDS_SCHEMA = columns(id=ID)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def list_table_names(database):
    query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return [
        row[0] for row in database.read_query(query, columns(tablename=TEXT)).collect()
    ]


def test_values_round_trip_through_parallel_write_and_read(spark, database):
    schema = columns(id=ID, name=TEXT, price=MONEY, at=TIME)
    rows = [
        (None, None, None, None),
        (-(2**63), "", "-0.01", "2024-03-10 02:30:00"),
        (
            2**63 - 1,
            " 茶壶 😀\t\n'%_ ",
            "9999999999999999.99",
            datetime(2024, 11, 3, 1, 30, 0, 7),
        ),
        *[(5, "x" * 70_000, "0", "1999-12-31 23:59:59")] * 2,
    ]
    source_df = make_df(spark, schema, rows)
    database.write(source_df, "things")
    result_df = database.read("things", schema, split_on="id")
    assert result_df.rdd.getNumPartitions() > 1
    assert_same_rows(result_df, source_df)


def test_wall_clock_times_are_preserved_regardless_of_jvm_timezone(spark, database):
    timestamps = [
        ("2024-06-01 12:00:00",),
        ("2024-10-27 00:30:00",),
        ("2024-10-27 02:30:00",),
    ]
    dst_gap_df = make_df(
        spark, columns(at=TIME), [(datetime(2024, 3, 31, 2, 30, 5, 120),)]
    )
    timestamps_df = make_df(spark, columns(at=TIME), timestamps)
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Berlin"))
    try:
        database.write(timestamps_df, "times")
        text_query = (
            'SELECT substr(CAST("at" AS VARCHAR(30)), 1, 19) AS text FROM times'
        )
        assert_same_rows(
            database.read_query(text_query, columns(text=TEXT)), timestamps
        )
        assert_same_rows(database.read("times", timestamps_df.schema), timestamps_df)

        database.write(dst_gap_df, "times", "replace")
        hour_df = database.read_query('SELECT HOUR("at") AS id FROM times', IDS_SCHEMA)
        assert_same_rows(hour_df, [(2,)])
        assert_same_rows(database.read("times", timestamps_df.schema), dst_gap_df)
    finally:
        timezone_cls.setDefault(original_timezone)


def test_writes_append_or_replace_and_failed_write_leaves_table_unchanged(
    spark, database
):
    database.write(spark.range(1), "numbers", "replace")
    database.write(spark.range(2), "numbers", "append")
    with pytest.raises(Exception, match="on purpose"):
        database.write(with_failing_tasks(spark.range(5)), "numbers", "replace")
    assert_same_rows(database.read("numbers", IDS_SCHEMA), [(0,), (0,), (1,)])
    database.write(spark.range(7, 8), "numbers", "replace")
    assert_same_rows(database.read("numbers", IDS_SCHEMA), [(7,)])
    assert list_table_names(database) == ["NUMBERS"]


def test_task_retry_does_not_duplicate_rows(spark, database):
    original_insert = database._insert
    pending_duplicates = [spark.range(1)]

    def insert_with_one_retry(df, table, mode):
        original_insert(df, table, mode)
        if mode == "append" and pending_duplicates:
            original_insert(pending_duplicates.pop(), table, mode)

    with patch.object(database, "_insert", insert_with_one_retry):
        database.write(spark.range(3), "numbers")
    assert not pending_duplicates
    assert_same_rows(database.read("numbers", IDS_SCHEMA), [(0,), (1,), (2,)])


def test_connection_is_configured_from_session_conf(spark, database, configure):
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
    configure(
        {f"{JDBC_CONF_PREFIX}url": database._url, f"{JDBC_CONF_PREFIX}connections": "2"}
    )
    with trial_tables(spark, ["numbers"]) as (configured_db, table_names):
        configured_db.write(spark.range(3), table_names["numbers"])
        assert configured_db.connections == 2 and database.exists(
            table_names["numbers"]
        )
    assert list_table_names(database) == []


def test_read_partitions_are_balanced_with_outlier_and_skewed_ids(spark, database):
    rows = [(2**62, 0), *((7 if n % 3 == 0 else 8 * n, n) for n in range(2400))]
    schema = columns(id=ID, item=ID)
    database.write(make_df(spark, schema, rows), "lines")
    partition_counts_df = (
        database.read("lines", schema, ["id", "item"])
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert (
        sum(counts) == len(rows)
        and max(counts) < 1.5 * len(rows) / database.connections
    )


def test_loads_configured_jdbc_driver(spark, database):
    with pytest.raises(Exception, match="ClassNotFoundException: example.Missing"):
        Database(spark, database._url, {"driver": "example.Missing"}).exists("anything")
