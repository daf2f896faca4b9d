"""Test atomic commits to versioned tables, input table configuration and scratch storage."""

from datetime import date

import pytest

from nextbuy.schemas import ID, TIME, SchemaError, columns
from nextbuy.sources import scratch
from nextbuy.sources.paths import HadoopPath
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import (
    ConcurrentModificationError,
    StoredTable,
    daily_partition_layout,
)
from tests.builders import with_failing_tasks, make_df
from tests.compare import collect_sorted_rows
from tests.plans import rows_moved

EVENTS_SCHEMA = columns(id=ID, at=TIME)


def ids(df):
    return [row[0] for row in collect_sorted_rows(df.select("id"))]


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "events"), EVENTS_SCHEMA, daily_partition_layout("at")
    )
    table.append(
        make_df(spark, EVENTS_SCHEMA, [(1, "2024-06-01"), (2, "2024-06-02"), (3, None)])
    )
    return table


def reopen_table(table):
    return StoredTable(table.spark, str(table.root))


def test_reading_one_day_prunes_other_partitions(table):
    day_df = table.read(table.days("at", date(2024, 6, 2), None))
    assert ids(day_df) == [2]
    assert all("2024-06-02" in path for path in day_df.inputFiles())


def test_partition_can_be_overwritten_with_empty_dataframe(spark, table):
    table.replace(make_df(spark, EVENTS_SCHEMA, []), ["2024-06-01"])
    assert ids(reopen_table(table).read()) == [2, 3]


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot = table.read()
    table.replace(snapshot.filter("id > 1"), notes={"step": 1})
    assert (ids(reopen_table(table).read()), reopen_table(table).notes) == (
        [2, 3],
        {"step": 1},
    )
    assert ids(snapshot) == [1, 2, 3]
    (superseded_dir,) = table.superseded_folders()
    assert all(superseded_dir in path for path in snapshot.inputFiles())


def test_failed_write_leaves_rows_and_metadata_unchanged(table):
    with pytest.raises(Exception, match="on purpose"):
        table.replace(with_failing_tasks(table.read()), notes={"step": 1})
    assert (ids(reopen_table(table).read()), reopen_table(table).notes) == (
        [1, 2, 3],
        {},
    )


def test_stale_writer_fails_without_overwriting_concurrent_commit(table):
    stale_writer = reopen_table(table)
    table.replace(table.read().filter("id = 1"))
    with pytest.raises(ConcurrentModificationError):
        stale_writer.replace(stale_writer.read().filter("id = 2"))
    assert ids(reopen_table(table).read()) == [1]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(
        SchemaError, match="id should be bigint but is string; at .* missing"
    ):
        table.append(make_df(spark, "id string", [("1",)]))


def test_plain_parquet_is_not_treated_as_empty_table(spark, table, tmp_path):
    table.read().write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path / "plain"), EVENTS_SCHEMA).append(table.read())
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_table_without_location_raises(spark):
    with pytest.raises(ValueError, match="products"):
        Shop(spark).table("products")


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    scratch_dir = scratch.shared_folder(spark)
    assert scratch_dir == spark.conf.get(
        scratch.CHECKPOINT_SETTING, scratch_dir
    ).rstrip("/")
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(scratch_dir.removeprefix("file:") in path for path in files)


def test_temporary_results_deletes_only_files_created_in_scope(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.temporary_results(spark):
        scoped_files = scratch.materialize(existing_df).inputFiles()
    assert scoped_files and not any(
        HadoopPath(spark, path).exists() for path in scoped_files
    )
    assert existing_df.count() == 3


def test_bucketed_table_is_not_shuffled_in_join_and_is_cleaned_up(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables_before = spark.catalog.listTables()
    bucketed_df = scratch.materialize_bucketed(spark.range(1000), "id")
    assert spark.catalog.listTables() == tables_before
    with rows_moved(spark, tmp_path / "events") as row_counts:
        joined = bucketed_df.join(spark.range(995, 1005), "id").collect()
    assert sorted(row.id for row in joined) == list(range(995, 1000))
    assert row_counts["shuffled"] == 10
    files = bucketed_df.inputFiles()
    scratch.release(bucketed_df)
    assert files and not any(HadoopPath(spark, file).exists() for file in files)
