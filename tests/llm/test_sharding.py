"""Test that shards are balanced by byte size, have contiguous slots and contain every row."""

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from nextbuy.llm import queries, sharding
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.plans import get_executed_plan


def bytes_by_shard(rows):
    slots, sizes = defaultdict(list), defaultdict(int)
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_skewed_group_is_split_within_tolerance_in_one_shuffle(spark, many_partitions):
    rows = [
        (n, "the same é" if n % 2 else generate_prose(n, n % 4)) for n in range(6000)
    ]
    docs_df = make_documents_df(spark, rows)
    sharded_df = sharding.assign_shards(docs_df, 4, tolerance=0.004, group_by=["text"])
    sizes = bytes_by_shard(sharded_df.collect())
    target_size = sum(sizes.values()) / 4
    assert len(sizes) == 4 and all(
        abs(size - target_size) <= 0.004 * target_size for size in sizes.values()
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)

    plan = get_executed_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert sharded_df.select(spark_partition_id()).distinct().count() > 4
    repartitioned_df = sharding.assign_shards(
        docs_df.repartition(5), 4, tolerance=0.004, group_by=["text"]
    )
    assert_same_rows(repartitioned_df, sharded_df)


def test_edge_case_rows_with_conflicting_columns_are_written_in_slot_order(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, None),
        (None, None),
        (99, generate_prose(1, 50_000)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"key": lit("k"), "slot": lit("old")}
    )
    written_df = sharding.write_shards(docs_df, str(tmp_path / "shards"), 20)
    assert_same_rows(
        written_df.select("doc_id", "text", "key"), [(*row, "k") for row in rows]
    )
    assert set(bytes_by_shard(written_df.collect())) <= set(range(20))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert sharding.write_shards(
        make_documents_df(spark, []), str(tmp_path / "shards"), 3
    ).isEmpty()


def test_sharding_query_balances_eight_shards_within_one_document(spark, data_root):
    sharded_df = queries.balanced_shards(spark, str(data_root / "sf0.01"))
    shard_stats = (
        sharded_df.groupBy("shard")
        .agg(F.sum("size"), F.max("size"), count("*"))
        .collect()
    )
    shard_ids, sizes, max_doc_sizes, counts = zip(*shard_stats)
    assert sorted(shard_ids) == list(range(8)) and sum(counts) == 1000
    assert all(abs(size - sum(sizes) / 8) <= max(max_doc_sizes) for size in sizes)
