"""Streams give the batch result whatever the arrival order, the cuts and the stops."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nextbuy.jobs.candidate_log import generate_candidates, open_log, rerun_day
from nextbuy.jobs.maintenance import copy_table
from nextbuy.plans import streams
from nextbuy.plans.scenario import PUBLISH_TIME
from nextbuy.schemas import ID, TABLES, TEXT, columns
from nextbuy.sources import stored
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable
from nextbuy.streaming import base, state
from nextbuy.streaming.conversions import LogAndOrdersToConversions
from nextbuy.streaming.orders import (
    OrdersAndLinesToPurchases,
    OrdersToDailyCandidates,
    OrdersToLists,
)
from nextbuy.streaming.serving import ListFilesToServing, LogToServing
from nextbuy.streaming.transitions import OrdersToTransitionCounts
from nextbuy.streaming.trending import OrdersToTrending
from tests import worked_example as example
from tests.builders import make_arrow_table, make_df, make_log_row
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import Stopped, stopping_at_commit
from tests.odd_shop import generate_edge_case_tables

ORDERS = "shop_orders"
LINES = "order_lines"
LOG = "candidate_log"

# Each stream with its sources, its commits per micro-batch and the SQL for its final result.
CASES = {
    LogToServing: ([LOG], 3, streams.STREAM_REFRESH_SERVING_SQL),
    ListFilesToServing: (
        ["list_file_lines"],
        3,
        streams.STREAM_LIST_FILES_TO_SERVING_SQL,
    ),
    OrdersAndLinesToPurchases: (
        [ORDERS, LINES],
        1,
        streams.STREAM_JOIN_ORDERS_AND_LINES_SQL,
    ),
    OrdersToDailyCandidates: ([ORDERS], 1, streams.STREAM_DAILY_CANDIDATES_SQL),
    OrdersToLists: ([ORDERS], 1, streams.STREAM_LISTS_FROM_ORDERS_SQL),
    OrdersToTransitionCounts: ([ORDERS], 3, streams.STREAM_TRANSITION_COUNTS_SQL),
    OrdersToTrending: ([ORDERS], 2, streams.STREAM_TRENDING_PRODUCTS_SQL),
    LogAndOrdersToConversions: (
        [LOG, ORDERS],
        3,
        streams.STREAM_CANDIDATE_CONVERSIONS_SQL,
    ),
}


class StreamInputDirs:
    """Folders in which pieces of tables arrive."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.shop = Shop(spark, str(folder))

    def deliver(self, name, rows):
        table = self.folder / f"{name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        piece = len(list(table.iterdir()))
        pq.write_table(make_arrow_table(TABLES[name], rows), table / f"{piece}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirs(spark, tmp_path / "inbox")


def remove_last_batch_commit(location: Path) -> None:
    """Leave the progress as if the stream had died just before recording its last micro-batch."""
    commits = location / "progress" / "commits"
    last = max(
        (path for path in commits.iterdir() if path.name.isdigit()),
        key=lambda p: p.name,
    )
    for path in commits.glob(f"*{last.name}*"):
        path.rename(location / f"unrecorded{path.name}")


@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.__name__)
def test_shuffled_pieces_with_a_stop_and_a_replay(
    spark, odd_shop, inbox, tmp_path, kind
):
    sources, commits, sql = CASES[kind]
    location = tmp_path / "stream"
    serving = str(tmp_path / "serving")
    tables = generate_edge_case_tables()
    copy_table(odd_shop, "user_recs", serving)
    for name in sources:
        random.Random(name).shuffle(tables[name])

    def deliver(piece):
        for name in sources:
            inbox.deliver(name, tables[name][piece::3])

    def restart():
        if kind in (LogToServing, ListFilesToServing):
            stream = kind(spark, str(location), serving, lambda: PUBLISH_TIME)
        else:
            stream = kind(odd_shop, str(location))
        return stream.catch_up(*map(inbox.shop.stream, sources))

    deliver(0)
    restart()
    deliver(1)
    with stopping_at_commit(commits), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        restart()
    restart()
    remove_last_batch_commit(location)
    deliver(2)
    assert assert_matches_sql(restart(), sql, odd_shop.folder) > 0


def test_a_late_basket_replaces_the_pairing_that_it_splits(make_shop, inbox, tmp_path):
    shop = make_shop(
        order_lines=[(code, code, 1, 1) for code in (1, 2, 3)],
        products=[(code, "") for code in (1, 2, 3)],
    )
    stream = OrdersToTransitionCounts(shop, str(tmp_path / "stream"))
    for codes, expected in [((1, 3), [(1, 3, 1)]), ((2, 3), [(1, 2, 1), (2, 3, 1)])]:
        inbox.deliver(
            ORDERS, [(code, 7, f"2024-06-0{code}", 1, 1, 5) for code in codes]
        )
        assert_same_rows(stream.catch_up(inbox.shop.stream(ORDERS)), expected)


def test_the_stored_log_of_the_daily_job_can_be_followed(spark, make_shop, tmp_path):
    shop = make_shop(**example.INPUT_TABLES)
    log = tmp_path / "log"
    serving = str(tmp_path / "serving")
    copy_table(shop, "user_recs", serving)
    generate_candidates(shop, str(log), example.RUN_TIME, example.RANKING_CONFIG)
    settings = (serving, lambda: example.PUBLISHED_AT, example.RANKING_CONFIG)
    source = Shop(spark, locations={LOG: log}).stream(LOG)
    served = LogToServing(spark, str(tmp_path / "stream"), *settings).catch_up(source)
    assert_same_rows(served, example.EXPECTED_SERVING_ROWS)


def test_only_committed_log_rows_are_served(spark, make_shop, tmp_path):
    shop = make_shop(**example.INPUT_TABLES)
    log = str(tmp_path / "log")
    old_run = [
        make_log_row(customer, "2015-08-11 09:00:00", 5, 0.5) for customer in (1, 3, 9)
    ]
    open_log(spark, log).append(make_df(spark, TABLES[LOG], old_run))

    def serve(name):
        serving = tmp_path / f"{name}-serving"
        if not serving.exists():
            copy_table(shop, "user_recs", str(serving))
        settings = (str(serving), lambda: example.PUBLISHED_AT, example.RANKING_CONFIG)
        source = Shop(spark, locations={LOG: log}).stream(LOG)
        return LogToServing(spark, str(tmp_path / name), *settings).catch_up(source)

    with stopping_at_commit(1), pytest.raises(Stopped):
        generate_candidates(shop, log, "2015-08-11 10:00:00", example.RANKING_CONFIG)
    lists = serve("early").select("user_id", "recommends").distinct()
    assert_same_rows(lists, [(1, "5"), (2, "6"), (3, "5"), (9, "5")])
    with stopping_at_commit(4), pytest.raises(StreamingQueryException, match="Stopped"):
        serve("stopped")

    rerun_day(shop, log, "2015-08-11", example.RANKING_CONFIG)
    for stream in ("early", "stopped", "late"):
        assert_same_rows(serve(stream), example.EXPECTED_SERVING_ROWS)


def test_conversions_follow_a_stored_log_that_loses_rows(spark, make_shop, tmp_path):
    shop = make_shop(**example.INPUT_TABLES)
    log = open_log(spark, str(tmp_path / "log"))
    stream = LogAndOrdersToConversions(shop, str(tmp_path / "stream"))
    for change, product, expected in (log.append, 101, [101]), (
        log.replace,
        102,
        [102],
    ):
        change(
            make_df(spark, TABLES[LOG], [make_log_row(1, "2015-08-09", product, 0.5)])
        )
        source = Shop(spark, locations={LOG: log.root}).stream(LOG)
        found = stream.catch_up(source, shop.stream(ORDERS))
        assert [row.nextproductid for row in found.collect()] == expected


def test_on_a_cluster_join_state_is_kept_on_disk(odd_shop, tmp_path, monkeypatch):
    monkeypatch.setattr(base, "runs_in_one_process", lambda spark: False)
    shop = Shop(odd_shop.spark.newSession(), odd_shop.folder)
    stream = OrdersAndLinesToPurchases(shop, str(tmp_path))
    purchases = stream.catch_up(shop.stream(ORDERS), shop.stream(LINES))
    assert_matches_sql(purchases, streams.STREAM_JOIN_ORDERS_AND_LINES_SQL, shop.folder)
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()


@pytest.mark.parametrize("commit", [2, 3])
def test_orders_and_lines_meet_once_without_a_state_store(
    make_shop, inbox, tmp_path, commit
):
    stream = OrdersAndLinesToPurchases(
        make_shop(products=[(5, "")]), str(tmp_path / "stream")
    )

    def arrive(orders, lines):
        inbox.deliver(ORDERS, [(code, 7, "2024-06-01", 1, 1, 5) for code in orders])
        inbox.deliver(LINES, [(code, 5, 1, 1) for code in lines])
        return stream.catch_up(inbox.shop.stream(ORDERS), inbox.shop.stream(LINES))

    with stopping_at_commit(commit), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        arrive([1, 2], [1, 3])
    purchases = arrive([1, 3], [1, 2, 4])
    assert_same_rows(purchases.groupBy("ordercode").count(), [(1, 4), (2, 1), (3, 1)])
    assert not (tmp_path / "stream" / "progress" / "state").exists()


def test_small_writes_are_merged_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_BEFORE_MERGING", 2)
    schema = columns(id=ID, value=TEXT)
    expected = {}
    folders = []
    keyed = StoredTable(spark, str(tmp_path / "keyed"), schema)
    journal = StoredTable(spark, str(tmp_path / "journal"), schema)
    for batch_id, changes in enumerate(
        [{1: "a", 2: "a"}, {2: "b", 3: "b"}, {3: "c"}, {1: "d"}]
    ):
        rows = make_df(spark, schema, changes.items())
        keyed.amend(rows, ["id"])
        state.append_idempotent(journal, rows, batch_id)
        expected |= changes
        folders.append(len(keyed.folders))
        assert_same_rows(keyed.read(), expected.items())
        assert_same_rows(keyed.look_up(rows, ["id"]), changes.items())
    assert folders == [1, 2, 3, 1]
    assert journal.read().count() == 6 and len(journal.folders) == 2

    first_merge = journal.folders[0]
    for batch_id in range(4, 9):
        assert journal.folders[0] == first_merge
        state.append_idempotent(journal, rows, batch_id)
    assert journal.read().count() == 11 and len(journal.folders) == 1
