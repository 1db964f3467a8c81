"""Tests for streaming queries: replay after a crash, late-arriving data and configuration changes."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from feedhouse.frames import create_local_df
from feedhouse.ingest.load_log import LoadLog
from feedhouse.ingest.registry import FeedRegistry
from feedhouse.models import raw_tables
from feedhouse.operators.tracking import Mode
from feedhouse.sources.archive import ARCHIVE_SCHEMA
from feedhouse.sources.records import get_valid_rows
from feedhouse.storage import updates
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import BASE, RAW, REPORTING, STAGING
from feedhouse.streaming import deliveries, loading, orders, region
from feedhouse.streaming.loading import (
    follow_all_feeds,
    follow_feed,
    retry_unreadable_loads,
)
from feedhouse.streaming.replay import Inbox
from feedhouse.streaming.runner import await_fresh_batch
from tests.feeds import (
    COLUMNS,
    GZIP_FORMAT,
    QUOTED_FORMAT,
    T0,
    T1,
    T2,
    T3,
    deliver,
    make_feed,
)
from tests.support import to_multiset, create_raw_df, unreadable

DATE_IN_1992 = date(1992, 5, 5)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a function that crashes a query right after it commits to each given table, then runs it to completion."""
    original_publish = Table.publish

    def run_with_crashes(start_query, *table_names: str) -> None:
        for name in table_names:

            def publish_and_crash(table, *args, name=name, **kwargs):
                original_publish(table, *args, **kwargs)
                if table.folder.endswith(f"/{name}") and table.has_files():
                    raise OSError("crash for the test")
                return table

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash for"
            ):
                patch.setattr(Table, "publish", publish_and_crash)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_crashes


@pytest.fixture
def shop(spark, warehouse):
    """Return a warehouse with one region, two nations and one customer per nation. Customer 2 has a null name."""
    rows_by_table = {
        raw_tables.REGION: [{"r_regionkey": 1, "r_name": "R"}],
        raw_tables.NATION: [
            {"n_nationkey": k, "n_name": f"N{k}", "n_regionkey": 1} for k in (1, 2)
        ],
        raw_tables.CUSTOMER: [
            {"c_custkey": 1, "c_name": "C", "c_nationkey": 1},
            {"c_custkey": 2, "c_nationkey": 2},
        ],
    }
    for table, rows in rows_by_table.items():
        warehouse.table(RAW, table.name).replace(create_raw_df(spark, table, rows))
    return warehouse


def make_order(
    order_key: int, customer_key: int, price: int | None, loaded_at=T0
) -> dict:
    values = {
        "o_totalprice": price and Decimal(price),
        "o_orderdate": DATE_IN_1992,
        "start_date": loaded_at,
    }
    return {"o_orderkey": order_key, "o_custkey": customer_key, **values}


def test_replayed_load_is_applied_and_logged_exactly_once(
    warehouse, stage, landing, crash_after
):
    def start_query():
        return follow_feed(
            warehouse.reopened(), stage, make_feed(1, Mode.APPEND), every=None
        )

    deliver(landing, "feed1/a.csv", "1,a\n", T0)
    crash_after(start_query, "t1", "load_log")
    deliver(landing, "feed1/a_again.csv", "1,a\n", T1)
    start_query().awaitTermination()
    assert to_multiset(warehouse.raw("t1")) == to_multiset(
        (1, "a", True, t + timedelta(minutes=10), None) for t in (T0, T1)
    )
    assert to_multiset(
        LoadLog(warehouse).rows().select("destination_count")
    ) == to_multiset([(1,), (2,)])


@pytest.mark.parametrize("mode", [Mode.INCREMENTAL, Mode.BULK, Mode.APPEND])
def test_restart_within_load_interval_produces_single_load(
    warehouse, stage, landing, mode
):
    def run_loader_at(minute: int) -> None:
        now = T0 + timedelta(minutes=minute)
        follow_feed(
            warehouse.reopened(), stage, make_feed(1, mode), None, clock=lambda: now
        ).awaitTermination()

    deliver(landing, "feed1/a.csv", "1,a\n", T0 + timedelta(minutes=1))
    run_loader_at(3)
    deliver(landing, "feed1/_hidden.csv", "1,b\n", T0 + timedelta(minutes=5))
    run_loader_at(10)
    values = "ab" if mode is Mode.APPEND else "b"
    assert to_multiset(warehouse.raw("t1")) == to_multiset(
        (1, value, True, T0 + timedelta(minutes=10), None) for value in values
    )
    assert to_multiset(LoadLog(warehouse).rows().select("source_count")) == to_multiset(
        [(2,)]
    )


@pytest.mark.parametrize(
    ("loads_per_write", "follows_all"), [(1, True), (2, False), (144, True)]
)
def test_corrupt_and_missing_files_fail_only_their_loads_and_can_be_retried(
    warehouse, stage, landing, monkeypatch, loads_per_write, follows_all
):
    monkeypatch.setattr(loading, "LOADS_PER_WRITE", 3)
    registry = FeedRegistry(warehouse)
    location = {"stage_name": "IN", "source_path": "", "destination": "RAW.T"}
    registry.add(
        "f", file_format=GZIP_FORMAT, columns=COLUMNS, load_type="APPEND", **location
    )
    selected_feeds = [] if follows_all else registry.feeds()

    def run_loader_at(now) -> None:
        start_query = follow_all_feeds if follows_all else follow_feed
        options = {"clock": lambda: now, "loads_per_write": loads_per_write}
        start_query(
            warehouse.reopened(), stage, *selected_feeds, None, **options
        ).awaitTermination()

    def retry_loads() -> list[str]:
        return [
            result.status
            for result in retry_unreadable_loads(
                warehouse.reopened(), stage, *selected_feeds
            )
        ]

    for arrived_at in (T0, T1, T2, T3):
        deliver(
            landing,
            f"{arrived_at.day}.gz",
            f"{arrived_at.day},a\n",
            arrived_at,
            cut=arrived_at == T1,
        )
    run_loader_at(T0)
    (landing / "3.gz").unlink()
    run_loader_at(T3 + timedelta(hours=1))
    errors = [row.error_message for row in sorted(LoadLog(warehouse).rows().collect())]
    assert errors == [
        None,
        "The file 2.gz is damaged or gone.",
        "The file 3.gz is damaged or gone.",
        None,
    ]

    deliver(landing, "2.gz", "2,a\n", T3)
    assert retry_loads() == ["SUCCESS", "FAILED"]
    deliver(landing, "3.gz", "3,a\n", T3)
    assert (retry_loads(), retry_loads()) == (["SUCCESS"], [])
    assert to_multiset(
        warehouse.raw("t").selectExpr("k", "day(start_date)")
    ) == to_multiset((day, day) for day in (1, 2, 3, 4))


def test_feeds_can_be_added_paused_and_remapped_while_the_loader_runs(
    warehouse, stage, landing
):
    registry = FeedRegistry(warehouse.reopened())
    feed_config = {
        "stage_name": "IN",
        "source_path": "in/",
        "file_format": QUOTED_FORMAT,
        "load_type": "APPEND",
    }

    def add_feed(name: str) -> int:
        return registry.add(
            name, destination=f"RAW.{name}", columns=COLUMNS, **feed_config
        )

    def ingest_file(text: str, arrived_at) -> None:
        deliver(landing, f"in/{arrived_at.day}.csv", text, arrived_at)
        await_fresh_batch(query)

    paused_id = add_feed("paused")
    remapped_id = add_feed("remapped")
    query = follow_all_feeds(warehouse, stage, every=timedelta(seconds=0.2))
    try:
        ingest_file("1,a\n", T0)
        registry.set_active(paused_id, False)
        add_feed("added")
        ingest_file("2,b\n", T1)
        assert warehouse.raw("paused").count() == 1
        registry.set_active(paused_id, True)
        registry.remap(remapped_id, {**COLUMNS, "v": "STRING"})
        ingest_file("3,longer than five\n", T2)
    finally:
        query.stop()
    table_names = warehouse.table_names(RAW)
    keys_by_table = {
        name: sorted(row.k for row in warehouse.raw(name).collect())
        for name in table_names
    }
    assert keys_by_table == {"paused": [1, 2], "added": [1, 2], "remapped": [1, 2, 3]}


def test_late_arriving_file_splits_scd2_version(warehouse, stage, landing, crash_after):
    feed = make_feed()
    last_arrival = T2 + timedelta(days=30)

    def start_query():
        return deliveries.keep_history(
            warehouse, "h", get_valid_rows(stage.stream(feed), feed), ["k"], None
        )

    deliver(landing, "feed1/first.csv", "1,a\n2,z\n,n\n", T0)
    deliver(landing, "feed1/third.csv", "1,a\n", last_arrival)
    start_query().awaitTermination()
    deliver(landing, "feed1/second.csv", "1,b\n", T1)
    crash_after(start_query, "h_deliveries")
    closed_versions = [(1, "a", False, T0, T1), (1, "b", False, T1, last_arrival)]
    current_versions = [(1, "a", True, last_arrival, None), (2, "z", True, T0, None)]
    assert to_multiset(warehouse.raw("h")) == to_multiset(
        closed_versions + current_versions
    )


def test_file_spanning_two_batches_is_counted_once(spark, warehouse, crash_after):
    first_batch_df, second_batch_df = (
        create_local_df(spark, [("feed1/a.csv", "IN", T0, *record)], ARCHIVE_SCHEMA)
        for record in [(1, "1,a"), (2, "bad")]
    )
    inbox = Inbox(first_batch_df)

    def start_query():
        return deliveries.monitor_arrivals(
            warehouse, inbox.stream(), [make_feed()], every=None
        )

    inbox.deliver(first_batch_df)
    start_query().awaitTermination()
    inbox.deliver(second_batch_df)
    crash_after(start_query, "arrived_files")
    assert to_multiset(warehouse.table(REPORTING, "arrivals").read()) == to_multiset(
        [(1, T0, 1, 1, 1)]
    )


def test_replayed_order_batch_is_appended_exactly_once(spark, shop, crash_after):
    orders_df = create_raw_df(
        spark,
        raw_tables.ORDERS,
        [make_order(1, 1, 5), make_order(1, 1, 5), make_order(2, 9, 5)],
    )
    inbox = Inbox(orders_df)
    inbox.deliver(orders_df)
    crash_after(
        lambda: orders.enrich_orders(shop, inbox.stream(), every=None),
        orders.ENRICHED_ORDERS,
    )
    fact_df = shop.table(BASE, orders.ENRICHED_ORDERS).read()
    assert to_multiset(
        fact_df.select("o_orderkey", "c_name", "nation_name")
    ) == to_multiset([(1, "C", "N1")] * 2)


def test_order_update_retracts_previous_version_from_customer_totals(
    spark, shop, crash_after
):
    first_batch_df = create_raw_df(
        spark, raw_tables.ORDERS, [make_order(1, 1, 5, T1), make_order(2, 1, None, T1)]
    )
    inbox = Inbox(first_batch_df)

    def start_query():
        return orders.keep_customer_totals(shop, inbox.stream(), every=None)

    inbox.deliver(first_batch_df)
    start_query().awaitTermination()
    inbox.deliver(
        create_raw_df(
            spark, raw_tables.ORDERS, [make_order(1, 2, 7, T2), make_order(2, 2, 9, T0)]
        )
    )
    crash_after(start_query, orders.CUSTOMER_TOTALS, "counted_orders")
    assert to_multiset(orders.read_customer_totals(shop)) == to_multiset(
        [(1, 1, None), (2, 1, 7)]
    )


def test_single_key_batch_prunes_state_files_after_many_batches(
    spark, shop, small_ranges, monkeypatch
):
    monkeypatch.setattr(updates, "_FOLDERS_BEFORE_FOLDING", 2)
    inbox = Inbox(create_raw_df(spark, raw_tables.ORDERS, []))
    state_table = shop.table(STAGING, "counted_orders")

    def ingest_orders(keys: range, price: int) -> None:
        rows = [make_order(key, 1, price, T0 + timedelta(days=price)) for key in keys]
        inbox.deliver(create_raw_df(spark, raw_tables.ORDERS, rows))
        orders.keep_customer_totals(shop, inbox.stream(), every=None).awaitTermination()

    for price in range(1, 6):
        ingest_orders(range(2000), price)
    assert state_table.read().count() <= 2 * 2000
    with unreadable(state_table.read().filter("o_orderkey > 400")):
        ingest_orders(range(1), 105)
    assert to_multiset(orders.read_customer_totals(shop)) == to_multiset(
        [(1, 2000, 5 * 2000 + 100)]
    )


def test_orders_and_line_items_join_exactly_once_regardless_of_arrival_order(
    spark, shop, crash_after
):
    def create_lineitem_df(*order_keys: int):
        rows = [{"l_orderkey": key, "l_quantity": Decimal(1)} for key in order_keys]
        return create_raw_df(spark, raw_tables.LINEITEM, rows)

    first_batch_df = create_raw_df(
        spark,
        raw_tables.ORDERS,
        [make_order(1, 1, 10), make_order(2, 1, 20), make_order(4, 1, 80)],
    )
    order_inbox = Inbox(first_batch_df)
    lineitem_inbox = Inbox(create_lineitem_df())

    def start_query():
        return region.maintain_region_report(
            shop, order_inbox.stream(), lineitem_inbox.stream(), every=None
        )

    order_inbox.deliver(first_batch_df)
    lineitem_inbox.deliver(create_lineitem_df(1, 3))
    start_query().awaitTermination()
    order_inbox.deliver(create_raw_df(spark, raw_tables.ORDERS, [make_order(3, 2, 40)]))
    lineitem_inbox.deliver(create_lineitem_df(1, 2))
    crash_after(start_query, region.LIVE_REPORT, "reported_names", "reported_orders")
    report_df = shop.table(REPORTING, region.LIVE_REPORT).read()
    assert to_multiset(report_df) == to_multiset(
        [("R", "N1", 1, 2, 30, 3, None), ("R", "N2", 0, 1, 40, 1, None)]
    )
