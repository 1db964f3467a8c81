"""Jobs that replay a snapshot through the streaming queries, stopping and restarting once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedhouse.frames import create_empty_df
from feedhouse.ingest.load_log import LoadLog
from feedhouse.models.raw_tables import CUSTOMER, LINEITEM, ORDERS, PARTSUPP, RawTable
from feedhouse.operators.dedup import FILE_PATH, MODIFIED_AT
from feedhouse.operators.tracking import LoadPeriod, Mode, with_tracking
from feedhouse.plans import common
from feedhouse.plans.common import EARLIER, LATER
from feedhouse.scratch import new_scratch_path
from feedhouse.sources.archive import ArchiveStage
from feedhouse.sources.records import get_valid_rows
from feedhouse.sources.restore import RestoredStage
from feedhouse.sources.stages import in_files_of
from feedhouse.storage.warehouse import BASE, RAW, REPORTING, Warehouse
from feedhouse.streaming import deliveries, loading, orders, region
from feedhouse.streaming.replay import (
    Inbox,
    split_at_median_arrival,
    replay,
    replay_arrivals,
)


def stream_ingest_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge the order files into their table as they arrive, in INCREMENTAL mode."""
    return _stream_feed_files(spark, snapshot, ORDERS, Mode.INCREMENTAL)


def stream_append_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Append each line item file to its table exactly once as it arrives."""
    return _stream_feed_files(spark, snapshot, LINEITEM, Mode.APPEND)


def stream_ingest_all_feeds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the streaming loader for all feeds and return one log row per interval and attempted feed."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    records_df = common.archive(spark, snapshot).table()
    inbox = Inbox(records_df)
    last_id = LoadLog(warehouse).highest_id()
    stage = ArchiveStage(spark, inbox.folder)

    def start_query(**timing_options) -> StreamingQuery:
        return loading.follow_all_feeds(warehouse.reopened(), stage, **timing_options)

    replay_arrivals(records_df, inbox.deliver, start_query)
    columns = [
        "data_ingestion_id",
        "load_type",
        "load_status",
        "source_count",
        "destination_count",
    ]
    return (
        LoadLog(warehouse)
        .rows(after=last_id)
        .selectExpr("load_start_time AS run_at", *columns)
    )


def stream_upsert_newest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the latest record per partsupp key from an out-of-order stream (newer files first)."""
    latest_df = _stream_into_table(
        spark, snapshot, PARTSUPP, "newest_offers", deliveries.keep_newest
    )
    result_df = (
        common.create_empty_staged_df(spark, PARTSUPP)
        if latest_df is None
        else latest_df
    )
    return result_df.withColumnsRenamed(
        {MODIFIED_AT: "modified_at", FILE_PATH: "file_path"}
    )


def stream_scd2_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build SCD Type 2 customer history from an out-of-order stream (newer files first)."""
    history_df = _stream_into_table(
        spark, snapshot, CUSTOMER, "customer_history", deliveries.keep_history
    )
    return (
        with_tracking(create_empty_df(spark, CUSTOMER.ddl))
        if history_df is None
        else history_df
    )


def stream_arrival_monitor(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count incoming files, valid records and invalid records per feed and ten-minute window."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    records_df = common.archive(spark, snapshot).table()
    inbox = Inbox(records_df)
    feeds = common.all_feeds(spark, snapshot)

    def start_query() -> StreamingQuery:
        return deliveries.monitor_arrivals(
            warehouse.reopened(), inbox.stream(), feeds, every=None
        )

    replay(
        [batch.rows for batch in split_at_median_arrival(records_df)],
        inbox.deliver,
        start_query,
    )
    return warehouse.table(REPORTING, "arrivals").read()


def stream_orders_enriched(spark: SparkSession, snapshot: str) -> DataFrame:
    """Enrich incoming orders with customer, nation and region, and append them to a fact table."""
    warehouse = _stream_raw_orders(spark, snapshot, orders.enrich_orders)
    return warehouse.table(BASE, orders.ENRICHED_ORDERS).read()


def stream_customer_total_orders(spark: SparkSession, snapshot: str) -> DataFrame:
    """Update the 1992 customer totals as orders and their corrections arrive."""
    return orders.read_customer_totals(
        _stream_raw_orders(spark, snapshot, orders.keep_customer_totals)
    )


def stream_region_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain the regional report from the order and line item streams."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    orders_df = warehouse.raw("orders")
    lineitem_df = warehouse.raw("lineitem")
    orders_inbox = Inbox(orders_df.select(*region.ORDER_COLUMNS))
    lineitem_inbox = Inbox(lineitem_df.select(*region.LINE_COLUMNS))

    def write_input_batch(period: LoadPeriod) -> None:
        orders_inbox.deliver(period.rows_of(orders_df))
        lineitem_inbox.deliver(period.rows_of(lineitem_df))

    def start_query() -> StreamingQuery:
        streams = orders_inbox.stream(), lineitem_inbox.stream()
        return region.maintain_region_report(warehouse.reopened(), *streams, every=None)

    replay([EARLIER, LATER], write_input_batch, start_query)
    return warehouse.table(REPORTING, region.LIVE_REPORT).read()


def _stream_feed_files(
    spark: SparkSession, snapshot: str, table: RawTable, mode: Mode
) -> DataFrame:
    """Stream the CSV files of the table's feed in arrival order and return the resulting table."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    feed = common.configure_feed_for_table(spark, snapshot, table, mode)
    if feed and feed.readable:
        records_df = common.archive(spark, snapshot).table().filter(in_files_of(feed))
        stage = RestoredStage(spark, new_scratch_path(spark, "stage"))
        replay_arrivals(
            records_df,
            lambda batch_df: stage.restore(batch_df, [feed]),
            lambda **timing_options: loading.follow_feed(
                warehouse.reopened(), stage, feed, **timing_options
            ),
        )
    return warehouse.raw(table.name)


def _stream_into_table(
    spark: SparkSession,
    snapshot: str,
    table: RawTable,
    target_name: str,
    query_factory: Callable[..., StreamingQuery],
) -> DataFrame | None:
    """Stream the valid records of the table's feed, later half first, into the new table `target_name`."""
    feed = common.find_readable_feed(spark, snapshot, table)
    if feed is None:
        return None
    warehouse = Warehouse.sandbox(spark, snapshot)
    records_df = common.archive(spark, snapshot).table().filter(in_files_of(feed))
    inbox = Inbox(records_df)

    def start_query() -> StreamingQuery:
        valid_df = get_valid_rows(ArchiveStage(spark, inbox.folder).stream(feed), feed)
        typed_df = common.cast_to_table_schema(valid_df, table)
        return query_factory(
            warehouse.reopened(), target_name, typed_df, table.keys, every=None
        )

    replay(
        [batch.rows for batch in reversed(split_at_median_arrival(records_df))],
        inbox.deliver,
        start_query,
    )
    return warehouse.table(RAW, target_name).read()


def _stream_raw_orders(
    spark: SparkSession, snapshot: str, query_factory: Callable[..., StreamingQuery]
) -> Warehouse:
    """Stream the raw orders, earlier loads first, through the query that `query_factory` starts."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    orders_df = warehouse.raw("orders")
    inbox = Inbox(orders_df)
    replay(
        [EARLIER.rows_of(orders_df), LATER.rows_of(orders_df)],
        inbox.deliver,
        lambda: query_factory(warehouse.reopened(), inbox.stream(), every=None),
    )
    return warehouse
