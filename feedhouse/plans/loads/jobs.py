"""Jobs that load staged files into raw tables: single feeds, full runs, dry runs and backfills."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.frames import create_empty_df, create_local_df, union_all
from feedhouse.functions.clock import LOAD_INTERVAL, moment
from feedhouse.ingest.backfill import backfill
from feedhouse.ingest.destination import add_tracking
from feedhouse.ingest.load_log import LoadLog
from feedhouse.ingest.loader import run_feeds, create_scheduled_loader
from feedhouse.ingest.loads import Load, full_load_provider
from feedhouse.ingest.preview import preview_feeds
from feedhouse.ingest.registry import FeedRegistry
from feedhouse.models import raw_tables, region
from feedhouse.models.changes import UPSERT_KEYS, upsert_changes
from feedhouse.models.raw_tables import RawTable
from feedhouse.models.refresh import refresh_models
from feedhouse.operators.conform import cast_to_schema
from feedhouse.operators.tracking import TRACKING_COLUMNS, Mode, with_tracking
from feedhouse.plans import common
from feedhouse.plans.common import RUN_AT
from feedhouse.sources.feeds import Feed
from feedhouse.sources.routing import FeedRouter
from feedhouse.storage.warehouse import RAW, Warehouse

# Backfills run in two passes; the first ends at this timestamp.
BACKFILL_SPLIT_AT = datetime(1998, 1, 5)

_UNREPORTED_LOG_COLUMNS = ("warehouse", "schedule", "load_start_time", "load_end_time")


def load_full(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the customer files as FULL: overwrite and close changed rows, insert new keys."""
    return _load(
        Warehouse.sandbox(spark, snapshot), snapshot, raw_tables.CUSTOMER, Mode.FULL
    )


def load_incremental(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the order files in INCREMENTAL mode: update current rows only, insert new keys."""
    return _load(
        Warehouse.sandbox(spark, snapshot),
        snapshot,
        raw_tables.ORDERS,
        Mode.INCREMENTAL,
    )


def load_bulk(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the partsupp files in BULK mode: expire matching current rows, insert new keys."""
    return _load(
        Warehouse.sandbox(spark, snapshot), snapshot, raw_tables.PARTSUPP, Mode.BULK
    )


def load_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the line item files in APPEND mode: append all records, or none if any is invalid."""
    return _load(
        Warehouse.sandbox(spark, snapshot), snapshot, raw_tables.LINEITEM, Mode.APPEND
    )


def load_scd2_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the supplier files as SCD Type 2: expire changed versions and insert new ones."""
    return _load(
        Warehouse.sandbox(spark, snapshot), snapshot, raw_tables.SUPPLIER, Mode.HISTORY
    )


def load_untracked_destination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Add tracking columns to the part table, then load the part files in FULL mode."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    add_tracking(warehouse.table(RAW, "part"))
    return _load(warehouse, snapshot, raw_tables.PART, Mode.FULL)


def load_new_destination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the initial load of the parcel scans, creating their table from the column mapping."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    return _load(warehouse, snapshot, raw_tables.PARCEL_SCANS, Mode.INCREMENTAL)


def ingest_active_feeds(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load every active feed and return the log rows for the run."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    log_df = _run(warehouse, snapshot, FeedRegistry(warehouse).scheduled_feeds())
    return log_df.drop(*_UNREPORTED_LOG_COLUMNS)


def empty_batch_guard(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the active, correctly configured feeds that have no valid records and return their log rows.

    INCREMENTAL and BULK loads fail on an empty batch, while FULL loads continue.
    """
    warehouse = Warehouse.sandbox(spark, snapshot)
    valid_feeds = [
        feed
        for feed in FeedRegistry(warehouse).scheduled_feeds()
        if feed.problem is None
    ]
    valid_df = (
        FeedRouter(valid_feeds)
        .check(common.archive(spark, snapshot).table())
        .filter("good")
    )
    nonempty_feed_ids = {
        feed_id
        for (feed_id,) in valid_df.select("data_ingestion_id").distinct().collect()
    }
    log_df = _run(
        warehouse,
        snapshot,
        [feed for feed in valid_feeds if feed.id not in nonempty_feed_ids],
    )
    return log_df.drop(*_UNREPORTED_LOG_COLUMNS)


def load_audit_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load every active feed and return the entire load log."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    _run(warehouse, snapshot, FeedRegistry(warehouse).scheduled_feeds())
    return LoadLog(warehouse).rows()


def files_to_region_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the five sales tables, rebuild the regional base table and read the report view."""
    warehouse = Warehouse.sandbox(spark, snapshot, views=True)
    _load_tables(
        warehouse,
        snapshot,
        _get_feeds_for_tables(warehouse, region.SalesTables._fields),
    )
    region.refresh_region_base(warehouse)
    return spark.table(region.publish_region_report(warehouse))


def refresh_models_after_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the upserted models, run the loader and list the model rows its changes insert or update.

    The region, nation and part feeds are loaded in HISTORY mode unless they use APPEND.
    """
    warehouse = Warehouse.sandbox(spark, snapshot)
    refresh_models(warehouse, [common.EARLIER, common.LATER], UPSERT_KEYS)
    lookup_feeds = [
        feed
        for feed in _get_feeds_for_tables(warehouse, ["region", "nation", "part"])
        if feed.mode is not Mode.APPEND
    ]
    feeds = FeedRegistry(warehouse).scheduled_feeds()
    _load_tables(
        warehouse,
        snapshot,
        [
            feed.loaded_as(Mode.HISTORY) if feed in lookup_feeds else feed
            for feed in feeds
        ],
    )

    def format_changes(model: str, changes_df: DataFrame) -> DataFrame:
        first_key, second_key, *_ = *UPSERT_KEYS[model], "NULL"
        key_exprs = (
            f"bigint({first_key}) AS key_value",
            f"bigint({second_key}) AS second_key",
        )
        return changes_df.selectExpr(
            f"'{model}' AS model", *key_exprs, "change", "changed_columns"
        )

    return union_all(
        starmap(
            format_changes, upsert_changes(warehouse, RUN_AT, keyless=False).items()
        )
    )


def ingest_scheduled_reruns(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the loader twice, ten minutes apart, to show how reprocessing every file affects the tables."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    stage = common.restore_feed_files(
        spark, snapshot, FeedRegistry(warehouse).scheduled_feeds()
    )
    rows = [
        (
            run_at,
            result.load.feed.id,
            result.status,
            result.source_count,
            result.destination_count,
            result.current_count,
        )
        for run_at in (RUN_AT, RUN_AT + LOAD_INTERVAL)
        for result in run_feeds(warehouse, stage, run_at)
    ]
    schema = """run_at timestamp_ntz, data_ingestion_id bigint, load_status string,
        source_count bigint, destination_count bigint, current_rows bigint"""
    return create_local_df(spark, rows, schema)


def ingest_resume_after_stop(spark: SparkSession, snapshot: str) -> DataFrame:
    """Simulate crash recovery: interrupt a run, restart it and summarize each table.

    The run stops after an APPEND load is written but before it is logged. This is the worst case,
    since repeating the load would duplicate its rows.
    """
    warehouse = Warehouse.sandbox(spark, snapshot)
    feeds = FeedRegistry(warehouse).scheduled_feeds()
    last_id = LoadLog(warehouse).highest_id()
    stage = common.restore_feed_files(spark, snapshot, feeds)

    loads = [Load.timed(feed, RUN_AT) for feed in feeds]
    interrupted_loader = create_scheduled_loader(warehouse)
    for load_count, feed in enumerate(feeds, 1):
        if feed.mode is Mode.APPEND:
            *_, append_result = interrupted_loader.apply(
                loads[:load_count], full_load_provider(stage.records)
            )
            if append_result.error is None:
                break

    reopened_warehouse = warehouse.reopened()
    run_feeds(reopened_warehouse, stage, RUN_AT)
    successful_loads_df = (
        LoadLog(reopened_warehouse)
        .rows(after=last_id)
        .filter("load_status = 'SUCCESS'")
    )
    load_counts = Counter(
        row.destination.upper()
        for row in successful_loads_df.select("destination").collect()
    )
    return _summarize_tables(reopened_warehouse, load_counts)


def load_dry_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the rows that each active feed would insert and update, without writing anything."""
    warehouse = Warehouse.sandbox(spark, snapshot)
    feeds = FeedRegistry(warehouse).scheduled_feeds()
    return preview_feeds(warehouse, common.archive(spark, snapshot), feeds)


def backfill_full_loads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill the customer table by replaying the FULL load that would have run after each day."""
    return _backfill(spark, snapshot, raw_tables.CUSTOMER, Mode.FULL, reread=True)


def backfill_history_loads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill the orders table day by day as SCD Type 2, creating a version for each change."""
    return _backfill(spark, snapshot, raw_tables.ORDERS, Mode.HISTORY, reread=False)


def _load(
    warehouse: Warehouse, snapshot: str, table: RawTable, mode: Mode
) -> DataFrame:
    """Load the feed for `table` from its CSV files and return the resulting table."""
    spark = warehouse.spark
    feed = common.configure_feed_for_table(spark, snapshot, table, mode)
    if feed:
        _load_tables(warehouse, snapshot, [feed])
    target_table = warehouse.table(RAW, table.name)
    if not target_table.exists() or set(table.schema.names) - set(
        target_table.schema.names
    ):
        return with_tracking(create_empty_df(spark, table.schema))
    return cast_to_schema(target_table.read(), table.schema, keep=TRACKING_COLUMNS)


def _load_tables(warehouse: Warehouse, snapshot: str, feeds: Sequence[Feed]) -> None:
    """Load `feeds` from their CSV files. Raise on an outage, since the tables alone would not show it."""
    stage = common.restore_feed_files(warehouse.spark, snapshot, feeds)
    run_feeds(warehouse, stage, RUN_AT, feeds, stop_on_outage=True)


def _run(warehouse: Warehouse, snapshot: str, feeds: Sequence[Feed]) -> DataFrame:
    """Load `feeds` from their CSV files and return the new log rows."""
    log = LoadLog(warehouse)
    last_id = log.highest_id()
    run_feeds(
        warehouse,
        common.restore_feed_files(warehouse.spark, snapshot, feeds),
        RUN_AT,
        feeds,
    )
    return log.rows(after=last_id)


def _get_feeds_for_tables(
    warehouse: Warehouse, table_names: Sequence[str]
) -> list[Feed]:
    paths = {f"{RAW}.{name}" for name in table_names}
    feeds = FeedRegistry(warehouse).scheduled_feeds()
    return [feed for feed in feeds if (feed.destination_path or "").lower() in paths]


def _backfill(
    spark: SparkSession, snapshot: str, table: RawTable, mode: Mode, reread: bool
) -> DataFrame:
    warehouse = Warehouse.sandbox(spark, snapshot)
    stage = common.archive(spark, snapshot)
    feed = common.configure_feed_for_table(spark, snapshot, table, mode)
    if feed:
        backfill(warehouse, stage, feed, reread=reread, until=BACKFILL_SPLIT_AT)
        backfill(warehouse.reopened(), stage, feed, reread=reread)
    return warehouse.raw(table.name)


def _summarize_tables(warehouse: Warehouse, load_counts: Counter[str]) -> DataFrame:
    count_exprs = [
        F.count("*").alias("total_rows"),
        F.count_if("current_flag").alias("current_rows"),
        F.count_if(F.col("start_date") == moment(RUN_AT)).alias("inserted_rows"),
        F.count_if(F.col("end_date") == moment(RUN_AT)).alias("closed_rows"),
    ]
    summary_dfs = [
        warehouse.destination(path)
        .read()
        .select(
            F.lit(path).alias("destination"),
            *count_exprs,
            F.lit(load_count).alias("logged_loads"),
        )
        for path, load_count in load_counts.items()
    ]
    schema = """destination string, total_rows bigint, current_rows bigint, inserted_rows bigint,
        closed_rows bigint, logged_loads bigint"""
    return union_all([create_empty_df(warehouse.spark, schema), *summary_dfs])
