"""Jobs that query staged CSV files in place or copy them into typed staging tables."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.frames import create_empty_df, union_all
from feedhouse.functions.clock import moment
from feedhouse.ingest.loads import full_load_provider
from feedhouse.ingest.staging import copy_to_staging, get_staging_table
from feedhouse.models.raw_tables import (
    CUSTOMER,
    LINEITEM,
    ORDERS,
    PART,
    PARTSUPP,
    SUPPLIER,
    RawTable,
)
from feedhouse.operators.conform import cast_to_schema
from feedhouse.operators.dedup import FILE_PATH, MODIFIED_AT
from feedhouse.operators.load_merge import LOAD_AT
from feedhouse.parallel import parallel_map
from feedhouse.plans import common
from feedhouse.sources.feeds import Feed
from feedhouse.sources.formats import CsvFormat
from feedhouse.sources.records import bind_columns, parse_well_formed_records
from feedhouse.sources.stages import in_files_of
from feedhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

FORCED_RELOADS = (datetime(1998, 1, 3), datetime(1998, 1, 5), datetime(1998, 1, 7))


def csv_scan_all_formats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse every readable feed's files in its configured format and return each record's fields."""
    return _scan_formats(spark, snapshot, lambda _: True)


def csv_gzip_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the files of every gzip-compressed feed and return each record's fields."""
    return _scan_formats(spark, snapshot, lambda file_format: file_format.gzip)


def stage_positional_select(spark: SparkSession, snapshot: str) -> DataFrame:
    """Query the customer files in place, mapping fields to column names by position."""
    return _read_fields_as_text(spark, snapshot, CUSTOMER)


def csv_delimited_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Query the part files, splitting on the delimiter and treating quotes as literal text."""
    return _read_fields_as_text(spark, snapshot, PART)


def csv_quoted_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Query the supplier files, whose quoted fields contain delimiters, quotes and newlines."""
    return _read_fields_as_text(spark, snapshot, SUPPLIER)


def csv_header_skip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the well-formed records in each order file, excluding the header."""
    records_df = _read_fields_as_text(spark, snapshot, ORDERS)
    counts_df = records_df.groupBy("file_path").agg(F.count("*").alias("records"))
    return _fill_missing_file_counts(spark, snapshot, ORDERS, counts_df)


def csv_empty_as_null(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the empty (null) fields in the line item files, per file and column."""
    records_df = _read_fields_as_text(spark, snapshot, LINEITEM)
    columns = LINEITEM.schema.names
    counts_df = records_df.groupBy("file_path").agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in columns)
    )
    return _fill_missing_file_counts(spark, snapshot, LINEITEM, counts_df).unpivot(
        "file_path", columns, "column_name", "null_fields"
    )


def copy_skip_bad_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Copy the order files into a typed staging table, skipping invalid records."""
    feed = common.find_readable_feed(spark, snapshot, ORDERS)
    staged_df = common.create_empty_staged_df(spark, ORDERS)
    if feed:
        warehouse = Warehouse.sandbox(spark, snapshot)
        record_provider = full_load_provider(
            common.restore_feed_files(spark, snapshot, [feed]).records
        )
        counts = copy_to_staging(warehouse, feed, [common.RUN_AT], record_provider)[
            common.RUN_AT
        ]
        logger.info("Staged %d order records and skipped %d.", counts.good, counts.bad)
        staged_df = common.cast_to_table_schema(
            get_staging_table(warehouse, feed).read(), ORDERS
        )
    return staged_df.selectExpr(f"{FILE_PATH} AS file_path", *ORDERS.schema.names)


def staging_accumulate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Copy the partsupp files into a staging table in three runs, without truncating between them."""
    feed = common.find_readable_feed(spark, snapshot, PARTSUPP)
    staged_df = common.create_empty_staged_df(spark, PARTSUPP).withColumn(
        LOAD_AT, moment(common.RUN_AT)
    )
    if feed:
        warehouse = Warehouse.sandbox(spark, snapshot)
        record_provider = full_load_provider(common.archive(spark, snapshot).records)

        def get_records_before_load(
            feed: Feed, load_times: Sequence[datetime]
        ) -> DataFrame:
            return record_provider(feed, load_times).filter(
                f"{MODIFIED_AT} < {LOAD_AT}"
            )

        for run_at in FORCED_RELOADS:
            copy_to_staging(
                warehouse, feed, [run_at], get_records_before_load, retain=True
            )
        staged_df = get_staging_table(warehouse, feed).read()
    return cast_to_schema(
        staged_df, PARTSUPP.schema, keep=[LOAD_AT, FILE_PATH]
    ).selectExpr(
        f"{LOAD_AT} AS run_at", f"{FILE_PATH} AS file_path", *PARTSUPP.schema.names
    )


def _scan_formats(
    spark: SparkSession, snapshot: str, format_filter: Callable[[CsvFormat], bool]
) -> DataFrame:
    feeds = [
        f
        for f in common.all_feeds(spark, snapshot)
        if f.readable and format_filter(f.format)
    ]
    stage = common.restore_feed_files(spark, snapshot, feeds)

    def scan_feed(feed: Feed) -> DataFrame:
        return parse_well_formed_records(stage.records(feed), feed).selectExpr(
            f"{feed.id}L AS data_ingestion_id", f"{FILE_PATH} AS file_path", "fields"
        )

    empty_df = create_empty_df(
        spark, "data_ingestion_id bigint, file_path string, fields array<string>"
    )
    return union_all([empty_df, *parallel_map(spark, scan_feed, feeds)])


def _fill_missing_file_counts(
    spark: SparkSession, snapshot: str, table: RawTable, counts_df: DataFrame
) -> DataFrame:
    """Add zero counts for the feed's files that have no well-formed records."""
    feed = common.find_readable_feed(spark, snapshot, table)
    if feed is None:
        return counts_df
    files_df = (
        common.archive(spark, snapshot)
        .table()
        .filter(in_files_of(feed))
        .select("file_path")
        .distinct()
    )
    return files_df.join(counts_df, "file_path", "left").fillna(0)


def _read_fields_as_text(
    spark: SparkSession, snapshot: str, table: RawTable
) -> DataFrame:
    feed = common.find_readable_feed(spark, snapshot, table)
    columns = table.schema.names
    if feed is None:
        return create_empty_df(
            spark, ", ".join(f"{name} string" for name in ["file_path", *columns])
        )
    records_df = common.restore_feed_files(spark, snapshot, [feed]).records(feed)
    return bind_columns(records_df, feed).selectExpr(
        f"{FILE_PATH} AS file_path", *columns
    )
