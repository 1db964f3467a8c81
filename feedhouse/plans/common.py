"""Date constants and input helpers shared by the jobs."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedhouse.frames import create_empty_df
from feedhouse.models.raw_tables import RawTable
from feedhouse.models.region import SalesTables
from feedhouse.operators.conform import cast_to_schema
from feedhouse.operators.dedup import FILE_PATH, MODIFIED_AT
from feedhouse.operators.tracking import LoadPeriod, Mode
from feedhouse.scratch import new_scratch_path
from feedhouse.sources.archive import ArchiveStage
from feedhouse.sources.feeds import (
    HEADER_SCHEMA,
    MAPPING_SCHEMA,
    Feed,
    find_feed_by_name,
    read_feeds,
)
from feedhouse.sources.records import get_valid_rows
from feedhouse.sources.restore import RestoredStage
from feedhouse.storage.snapshot import read_table, table_path

# The first scheduled run after the snapshot was taken.
RUN_AT = datetime(1998, 1, 8)

# Incremental jobs process raw rows in two batches: those loaded before this cutoff, then the rest.
MIDPOINT_CUTOFF = datetime(1995, 7, 1)
EARLIER = LoadPeriod(until=MIDPOINT_CUTOFF)
LATER = LoadPeriod(since=MIDPOINT_CUTOFF)


def raw(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a raw table from the snapshot."""
    return read_table(spark, snapshot, f"raw_{name}")


def read_sales_tables(spark: SparkSession, snapshot: str) -> SalesTables:
    """Read the raw tables used by the regional reports."""
    return SalesTables(*[raw(spark, snapshot, name) for name in SalesTables._fields])


def all_feeds(spark: SparkSession, snapshot: str) -> list[Feed]:
    """Read all feed configurations from the snapshot."""
    header_df = spark.read.schema(HEADER_SCHEMA).parquet(
        table_path(snapshot, "feed_header")
    )
    mapping_df = spark.read.schema(MAPPING_SCHEMA).parquet(
        table_path(snapshot, "feed_mapping")
    )
    return read_feeds(header_df, mapping_df)


def archive(spark: SparkSession, snapshot: str) -> ArchiveStage:
    """Return the snapshot's stage archive."""
    return ArchiveStage(spark, table_path(snapshot, "stage_records"))


def restore_feed_files(
    spark: SparkSession, snapshot: str, feeds: Iterable[Feed]
) -> RestoredStage:
    """Restore the archived files of `feeds` as CSV files in scratch space."""
    stage = RestoredStage(spark, new_scratch_path(spark, "stage"))
    return stage.restore(archive(spark, snapshot).table(), feeds)


def find_readable_feed(
    spark: SparkSession, snapshot: str, table: RawTable
) -> Feed | None:
    """Return the feed matching `table.name` if it is readable and maps all the table's columns."""
    feed = find_feed_by_name(all_feeds(spark, snapshot), table.name)
    is_usable = (
        feed and feed.readable and set(table.schema.names) <= set(feed.column_names)
    )
    return feed if is_usable else None


def configure_feed_for_table(
    spark: SparkSession, snapshot: str, table: RawTable, mode: Mode
) -> Feed | None:
    """Return the feed matching `table.name`, set to load it in `mode`. Config errors are kept."""
    feed = find_feed_by_name(all_feeds(spark, snapshot), table.name)
    if feed and feed.destination_path is not None:
        feed = replace(feed, destination_path=f"RAW.{table.name.upper()}")
    return feed and feed.loaded_as(mode)


def cast_to_table_schema(staged_df: DataFrame, table: RawTable) -> DataFrame:
    """Project and cast a feed's typed rows to the schema of `table`, keeping file metadata."""
    return cast_to_schema(staged_df, table.schema, keep=[MODIFIED_AT, FILE_PATH])


def create_empty_staged_df(spark: SparkSession, table: RawTable) -> DataFrame:
    """Return an empty DataFrame with the output schema of `cast_to_table_schema`."""
    return create_empty_df(
        spark, f"{table.ddl}, {MODIFIED_AT} timestamp_ntz, {FILE_PATH} string"
    )


def read_delivered_rows(
    spark: SparkSession, snapshot: str, table: RawTable
) -> DataFrame:
    """Read the valid pending records for `table` from the archive, with source file metadata."""
    feed = find_readable_feed(spark, snapshot, table)
    if feed is None:
        return create_empty_staged_df(spark, table)
    return cast_to_table_schema(
        get_valid_rows(archive(spark, snapshot).records(feed), feed), table
    )
