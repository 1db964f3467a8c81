"""Pre- and post-run audits of feed configuration, staged files and raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.audits import files, keys, records
from feedhouse.audits.orders import find_unreconciled_orders
from feedhouse.frames import union_all
from feedhouse.models import raw_tables
from feedhouse.models.raw_tables import (
    CUSTOMER,
    LINEITEM,
    ORDERS,
    PARTSUPP,
    SUPPLIER,
    RawTable,
)
from feedhouse.operators.sketches import estimate_column_cardinality, find_hot_keys
from feedhouse.plans.common import all_feeds, archive, raw
from feedhouse.storage.snapshot import read_table
from feedhouse.storage.warehouse import STAGING, Warehouse

# Join keys that the models use for large tables, by raw table.
_JOIN_COLUMNS = {
    "orders": ["o_custkey"],
    "lineitem": ["l_orderkey", "l_partkey", "l_suppkey"],
    "partsupp": ["ps_suppkey"],
}


def feed_config_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate each feed's configuration and count its pending files and records."""
    return files.find_config_errors(
        archive(spark, snapshot).table(), all_feeds(spark, snapshot)
    )


def stage_list_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the staged files with their size and the feeds that would read them."""
    header_df = read_table(spark, snapshot, "feed_header")
    return files.list_files(archive(spark, snapshot).table(), header_df)


def stage_resent_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find files resent under a different name, which would create duplicates in an APPEND load."""
    return files.find_duplicate_files(archive(spark, snapshot).table())


def stage_header_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find files whose header no longer matches their feed's mapping."""
    return records.detect_header_drift(
        archive(spark, snapshot).table(), all_feeds(spark, snapshot)
    )


def staged_column_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile every mapped column of the staged files against its declared type."""
    return records.profile_columns(
        archive(spark, snapshot).table(), all_feeds(spark, snapshot)
    )


def load_row_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the records that a load would accept and reject, per feed and file."""
    return records.file_counts(
        archive(spark, snapshot).table(), all_feeds(spark, snapshot)
    )


def copy_rejected_records(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine every record that a load would reject, with its location and rejection reason."""
    rejected_df = records.find_rejected_records(
        archive(spark, snapshot).table(), all_feeds(spark, snapshot)
    )
    return (
        Warehouse.sandbox(spark, snapshot)
        .table(STAGING, "quarantine")
        .replace(rejected_df)
        .read()
    )


def tracking_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find customers, suppliers and orders with invalid tracking columns."""
    return union_all(
        _with_table_name(
            keys.find_tracking_violations(
                raw(spark, snapshot, table.name), table.keys[0]
            ),
            table,
        )
        for table in (CUSTOMER, SUPPLIER, ORDERS)
    )


def merge_key_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check each tracked table for duplicate merge keys and conflicting values among duplicates."""
    return union_all(
        _with_table_name(
            keys.summarize_key_uniqueness(raw(spark, snapshot, table.name), table.keys),
            table,
        )
        for table in (CUSTOMER, SUPPLIER, PARTSUPP, ORDERS, LINEITEM)
    )


def orphan_key_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the rows that the models drop because of a null or orphaned foreign key."""
    return keys.count_orphan_rows(
        lambda name: raw(spark, snapshot, name), raw_tables.FOREIGN_KEYS
    )


def order_total_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """List orders that have no line items, or whose line items do not sum to the order total."""
    return find_unreconciled_orders(
        raw(spark, snapshot, "orders"), raw(spark, snapshot, "lineitem")
    )


def column_cardinality_approx(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count nulls and estimate distinct values for every business column of `lineitem`."""
    return estimate_column_cardinality(
        raw(spark, snapshot, "lineitem"), LINEITEM.schema.names
    )


def hot_keys_approx(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find values of the models' join keys that account for roughly 1% or more of the rows."""
    return union_all(
        find_hot_keys(raw(spark, snapshot, name), columns)
        for name, columns in _JOIN_COLUMNS.items()
    )


def _with_table_name(df: DataFrame, table: RawTable) -> DataFrame:
    return df.select(F.lit(f"raw_{table.name}").alias("table_name"), "*")
