"""Jobs for the individual merge steps: deduplication, key matching, change detection and upsert."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.models.raw_tables import ORDERS, PART, PARTSUPP
from feedhouse.operators.compare import diff_columns, match_keys
from feedhouse.operators.dedup import (
    FILE_PATH,
    MODIFIED_AT,
    get_latest_keyed_rows,
    deduplicate_staged,
)
from feedhouse.operators.joins import skew_aware_join
from feedhouse.plans.common import EARLIER, LATER, read_delivered_rows, raw
from feedhouse.storage.updates import RepeatedKey, upsert
from feedhouse.storage.warehouse import BASE, RAW, STAGING, Warehouse

logger = logging.getLogger(__name__)


def dedup_by_key(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate incoming partsupp records, returning the latest record and record count per key."""
    source_df = read_delivered_rows(spark, snapshot, PARTSUPP)
    latest_df = deduplicate_staged(
        source_df, PARTSUPP.keys, F.count("*").alias("staged_records")
    )
    table = Warehouse.sandbox(spark, snapshot).table(STAGING, "partsupp_dedup")
    return table.replace(latest_df.drop(FILE_PATH, MODIFIED_AT)).read()


def merge_match_split(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each partsupp key as matched, source-only, target-only or unmatchable."""
    target_df = raw(spark, snapshot, "partsupp")
    return match_keys(
        target_df, read_delivered_rows(spark, snapshot, PARTSUPP), PARTSUPP.keys
    )


def detect_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the column-level differences between incoming and stored orders."""
    batch_df = deduplicate_staged(
        read_delivered_rows(spark, snapshot, ORDERS), ORDERS.keys
    )
    return diff_columns(raw(spark, snapshot, "orders"), batch_df, ORDERS.keys)


def merge_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert incoming parts into the part table as SCD Type 1, without tracking columns."""
    batch_df = deduplicate_staged(read_delivered_rows(spark, snapshot, PART), PART.keys)
    return upsert(
        Warehouse.sandbox(spark, snapshot).table(RAW, "part"), batch_df, PART.keys
    ).read()


def merge_refuse_duplicates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert three batches: deduplicated earlier orders, all later rows, and later rows with unique keys.

    A source with duplicate keys is rejected. `merge_no` identifies the merge that last wrote each row.
    """
    orders_df = raw(spark, snapshot, "orders")
    later_df = LATER.rows_of(orders_df).select(*ORDERS.schema.names)
    duplicate_keys_df = later_df.groupBy(*ORDERS.keys).count().filter("count > 1")
    unique_df = skew_aware_join(later_df, duplicate_keys_df, ORDERS.keys, "left_anti")

    table = Warehouse.sandbox(spark, snapshot).table(BASE, "merged_orders")
    for merge_no, source_df in enumerate(
        [
            get_latest_keyed_rows(EARLIER.rows_of(orders_df), ORDERS.keys),
            later_df,
            unique_df,
        ],
        1,
    ):
        try:
            upsert(
                table, source_df.withColumn("merge_no", F.lit(merge_no)), ORDERS.keys
            )
        except RepeatedKey as exc:
            logger.warning("Merge %d: %s", merge_no, exc)
    return table.read()
