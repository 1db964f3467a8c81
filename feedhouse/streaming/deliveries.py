"""Maintain tables from streams of delivered records, regardless of the order in which files are read."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.functions.clock import LOAD_INTERVAL, interval_start
from feedhouse.operators.dedup import (
    FILE_PATH,
    MODIFIED_AT,
    deduplicate_by_key,
    deduplicate_staged,
)
from feedhouse.operators.history import build_scd2_history
from feedhouse.sources.feeds import Feed
from feedhouse.sources.routing import FeedRouter
from feedhouse.storage.updates import (
    append_and_compact,
    rewrite_matching_rows,
    read_matching_rows,
    upsert,
    write_pending,
)
from feedhouse.storage.warehouse import RAW, REPORTING, STAGING, Warehouse
from feedhouse.streaming.runner import MicroBatch, start


def keep_newest(
    warehouse: Warehouse,
    name: str,
    staged: DataFrame,
    keys: Sequence[str],
    every: timedelta | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Maintain the latest row per key in the raw table `name` from a stream of valid, keyed rows.

    Rows are stored with their source file metadata, so an older file that is read late cannot
    overwrite newer data, and replaying a batch is idempotent.
    """
    table = warehouse.table(RAW, name).create(staged.schema)

    def merge_batch(batch: MicroBatch) -> None:
        pending = write_pending(table, deduplicate_staged(batch.rows, keys))

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            return deduplicate_staged(existing_df.unionByName(pending.rows), keys)

        rewrite_matching_rows(table, pending.batch_keys(keys), merge_latest)

    return start(
        staged.dropna(subset=list(keys)), merge_batch, warehouse.checkpoint(name), every
    )


def keep_history(
    warehouse: Warehouse,
    name: str,
    staged: DataFrame,
    keys: Sequence[str],
    every: timedelta | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Maintain SCD Type 2 history, dated by arrival time, in the raw table `name` from a stream of valid rows.

    A late file can split a version in two, which requires the deliveries that repeated it unchanged.
    All deliveries are therefore retained, and history is rebuilt for the keys in each batch.
    """

    def build_history(df: DataFrame) -> DataFrame:
        return build_scd2_history(
            df.withColumnRenamed(MODIFIED_AT, "start_date"), keys, prefer=[FILE_PATH]
        )

    def deduplicate_deliveries(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, [*keys, MODIFIED_AT], [FILE_PATH])

    deliveries_table = warehouse.table(STAGING, f"{name}_deliveries").create(
        staged.schema
    )
    history_table = warehouse.table(RAW, name).create(
        build_history(deliveries_table.read().limit(0)).schema
    )

    def merge_batch(batch: MicroBatch) -> None:
        if batch.applied_to(deliveries_table):
            return
        pending = write_pending(deliveries_table, deduplicate_deliveries(batch.rows))
        batch_keys = pending.batch_keys(keys)
        deliveries_df = read_matching_rows(deliveries_table, batch_keys).unionByName(
            pending.rows
        )
        rewrite_matching_rows(
            history_table, batch_keys, lambda _: build_history(deliveries_df)
        )
        append_and_compact(
            deliveries_table, pending, keys[0], deduplicate_deliveries, batch.marks
        )

    return start(
        staged.dropna(subset=list(keys)), merge_batch, warehouse.checkpoint(name), every
    )


def monitor_arrivals(
    warehouse: Warehouse,
    archive_df: DataFrame,
    feeds: Iterable[Feed],
    every: timedelta | None = LOAD_INTERVAL,
) -> StreamingQuery:
    """Count files, valid records and invalid records per feed and interval from an archive stream.

    Results are written to the reporting table `arrivals`. Spark keeps one state row per file and
    interval, so file counts are exact even when a file's records span several batches.
    Each batch re-aggregates only the intervals that it changes.
    """
    group_columns = ["data_ingestion_id", "window_start"]
    file_stats_df = (
        FeedRouter(feeds)
        .check(archive_df)
        .withColumn("window_start", interval_start(F.col("modified_at")))
        .groupBy(*group_columns, "file_path")
        .agg(
            F.count_if("good").alias("good_records"),
            F.count_if("bad").alias("bad_records"),
        )
    )
    files_table = warehouse.table(STAGING, "arrived_files").create(file_stats_df.schema)

    def aggregate_by_interval(df: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("good_records", "bad_records")]
        return df.groupBy(*group_columns).agg(F.count("*").alias("files"), *totals)

    arrivals_table = warehouse.table(REPORTING, "arrivals").create(
        aggregate_by_interval(files_table.read()).schema
    )

    def upsert_batch(batch: MicroBatch) -> None:
        # Put the time column first in the keys so that both tables are range-partitioned by time.
        pending = write_pending(files_table, batch.rows)
        keys = group_columns[::-1]
        upsert(files_table, pending, [*keys, "file_path"])
        upsert(
            arrivals_table,
            aggregate_by_interval(
                read_matching_rows(files_table, pending.batch_keys(keys))
            ),
            keys,
        )

    return start(
        file_stats_df,
        upsert_batch,
        warehouse.checkpoint("arrivals"),
        every,
        output_mode="update",
    )
