"""Dry run: preview each feed's changes to its destination without writing anything."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import cached, create_local_df
from feedhouse.ingest.destination import (
    deduplicate_staged_rows,
    get_column_mismatch,
    get_rejection_reason,
    read_with_tracking_columns,
)
from feedhouse.ingest.staging import RecordCounts
from feedhouse.operators.joins import BatchKeys
from feedhouse.operators.load_merge import LOAD_AT, count_merge_effects
from feedhouse.operators.tracking import Mode
from feedhouse.parallel import parallel_map
from feedhouse.sources.feeds import Feed
from feedhouse.sources.records import IS_VALID, cast_records
from feedhouse.sources.stages import Stage
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse

_SCHEMA = """
    data_ingestion_id bigint, load_type string, batch_rows bigint, inserted_rows bigint,
    updated_rows bigint
"""


class _ChangeCounts(NamedTuple):
    batch_rows: int
    inserted_rows: int
    updated_rows: int


def preview_feeds(
    warehouse: Warehouse, stage: Stage, feeds: Iterable[Feed]
) -> DataFrame:
    """Count the rows that each feed would insert and update, excluding feeds that would fail.

    Each feed is evaluated independently against the current state of its destination.
    """
    tables = {
        f: warehouse.destination(f.destination_path) for f in feeds if f.problem is None
    }
    previews = parallel_map(
        warehouse.spark, lambda feed: _preview_feed(tables[feed], stage, feed), tables
    )

    # The first successful feed would create a missing table, so later feeds must match its columns.
    rows, columns_by_table = [], {}
    for (feed, table), change_counts in zip(tables.items(), previews):
        if change_counts and not get_column_mismatch(
            feed, columns_by_table.setdefault(table, feed.column_names)
        ):
            rows.append((feed.id, feed.mode.value, *change_counts))
    return create_local_df(warehouse.spark, rows, _SCHEMA)


def _count_records(typed_df: DataFrame) -> RecordCounts:
    return RecordCounts(*typed_df.selectExpr(*RecordCounts.measures()).first())


def _preview_feed(table: Table, stage: Stage, feed: Feed) -> _ChangeCounts | None:
    if get_column_mismatch(feed, table.schema.names if table.exists() else None):
        return None
    typed_df = cast_records(stage.records(feed), feed)
    if feed.mode is Mode.APPEND:
        counts = _count_records(typed_df)
        return (
            None
            if get_rejection_reason(feed.mode, counts)
            else _ChangeCounts(counts.good, counts.good, 0)
        )

    target_df = read_with_tracking_columns(table, feed)
    with cached(
        typed_df.withColumn(LOAD_AT, F.lit(None).cast("timestamp_ntz"))
    ) as staged_df:
        if get_rejection_reason(feed.mode, _count_records(staged_df)):
            return None
        batch_df = deduplicate_staged_rows(staged_df.filter(IS_VALID), feed, target_df)
        batch_size = batch_df.count()
        if not table.has_files():
            return _ChangeCounts(batch_size, batch_size, 0)
        matched_df = BatchKeys(batch_df, feed.keys, batch_size).concerned(target_df)
        matched_key_count, updated_count = count_merge_effects(
            matched_df, batch_df, feed.keys, feed.mode
        ).first()
        return _ChangeCounts(batch_size, batch_size - matched_key_count, updated_count)
