"""Backfill a feed with one load per file arrival date."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.clock import DAY, interval_end, moment
from feedhouse.ingest.loader import LOADS_PER_WRITE, Loader
from feedhouse.ingest.loads import Load, Outcome
from feedhouse.operators.dedup import MODIFIED_AT
from feedhouse.operators.joins import has_non_null_keys
from feedhouse.operators.load_merge import LOAD_AT
from feedhouse.operators.tracking import Mode
from feedhouse.sources.feeds import Feed
from feedhouse.sources.records import IS_VALID, cast_records
from feedhouse.sources.stages import Stage
from feedhouse.storage.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    stage: Stage,
    feed: Feed,
    *,
    reread: bool = False,
    until: datetime | None = None,
    loads_per_write: int = LOADS_PER_WRITE,
) -> list[Outcome]:
    """Replay each day with valid records as a load timestamped at the following midnight, oldest first.

    Each load processes the records that arrived that day. With `reread`, it behaves as if it also
    reprocessed all earlier records, like a scheduled run. Loads after `until` are deferred to a
    later call, and days completed by a previous call are skipped. A corrupt file fails only the
    loads that would read it.
    """
    if not feed.readable:
        return []
    loader = Loader(warehouse, "backfill", loads_per_write=loads_per_write)
    typed_df = cast_records(stage.records(feed), feed)
    watermark = loader.logged_positions().get(feed.id)
    loads = [
        Load.timed(feed, ts)
        for ts in _get_backfill_times(
            typed_df, watermark and datetime.fromisoformat(watermark), until
        )
    ]

    def get_load_records(feed: Feed, load_times: Sequence[datetime]) -> DataFrame:
        if reread:
            return _assign_records_to_loads(typed_df, feed, load_times)
        return typed_df.withColumn(LOAD_AT, _next_midnight()).filter(
            F.col(LOAD_AT).isin(*map(moment, load_times))
        )

    return loader.run(loads, get_load_records)


def _get_backfill_times(
    typed_df: DataFrame, after: datetime | None, until: datetime | None
) -> list[datetime]:
    """Return the following midnight for each day in the range that has valid records or a corrupt file."""
    if after is not None:
        typed_df = typed_df.filter(F.col(MODIFIED_AT) >= moment(after))
    if until is not None:
        typed_df = typed_df.filter(_next_midnight() <= moment(until))
    load_times_df = typed_df.filter(f"{IS_VALID} IS NOT FALSE").select(_next_midnight())
    return [ts for (ts,) in load_times_df.distinct().collect()]


def _next_midnight() -> Column:
    return interval_end(F.col(MODIFIED_AT), DAY)


def _assign_records_to_loads(
    typed_df: DataFrame, feed: Feed, load_times: Sequence[datetime]
) -> DataFrame:
    """Assign each record to the first load after its arrival, and to later loads only if it affects them.

    Merging a row is idempotent unless its key contains a null or the load mode does not compare
    values. Skipping the redundant merges keeps the work linear in the size of the backlog.
    """
    target_times = F.filter(
        F.array(*map(moment, sorted(load_times))), lambda ts: F.col(MODIFIED_AT) < ts
    )
    if feed.mode not in (Mode.BULK, Mode.APPEND):
        target_times = F.when(
            F.col(IS_VALID) & has_non_null_keys(feed.keys), F.slice(target_times, 1, 1)
        ).otherwise(target_times)
    return typed_df.withColumn(LOAD_AT, F.explode(target_times))
