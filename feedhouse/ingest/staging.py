"""Copy a feed's valid records to a typed staging table, collecting counts during the write."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import time_literal
from feedhouse.ingest.loads import RecordProvider
from feedhouse.operators.dedup import FILE_PATH
from feedhouse.operators.load_merge import LOAD_AT
from feedhouse.sources.feeds import Feed
from feedhouse.sources.records import IS_VALID
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import STAGING, Warehouse


class RecordCounts(NamedTuple):
    """A load's valid and invalid record counts, and the path of an unreadable file, if any."""

    good: int
    bad: int
    damaged_file: str | None = None

    @staticmethod
    def measures(condition: str = "true") -> list[str]:
        """Return a SQL aggregate expression per field, over the typed records matching `condition`."""
        return [
            f"count_if({condition} AND {IS_VALID})",
            f"count_if({condition} AND NOT {IS_VALID})",
            f"max(if({IS_VALID} IS NULL AND {condition}, {FILE_PATH}, NULL))",
        ]


class ObservedRecords:
    """The valid records for a group of loads, with counts available once `rows` has been written.

    An `Observation` collects the counts during that write, so the files are read only once.
    """

    def __init__(self, typed_df: DataFrame, load_times: Sequence[datetime]):
        self._times = load_times
        self._observation = Observation()
        metric_exprs = [
            F.expr(f"{expr} AS {name}_{i}")
            for i, load_time in enumerate(load_times)
            for name, expr in zip(
                RecordCounts._fields,
                RecordCounts.measures(f"{LOAD_AT} = {time_literal(load_time)}"),
            )
        ]
        self.rows = (
            typed_df.observe(self._observation, *metric_exprs)
            .filter(IS_VALID)
            .drop(IS_VALID)
        )

    def counts(self) -> dict[datetime, RecordCounts]:
        metrics = self._observation.get
        return {
            load_time: RecordCounts(
                *(metrics[f"{name}_{i}"] for name in RecordCounts._fields)
            )
            for i, load_time in enumerate(self._times)
        }


def get_staging_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that holds the feed's typed records with their source metadata and load time."""
    return warehouse.table(STAGING, f"feed_{feed.id}")


def copy_to_staging(
    warehouse: Warehouse,
    feed: Feed,
    load_times: Sequence[datetime],
    provider: RecordProvider,
    *,
    retain: bool = False,
) -> dict[datetime, RecordCounts]:
    """Write the feed's valid records for `load_times` to staging, skipping invalid ones.

    By default the staging table is overwritten so stale rows cannot conflict with new ones. Set
    `retain` to append instead.
    """
    observed = ObservedRecords(provider(feed, load_times), load_times)
    table = get_staging_table(warehouse, feed)
    if retain:
        table.append(observed.rows)
    else:
        table.replace(observed.rows)
    return observed.counts()
