"""Utilities for replaying stored rows through a streaming query to simulate live input."""

from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedhouse.functions.clock import moment
from feedhouse.operators.conform import cast_to_schema
from feedhouse.scratch import new_scratch_path
from feedhouse.storage.filesystem import escape_glob

Wave = TypeVar("Wave")


class Inbox:
    """A scratch directory that acts as a streaming file source with the schema of `template_df`."""

    def __init__(self, template_df: DataFrame):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self.folder = new_scratch_path(self._spark, "inbox")

    def deliver(self, df: DataFrame) -> None:
        cast_to_schema(df, self._schema).write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(
            escape_glob(self.folder)
        )


def replay(
    batches: Iterable[Wave],
    write_batch: Callable[[Wave], object],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Write each batch, then start the query and wait for it to process all available data and stop.

    Every batch after the first is therefore processed by a restart from the query's checkpoint.
    """
    for batch in batches:
        write_batch(batch)
        start_query().awaitTermination()


class ArrivalBatch(NamedTuple):
    """A batch of archived records. Once it is delivered, all records before `until` have arrived."""

    rows: DataFrame
    until: datetime


def split_at_median_arrival(archive_df: DataFrame) -> list[ArrivalBatch]:
    """Split archived records at their median arrival time, which may fall inside a load interval."""
    arrival_time = F.col("modified_at")
    median_time = archive_df.agg(F.percentile_approx(arrival_time, 0.5)).first()[0]
    if median_time is None:
        return [ArrivalBatch(archive_df, datetime.max)]
    is_before_median = arrival_time < moment(median_time)
    return [
        ArrivalBatch(archive_df.filter(is_before_median), median_time),
        ArrivalBatch(archive_df.filter(~is_before_median), datetime.max),
    ]


def replay_arrivals(
    archive_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Write each half of an archive and run the loader query with `clock` set to that half's cutoff time."""
    for batch in split_at_median_arrival(archive_df):
        write_batch(batch.rows)
        start_query(
            every=None, clock=lambda cutoff=batch.until: cutoff
        ).awaitTermination()
