"""A foreachBatch runner with support for exactly-once table writes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedhouse.storage.table import Draft, CommitMetadata, Table


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. Spark retries the same batch after a partial failure.

    To make a write idempotent, commit it with `marks` and skip it if `applied_to` is true for the
    target table. `stream_id` is stable across restarts from the same checkpoint.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def position(self) -> str:
        """The batch ID, zero-padded to sort lexicographically."""
        return f"{self.number:020d}"

    @property
    def marks(self) -> CommitMetadata:
        return {self.stream_id: self.number}

    def applied_to(self, table: Table) -> bool:
        return table.marks.get(self.stream_id, -1) >= self.number

    def append_once(self, table: Table, draft: Draft) -> None:
        """Append `draft` to `table` unless an earlier attempt already committed this batch."""
        if not self.applied_to(table):
            table.publish(draft, append=True, marks=self.marks)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add an all-null row on every trigger so that a batch runs even when there is no new data."""
    heartbeats = stream.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream.unionByName(heartbeats.select(), allowMissingColumns=True)


def await_fresh_batch(query: StreamingQuery) -> None:
    """Block until a query with a heartbeat completes a batch that started after this call."""

    def get_last_batch_id() -> int:
        return query.lastProgress["batchId"] if query.lastProgress else -1

    in_flight_batch_id = get_last_batch_id() + 1
    while get_last_batch_id() <= in_flight_batch_id and not query.awaitTermination(0.1):
        pass


def start(
    stream: DataFrame,
    on_batch: Callable[[MicroBatch], None],
    checkpoint_path: str,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `on_batch` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        on_batch(
            MicroBatch(batch_df, f"stream-{query_id or checkpoint_path}", batch_id)
        )

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds()} seconds"
        )
    return writer.start(checkpointLocation=checkpoint_path)
