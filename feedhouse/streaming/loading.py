"""Streaming loader that loads each file exactly once, in the ten-minute interval in which it arrived.

The stream carries only the names of new files, which are recorded in a table. An interval's files
form one load per feed, timestamped at the interval's end, and are read only after `clock` passes that
time. Loads are therefore independent of when the stream polls, stops or restarts. Only a late file,
discovered after its interval has closed, triggers an additional load with the same timestamp.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedhouse.frames import create_local_df
from feedhouse.functions.clock import LOAD_INTERVAL, interval_end, utc_now
from feedhouse.ingest.load_log import LoadLog
from feedhouse.ingest.loader import LOADS_PER_WRITE, Loader
from feedhouse.ingest.loads import Load, Outcome, incremental_provider
from feedhouse.ingest.registry import FeedRegistry
from feedhouse.sources.feeds import Feed
from feedhouse.sources.routing import join_feeds
from feedhouse.sources.stages import ARRIVAL_SCHEMA, FileArrival, Stage
from feedhouse.storage.table import Draft
from feedhouse.storage.updates import append_and_compact, write_pending
from feedhouse.storage.warehouse import STAGING, Warehouse
from feedhouse.streaming.runner import MicroBatch, start, with_heartbeat

logger = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(minutes=1)

# Grace period that covers file listing delays and lag in the stage's clock.
SETTLING_TIME = timedelta(seconds=50)

_DISCOVERED_FILES_SCHEMA = (
    f"{ARRIVAL_SCHEMA}, load_at string, position string, stream_id string"
)


def settled_time() -> datetime:
    """Return the time before which all files in a live stage are assumed to be visible."""
    return utc_now() - SETTLING_TIME


def follow_feed(
    warehouse: Warehouse,
    stage: Stage,
    feed: Feed,
    every: timedelta | None = POLL_INTERVAL,
    *,
    clock: Callable[[], datetime] = settled_time,
    loads_per_write: int = LOADS_PER_WRITE,
    on_load: Callable[[Outcome], object] = logger.info,
) -> StreamingQuery:
    """Load new files for one readable feed using its load mode, and log each load.

    The stage is polled at the interval `every`, or once if None. `clock` returns the time up to which it is complete.
    `on_load` is called with each outcome after it is logged, e.g. to send alerts or count skipped records.
    """
    return _StreamingLoader(warehouse, stage, feed, loads_per_write).start(
        every, clock, on_load
    )


def follow_all_feeds(
    warehouse: Warehouse,
    stage: Stage,
    every: timedelta | None = POLL_INTERVAL,
    *,
    clock: Callable[[], datetime] = settled_time,
    loads_per_write: int = LOADS_PER_WRITE,
    on_load: Callable[[Outcome], object] = logger.info,
) -> StreamingQuery:
    """Route new files to every active feed, and load them as `follow_feed` does.

    The control tables are re-read for every batch, so feeds can be added, paused and remapped
    while the query runs. A new or resumed feed is backfilled with the files it has not yet loaded.
    """
    return _StreamingLoader(warehouse, stage, None, loads_per_write).start(
        every, clock, on_load
    )


def retry_unreadable_loads(
    warehouse: Warehouse,
    stage: Stage,
    feed: Feed | None = None,
    *,
    loads_per_write: int = LOADS_PER_WRITE,
) -> list[Outcome]:
    """Retry loads that failed on a corrupt or missing file, oldest first and with their original timestamps.

    Covers the loads of `follow_feed` if `feed` is given, otherwise those of `follow_all_feeds`. That query
    must not run concurrently. A load whose file is still unreadable fails again and stays queued for retry.
    """
    return _StreamingLoader(warehouse, stage, feed, loads_per_write).retry()


class _StreamingLoader:
    """Tracks the files discovered by one stream and runs the corresponding loads.

    A load's position is its timestamp. For a late file, the position is prefixed with the watermark (the
    end of the last closed interval) and the batch position, so that it sorts after all completed loads.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        stage: Stage,
        feed: Feed | None,
        loads_per_write: int,
    ):
        self._warehouse = warehouse
        self._stage = stage
        self._feed = feed
        self._loads_per_write = loads_per_write
        self._name = f"feed_{feed.id}" if feed else "all_feeds"
        self._announced = warehouse.table(STAGING, f"announced_{self._name}")
        self._log = LoadLog(warehouse)

    def start(
        self,
        every: timedelta | None,
        clock: Callable[[], datetime],
        on_load: Callable[[Outcome], object],
    ) -> StreamingQuery:
        def process_batch(batch: MicroBatch) -> None:
            if not batch.applied_to(self._announced):
                self._announce(batch, clock())
            feeds = self._feeds()
            files_df = self._files_of(feeds, self._log.positions(batch.stream_id))
            is_closed = F.col("load_at") <= self._announced.marks["closed"]
            for load_batch in _iter_load_batches(files_df.filter(is_closed)):
                for outcome in self._load(batch.stream_id, feeds, load_batch):
                    on_load(outcome)

        self._announced.create(StructType.fromDDL(_DISCOVERED_FILES_SCHEMA))
        arrivals_df = with_heartbeat(
            self._stage.arrivals(self._feed).select(*FileArrival._fields)
        )
        return start(
            arrivals_df, process_batch, self._warehouse.checkpoint(self._name), every
        )

    def retry(self) -> list[Outcome]:
        """Retry unreadable loads, using one writer ID per attempt number so each writer's positions keep increasing."""
        failure_counts = self._damaged()
        feeds = self._feeds()
        outcomes = []
        for attempts in sorted(set(failure_counts.values()), reverse=True):
            load_keys = [
                key for key in failure_counts if failure_counts[key] == attempts
            ]
            retry_keys_df = create_local_df(
                self._warehouse.spark, load_keys, "feed bigint, position string"
            )
            for load_batch in _iter_load_batches(
                self._files_of(feeds, {}).join(
                    retry_keys_df, ["feed", "position"], "left_semi"
                )
            ):
                outcomes += self._load(
                    f"{self._stream_id}/retry-{attempts}", feeds, load_batch
                )
        return outcomes

    @property
    def _stream_id(self) -> str | None:
        return self._announced.marks.get("stream_id")

    def _announce(self, batch: MicroBatch, now: datetime) -> None:
        """Atomically record the batch's files and the watermark (the end of the last closed interval)."""
        prev_watermark = (
            self._announced.marks["closed"]
            if self._stream_id == batch.stream_id
            else ""
        )
        watermark = max(prev_watermark, str(now - (now - datetime.min) % LOAD_INTERVAL))

        files_df = batch.rows.filter("uri IS NOT NULL")
        if (unreported_files := self._stage.unannounced(self._feed)) is not None:
            known_df = self._announced.read().filter(
                F.col("stream_id") == batch.stream_id
            )
            listed_df = create_local_df(
                files_df.sparkSession, unreported_files, ARRIVAL_SCHEMA
            )
            files_df = files_df.union(listed_df).join(
                known_df, ["stage_name", "file_path"], "left_anti"
            )
        load_at = F.col("load_at")
        late_prefix = F.lit(f"{prev_watermark}/{batch.position}/")
        entries_df = (
            files_df.withColumn(
                "load_at", interval_end(F.col("modified_at")).cast("string")
            )
            .groupBy("stage_name", "file_path", "uri", "load_at")
            .agg(F.max("modified_at").alias("modified_at"))
            .withColumn(
                "position",
                F.when(load_at > prev_watermark, load_at).otherwise(
                    F.concat(late_prefix, load_at)
                ),
            )
            .withColumn("stream_id", F.lit(batch.stream_id))
        )

        pending = write_pending(self._announced, entries_df)
        metadata = {**batch.marks, "stream_id": batch.stream_id, "closed": watermark}
        if pending.size:
            append_and_compact(self._announced, pending, "modified_at", marks=metadata)
        elif watermark > prev_watermark:
            self._announced.publish(
                Draft(pending.draft.schema), append=True, marks=metadata
            )
        else:
            self._announced.discard(pending.draft)

    def _feeds(self) -> dict[int, Feed]:
        feeds = (
            [self._feed]
            if self._feed
            else FeedRegistry(self._warehouse).scheduled_feeds()
        )
        return {feed.id: feed for feed in feeds}

    def _files_of(
        self, feeds: dict[int, Feed], logged_positions: dict[int, str]
    ) -> DataFrame:
        """Join each discovered file to every feed that reads it and has not yet logged its position."""
        feed_rows = [
            (f.id, f.stage_name, f.source_path, logged_positions.get(f.id, ""))
            for f in feeds.values()
        ]
        schema = "feed bigint, stage_name string, source_path string, logged string"
        files_df = self._announced.read().filter(F.col("stream_id") == self._stream_id)
        return join_feeds(
            files_df,
            F.broadcast(create_local_df(files_df.sparkSession, feed_rows, schema)),
        ).filter("position > logged")

    def _damaged(self) -> dict[tuple[int, str], int]:
        """Return the failure count of each load awaiting retry, keyed by feed ID and position."""
        entries = self._log.marks.get(f"{self._stream_id}/damaged", [])
        return {
            (feed_id, position): attempts for feed_id, position, attempts in entries
        }

    def _load(
        self, writer_id: str, feeds: dict[int, Feed], load_batch: Sequence[Row]
    ) -> list[Outcome]:
        files_by_load: dict[Load, list[FileArrival]] = defaultdict(list)
        for row in load_batch:
            load = Load(
                feeds[row.feed], datetime.fromisoformat(row.load_at), row.position
            )
            files_by_load[load].append(
                FileArrival(*(row[name] for name in FileArrival._fields))
            )

        def read_deliveries(feed: Feed, load_times: Sequence[datetime]) -> DataFrame:
            files = [
                file
                for load in files_by_load
                if load.feed == feed and load.at in load_times
                for file in files_by_load[load]
            ]
            return incremental_provider(lambda _: self._stage.records(feed, files))(
                feed, load_times
            )

        outcomes = Loader(
            self._warehouse, writer_id, loads_per_write=self._loads_per_write
        ).apply(files_by_load, read_deliveries)
        failure_counts = self._damaged()
        for outcome in outcomes:
            attempts = failure_counts.pop(
                key := (outcome.load.feed.id, outcome.load.position), 0
            )
            if outcome.damaged_file is not None:
                failure_counts[key] = attempts + 1
        metadata = {
            f"{self._stream_id}/damaged": [
                (*key, attempts) for key, attempts in failure_counts.items()
            ]
        }
        self._log.append(writer_id, outcomes, metadata)
        return outcomes


def _iter_load_batches(ready_df: DataFrame) -> Iterator[list[Row]]:
    """Yield batches of files in position order, collecting up to a day's worth of complete loads at a time.

    Late loads are batched separately, so no batch has two loads with the same feed and timestamp.
    """
    while (
        positions := ready_df.select("position")
        .distinct()
        .orderBy("position")
        .take(LOADS_PER_WRITE)
    ):
        in_page = F.col("position") <= positions[-1].position
        files = sorted(
            ready_df.filter(in_page).collect(), key=lambda file: file.position
        )
        for _, load_batch in groupby(
            files, lambda file: file.position.removesuffix(file.load_at)
        ):
            yield list(load_batch)
        if len(positions) < LOADS_PER_WRITE:
            return
        ready_df = ready_df.filter(~in_page)
