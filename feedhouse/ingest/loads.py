"""Load requests, load outcomes and record providers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.clock import interval_end, moment
from feedhouse.operators.dedup import MODIFIED_AT
from feedhouse.operators.load_merge import LOAD_AT
from feedhouse.sources.feeds import Feed
from feedhouse.sources.records import cast_records

# Takes a feed and load times, and returns the typed records for those loads, both valid and
# invalid, with each record's load time in `LOAD_AT`.
RecordProvider = Callable[[Feed, Sequence[datetime]], DataFrame]


@dataclass(frozen=True)
class Load:
    """A single load of a feed. `at` is the effective timestamp for the rows it inserts and expires.

    `position` identifies the run the load belongs to. A feed's positions increase lexicographically,
    which is how replayed runs are detected.
    """

    feed: Feed
    at: datetime
    position: str

    @classmethod
    def timed(cls, feed: Feed, load_time: datetime) -> "Load":
        """Create a load that uses its timestamp as the run position."""
        return cls(feed, load_time, load_time.isoformat(timespec="microseconds"))


@dataclass(frozen=True)
class Outcome:
    """The result of a load. A failed load leaves the destination unchanged and reports zero counts.

    `source_count` is the number of valid records. `destination_count` and `current_count` are the
    table's total and current row counts after the load; `current_count` is None if the load was
    batched with later ones. `skipped_count` is the number of invalid records, and `damaged_file` is
    the unreadable file that caused the load to fail, if any.
    """

    load: Load
    source_count: int = 0
    destination_count: int = 0
    current_count: int | None = 0
    skipped_count: int = 0
    error: str | None = None
    damaged_file: str | None = None
    seconds: float = 0.0

    @property
    def status(self) -> str:
        return "SUCCESS" if self.error is None else "FAILED"

    def __str__(self) -> str:
        counts = f"{self.source_count} read, {self.destination_count} stored, {self.skipped_count} skipped"
        return f"{self.load.at} {self.load.feed.name} {self.status}: {self.error or counts}"

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "load": [self.load.at.isoformat(), self.load.position]}

    @classmethod
    def from_json(cls, feed: Feed, payload: dict[str, Any]) -> "Outcome":
        load_time, position = payload["load"]
        return cls(
            **{
                **payload,
                "load": Load(feed, datetime.fromisoformat(load_time), position),
            }
        )


def full_load_provider(read_records: Callable[[Feed], DataFrame]) -> RecordProvider:
    """Create a provider that returns all of a feed's records for every load, even if already loaded."""

    def get_records(feed: Feed, load_times: Sequence[datetime]) -> DataFrame:
        load_at = F.explode(F.array(*map(moment, load_times)))
        return cast_records(read_records(feed), feed).withColumn(LOAD_AT, load_at)

    return get_records


def incremental_provider(read_records: Callable[[Feed], DataFrame]) -> RecordProvider:
    """Create a provider that assigns each record to the load at the end of its ten-minute arrival window."""

    def get_records(feed: Feed, load_times: Sequence[datetime]) -> DataFrame:
        typed_df = cast_records(read_records(feed), feed)
        windowed_df = typed_df.withColumn(LOAD_AT, interval_end(F.col(MODIFIED_AT)))
        return windowed_df.filter(F.col(LOAD_AT).isin(*map(moment, load_times)))

    return get_records
