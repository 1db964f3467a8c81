"""Run loads with per-destination ordering, failure isolation and exactly-once semantics."""

import logging
import re
import time
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import groupby

from feedhouse.ingest.destination import (
    PendingWrite,
    get_column_mismatch,
    prepare_append,
    prepare_merge,
    stage_loads,
)
from feedhouse.ingest.load_log import LoadLog
from feedhouse.ingest.loads import RecordProvider, Load, Outcome, full_load_provider
from feedhouse.ingest.registry import FeedRegistry
from feedhouse.operators.tracking import Mode
from feedhouse.parallel import parallel_map
from feedhouse.sources.feeds import Feed
from feedhouse.sources.stages import Stage, UnknownStageError
from feedhouse.storage.table import Table
from feedhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# One day of ten-minute loads. Longer backlogs are split across writes to bound the pending changes per key.
LOADS_PER_WRITE = 144

# Non-retryable errors: a rejected value, a malformed record, or corrupt compressed data.
_SOURCE_ERROR_PATTERN = re.compile(
    r"USER_RAISED_EXCEPTION|MALFORMED_CSV_RECORD|Exception: .*\n\tat org\.apache\.hadoop\.io\.compress\."
)


def run_feeds(
    warehouse: Warehouse,
    stage: Stage,
    run_time: datetime,
    feeds: Iterable[Feed] | None = None,
    *,
    stop_on_outage: bool = False,
) -> list[Outcome]:
    """Load all files for `feeds` (default: all active feeds) and log each load.

    `run_time` identifies the run. Calling again with the same time resumes an interrupted run and
    skips feeds already logged at or after that time. The next run rereads every file anyway, so
    infrastructure errors are only logged unless `stop_on_outage` is set.
    """
    feeds = FeedRegistry(warehouse).scheduled_feeds() if feeds is None else feeds
    loads = [Load.timed(feed, run_time) for feed in feeds]
    return create_scheduled_loader(warehouse, stop_on_outage).run(
        loads, full_load_provider(stage.records)
    )


def create_scheduled_loader(
    warehouse: Warehouse, stop_on_outage: bool = False
) -> "Loader":
    """Create the loader for `run_feeds`. It writes each load separately so all counts are available."""
    return Loader(
        warehouse, "schedule", loads_per_write=1, stop_on_outage=stop_on_outage
    )


class Loader:
    """Applies loads to their destinations and logs them under the job name `writer`.

    Loads into the same table are ordered by time, then feed id; different tables are loaded in
    parallel. Up to `loads_per_write` consecutive loads are batched into one write.

    Each outcome is committed atomically with the load's rows and kept in the table's metadata until
    it is logged, so retrying an interrupted run never duplicates or loses a load.

    Configuration and source file errors fail only the affected load: a failing group is bisected
    until that load is isolated. Other errors, such as a storage outage, are raised if
    `stop_on_outage` is set so the caller can retry; otherwise they are also recorded as failed loads.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        writer: str,
        *,
        loads_per_write: int = LOADS_PER_WRITE,
        stop_on_outage: bool = True,
    ):
        self._warehouse = warehouse
        self._writer = writer
        self._loads_per_write = loads_per_write
        self._stop_on_outage = stop_on_outage
        self._log = LoadLog(warehouse)

    def logged_positions(self) -> dict[int, str]:
        """Return the position of this writer's last completed run, keyed by feed id."""
        return self._log.positions(self._writer)

    def run(self, loads: Iterable[Load], provider: RecordProvider) -> list[Outcome]:
        """Apply and log the pending loads. Return the newly logged outcomes."""
        outcomes = self.apply(loads, provider)
        self._log.append(self._writer, outcomes)
        return outcomes

    def apply(self, loads: Iterable[Load], provider: RecordProvider) -> list[Outcome]:
        """Write to the destination tables and return all unlogged outcomes for these feeds."""
        logged_positions = self.logged_positions()
        outcomes, loads_by_table = [], defaultdict(list)
        for load in sorted(loads, key=_load_sort_key):
            if load.position <= logged_positions.get(load.feed.id, ""):
                logger.info(
                    "Feed %s is already loaded up to %s.", load.feed.id, load.at
                )
            elif load.feed.destination_path is None:
                outcomes.append(Outcome(load, error=load.feed.problem.value))
            else:
                loads_by_table[
                    self._warehouse.destination(load.feed.destination_path)
                ].append(load)

        def load_table(table: Table) -> list[Outcome]:
            return self._load_table(
                table, loads_by_table[table], provider, logged_positions
            )

        for table_outcomes in parallel_map(
            self._warehouse.spark, load_table, loads_by_table
        ):
            outcomes += table_outcomes
        return sorted(outcomes, key=lambda outcome: _load_sort_key(outcome.load))

    def _load_table(
        self,
        table: Table,
        loads: list[Load],
        provider: RecordProvider,
        logged_positions: dict[int, str],
    ) -> list[Outcome]:
        outcomes = [
            outcome
            for outcome in self._stored_outcomes(table, {load.feed for load in loads})
            if outcome.load.position > logged_positions.get(outcome.load.feed.id, "")
        ]
        committed_loads = {outcome.load for outcome in outcomes}
        pending_loads = [load for load in loads if load not in committed_loads]
        outcomes += [
            Outcome(load, error=load.feed.problem.value)
            for load in pending_loads
            if load.feed.problem
        ]

        groups = deque(
            self._groups(load for load in pending_loads if not load.feed.problem)
        )
        while groups:
            group = groups.popleft()
            start_time = time.monotonic()
            try:
                write = self._prepare(table, group, provider)
            except Exception as error:
                if self._stop_on_outage and not _is_source_error(error):
                    raise
                if midpoint := len(group) // 2:
                    groups.extendleft([group[midpoint:], group[:midpoint]])
                    continue
                write = PendingWrite([_build_failure_outcome(group[0], error)])
            outcomes += _allocate_write_duration(
                write.outcomes, time.monotonic() - start_time
            )
            if write.drafts:
                marks = self._marks(outcomes)
                table.publish(
                    *write.drafts, append=write.append, marks=marks, totals=write.totals
                )
        return outcomes

    def _prepare(
        self, table: Table, loads: list[Load], provider: RecordProvider
    ) -> PendingWrite:
        feed = loads[0].feed
        mismatch = get_column_mismatch(
            feed, table.schema.names if table.exists() else None
        )
        if mismatch:
            return PendingWrite([Outcome(load, error=mismatch) for load in loads])
        if feed.mode is Mode.APPEND:
            return prepare_append(table, loads, provider)

        counts_by_load = {}
        for feed in dict.fromkeys(load.feed for load in loads):
            counts_by_load |= stage_loads(
                self._warehouse, [load for load in loads if load.feed == feed], provider
            )
        return prepare_merge(self._warehouse, table, counts_by_load)

    def _groups(self, loads: Iterable[Load]) -> Iterator[list[Load]]:
        """Split a table's loads into groups that can share one write, preserving order."""
        for _, group in groupby(loads, key=_write_group_key):
            compatible_loads = list(group)
            for start in range(0, len(compatible_loads), self._loads_per_write):
                yield compatible_loads[start : start + self._loads_per_write]

    def _marks(self, outcomes: Iterable[Outcome]) -> dict[str, list]:
        marks = defaultdict(list)
        for outcome in outcomes:
            marks[self._mark_name(outcome.load.feed)].append(outcome.to_json())
        return marks

    def _stored_outcomes(
        self, table: Table, feeds: Iterable[Feed]
    ) -> Iterator[Outcome]:
        marks = table.marks
        for feed in feeds:
            for payload in marks.get(self._mark_name(feed), []):
                yield Outcome.from_json(feed, payload)

    def _mark_name(self, feed: Feed) -> str:
        return f"{self._writer}/{feed.id}"


def _is_source_error(error: Exception) -> bool:
    return (
        isinstance(error, UnknownStageError)
        or _SOURCE_ERROR_PATTERN.search(str(error)) is not None
    )


def _build_failure_outcome(load: Load, error: Exception) -> Outcome:
    logger.error("Loading %s failed.", load.feed.destination_path, exc_info=error)
    lines = f"{type(error).__name__}: {error}".splitlines()
    return Outcome(
        load, error="\n".join(line for line in lines if not line.startswith("\t"))
    )


def _allocate_write_duration(
    outcomes: Sequence[Outcome], seconds: float
) -> list[Outcome]:
    """Allocate a write's duration across its loads, weighted by record count."""
    weights = [outcome.source_count + 1 for outcome in outcomes]
    return [
        replace(outcome, seconds=seconds * weight / sum(weights))
        for outcome, weight in zip(outcomes, weights)
    ]


def _load_sort_key(load: Load) -> tuple[datetime, int]:
    return load.at, load.feed.id


def _write_group_key(load: Load) -> Hashable:
    feed = load.feed
    if feed.mode in (Mode.APPEND, Mode.HISTORY):
        return feed.id
    return frozenset(feed.keys), feed.columns
