"""The load log: one row for every attempted load."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedhouse.frames import create_local_df
from feedhouse.ingest.loads import Outcome
from feedhouse.storage.table import CommitMetadata
from feedhouse.storage.updates import highest_id
from feedhouse.storage.warehouse import CONFIG, Warehouse

LOG_ID = "data_ingestion_log_id"
LOG_SCHEMA = """
    data_ingestion_log_id bigint, data_ingestion_id bigint, source string, destination string,
    stage string, file_format string, warehouse string, schedule string, load_type string,
    load_start_time timestamp_ntz, load_end_time timestamp_ntz, source_count bigint,
    destination_count bigint, load_status string, error_message string
"""


class LoadLog:
    """Reads and appends to the `load_log` table in the config layer.

    The table's commit metadata stores the position of the last logged run per writer and feed.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(CONFIG, "load_log")

    @property
    def marks(self) -> CommitMetadata:
        return self._table.marks

    def highest_id(self) -> int:
        return self._table.totals.get(LOG_ID) or highest_id(self._table, LOG_ID)

    def rows(self, after: int | None = None) -> DataFrame:
        """Return the log rows, optionally filtered to ids greater than `after`."""
        log_df = self._table.create(StructType.fromDDL(LOG_SCHEMA)).read()
        return log_df if after is None else log_df.filter(F.col(LOG_ID) > after)

    def positions(self, writer: str) -> dict[int, str]:
        """Return the position of the last run logged by `writer`, keyed by feed id."""
        return {
            int(feed_id): position
            for feed_id, position in self._table.marks.get(writer, {}).items()
        }

    def append(
        self,
        writer: str,
        outcomes: Sequence[Outcome],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically commit `outcomes` and `marks`, assigning the next sequential ids in input order."""
        if not outcomes:
            return
        positions = self.positions(writer)
        for load in (outcome.load for outcome in outcomes):
            positions[load.feed.id] = max(
                positions.get(load.feed.id, ""), load.position
            )
        first_id = self.highest_id() + 1
        rows = [
            _build_log_row(log_id, outcome)
            for log_id, outcome in enumerate(outcomes, first_id)
        ]
        entries_df = create_local_df(self._table.spark, rows, LOG_SCHEMA).coalesce(1)
        draft = self._table.draft(self._table.in_own_types(entries_df))
        marks = {**(marks or {}), writer: positions}
        self._table.publish(
            draft, append=True, marks=marks, totals={LOG_ID: rows[-1][LOG_ID]}
        )


def _build_log_row(log_id: int, outcome: Outcome) -> dict:
    feed = outcome.load.feed
    start_time = outcome.load.at
    return {
        LOG_ID: log_id,
        "data_ingestion_id": feed.id,
        "source": feed.source_path,
        "destination": feed.destination_path,
        "stage": feed.stage_name,
        "file_format": feed.format_name,
        "load_type": feed.mode and feed.mode.value,
        "load_start_time": start_time,
        "load_end_time": start_time + timedelta(seconds=outcome.seconds),
        "source_count": outcome.source_count,
        "destination_count": outcome.destination_count,
        "load_status": outcome.status,
        "error_message": outcome.error,
    }
