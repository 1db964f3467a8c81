"""Feeds: which files to read, how to type their fields and where to load them.

A feed is one row of the control table `feed_header` with its rows of `feed_mapping`.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from feedhouse.functions.declared_types import DeclaredColumn, parse_type, schema_of
from feedhouse.operators.tracking import Mode
from feedhouse.sources.formats import CsvFormat, format_named

HEADER_SCHEMA = """
    data_ingestion_id bigint, data_ingestion_name string, source_path string,
    destination_path string, stage_name string, file_format_name string, warehouse_name string,
    cron_expression string, schedule_timezone string, load_type string, unique_key_columns string,
    is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz
"""
MAPPING_SCHEMA = """
    data_ingestion_mapping_id bigint, data_ingestion_id bigint, destination_column_order bigint,
    destination_column_name string, destination_column_datatype string, is_active boolean,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""

# Feeds shape the plans, so they are held in memory and broadcast. This bounds their size.
MAX_CONTROL_ROWS = 1_000_000

_CONFIGURABLE_MODES = {
    mode.value: mode for mode in (Mode.FULL, Mode.INCREMENTAL, Mode.BULK, Mode.APPEND)
}


class Problem(Enum):
    """What can be wrong with a feed's configuration, in the order in which it is checked."""

    LOCATION = "The feed needs a stage name, a source path and a destination path."
    FORMAT = "The feed's file format is unknown."
    MAPPING = "The feed needs mapping rows, each with a known type and its own order and name."
    LOAD_TYPE = "The feed's load type is unknown."
    KEYS = "The feed needs unique key columns, all of them mapped."


@dataclass(frozen=True)
class Feed:
    """One feed as configured, faults included.

    `columns` is empty if the mapping is missing or faulty, and `mode` is None if the load type is
    unknown. Field i of a record belongs to `columns[i]`.
    """

    id: int
    name: str | None
    stage_name: str | None
    source_path: str | None
    destination_path: str | None
    format_name: str | None
    mode: Mode | None
    keys: tuple[str, ...]
    columns: tuple[DeclaredColumn, ...]
    active: bool = True

    @property
    def format(self) -> CsvFormat | None:
        return format_named(self.format_name)

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return schema_of(self.columns)

    @property
    def readable(self) -> bool:
        """Whether the feed's files can be found, split and typed."""
        return None not in (self.stage_name, self.source_path, self.format) and bool(
            self.columns
        )

    @property
    def scheduled(self) -> bool:
        """Whether a run of all feeds attempts this one."""
        return self.active and self.mode is not None

    @property
    def problem(self) -> Problem | None:
        """The first fault that keeps the feed from loading, if any."""
        if None in (self.stage_name, self.source_path, self.destination_path):
            return Problem.LOCATION
        if self.format is None:
            return Problem.FORMAT
        if not self.columns:
            return Problem.MAPPING
        if self.mode is None:
            return Problem.LOAD_TYPE
        keyed = bool(self.keys) and set(self.keys) <= set(self.column_names)
        if self.mode is not Mode.APPEND and not keyed:
            return Problem.KEYS
        return None

    def loaded_as(self, mode: Mode) -> "Feed":
        """Return this feed with another load mode than the configured one."""
        return replace(self, mode=mode)


def read_feeds(header: DataFrame, mapping: DataFrame) -> list[Feed]:
    """Read every feed from the two control tables, by ascending id."""
    mapping_rows = defaultdict(list)
    for row in _control_rows(mapping):
        mapping_rows[row.data_ingestion_id].append(row)
    feeds = [
        _feed(row, mapping_rows[row.data_ingestion_id]) for row in _control_rows(header)
    ]
    return sorted(feeds, key=lambda feed: feed.id)


def feed_named(feeds: Iterable[Feed], name: str) -> Feed | None:
    """Return the feed of that name, the one with the lowest id if there are several."""
    return min(
        (f for f in feeds if f.name == name), key=lambda feed: feed.id, default=None
    )


def mode_named(load_type: str | None) -> Mode | None:
    """Look up a header's load type, ignoring case. A missing one means FULL; an unknown one is None."""
    return (
        Mode.FULL if load_type is None else _CONFIGURABLE_MODES.get(load_type.upper())
    )


def key_names(unique_key_columns: str | None) -> tuple[str, ...]:
    """Split a header's comma-separated key columns. Case and spaces around a name do not count."""
    names = [] if unique_key_columns is None else unique_key_columns.split(",")
    return tuple(dict.fromkeys(name.strip(" ").lower() for name in names))


def _control_rows(table: DataFrame) -> list[Row]:
    rows = table.drop("created_at", "updated_at").take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(f"A control table has more than {MAX_CONTROL_ROWS} rows.")
    return rows


def _feed(header: Row, mapping: Sequence[Row]) -> Feed:
    return Feed(
        id=header.data_ingestion_id,
        name=header.data_ingestion_name,
        stage_name=header.stage_name,
        source_path=header.source_path,
        destination_path=header.destination_path,
        format_name=header.file_format_name,
        mode=mode_named(header.load_type),
        keys=key_names(header.unique_key_columns),
        columns=_columns(mapping),
        active=header.is_active is True,
    )


def _columns(mapping: Sequence[Row]) -> tuple[DeclaredColumn, ...]:
    # A mapping row's is_active flag has no effect: leaving a column out would shift the others.
    by_order = {}
    for row in mapping:
        order, name = row.destination_column_order, row.destination_column_name
        declared = parse_type(row.destination_column_datatype)
        if None in (order, name, declared):
            return ()
        by_order[order] = DeclaredColumn(name.lower(), declared)
    if len({column.name for column in by_order.values()}) < len(mapping):
        return ()
    return tuple(by_order[order] for order in sorted(by_order))
