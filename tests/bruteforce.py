"""A brute-force, pure-Python reference implementation that shares no code with the loader."""

import re
from collections.abc import Callable
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

TRACKING_COLUMNS = ["current_flag", "start_date", "end_date"]
MODES = ("FULL", "INCREMENTAL", "BULK", "APPEND")

_DELIMITERS = {"COMMA": ",", "PIPE": "|", "SEMI_COLON": ";"}
_FORMAT_PATTERN = (
    r"S3_CSV_(COMMA|PIPE|SEMI_COLON)_(WITH|WO)_DOUBLE_QUOTES(_GZIP)?_SKIP_HEADER_([01])"
)
_TYPE_PATTERN = (
    r"(NUMBER|VARCHAR|CHAR|STRING|BOOLEAN|DATE|TIMESTAMP_NTZ)(?:\((\d+)(?:,(\d+))?\))?"
)


def split(record: str, delimiter: str, quoted: bool) -> list[str | None] | None:
    """Split a record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in record.removesuffix("\r"):
        if char == delimiter and state != "inside":
            fields.append("")
            state = "start"
        elif char == '"' and quoted and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "inside" else "inside"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "inside" else [field or None for field in fields]


def split_records(text: str, delimiter: str, quoted: bool, width: int) -> list[str]:
    """Split text into records, each the fewest lines that parse to `width` fields, falling back to one line."""
    lines = text.removesuffix("\n").split("\n")[::-1] if text else []
    records = []
    while lines:
        record, line_count = lines[-1], 1
        while (
            line_count < len(lines)
            and not split(record, delimiter, quoted)
            and split(record + '"', delimiter, quoted)
        ):
            line_count += 1
            record += "\n" + lines[-line_count]
        if len(split(record, delimiter, quoted) or []) != width:
            record, line_count = lines[-1], 1
        records.append(record)
        del lines[-line_count:]
    return records


def convert_field(field: str | None, declared_type: str):
    """Convert a field to its declared type, or raise ValueError if it is invalid for that type."""
    type_name, size, scale = re.fullmatch(_TYPE_PATTERN, declared_type.upper()).groups()
    date_pattern = r"\d{4}-\d\d-\d\d"

    def matches(pattern: str) -> bool:
        return re.fullmatch(pattern, field, re.ASCII) is not None

    if field is None:
        return None
    if type_name == "NUMBER" and matches(r"[+-]?\d+(\.\d+)?"):
        precision = int(size or 38)
        scale = int(scale or 0)
        value = Decimal(field).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=9999)
        )
        if value.copy_abs() < 10 ** (precision - scale):
            return value
    if type_name in ("VARCHAR", "CHAR", "STRING") and len(field) <= int(
        size or len(field)
    ):
        return field
    if type_name == "BOOLEAN" and field.lower() in ("true", "false"):
        return field.lower() == "true"
    if type_name == "DATE" and matches(date_pattern):
        return date.fromisoformat(field)
    if type_name == "TIMESTAMP_NTZ" and matches(
        date_pattern + r" ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    ):
        return datetime.fromisoformat(field[:26])
    raise ValueError(field)


def merge(
    target_rows: list[dict],
    batch: list[dict],
    keys: list[str],
    mode: str,
    load_time: datetime,
) -> int:
    """Merge a batch into `target_rows` in place and return the number of existing rows updated."""
    rows_by_key, updated_count = {}, 0
    for row in target_rows:
        rows_by_key.setdefault(tuple(row[key] for key in keys), []).append(row)
    for source_row in batch:
        key = tuple(source_row[name] for name in keys)
        matches = [] if mode == "APPEND" or None in key else rows_by_key.get(key, [])
        should_insert = mode == "SCD2" or not matches
        for row in matches:
            has_changed = any(row[name] != source_row[name] for name in source_row)
            is_current = row["current_flag"]
            should_insert = should_insert and not (is_current and not has_changed)
            if {"FULL": has_changed, "BULK": is_current}.get(
                mode, is_current and has_changed
            ):
                row.update(source_row if mode in ("FULL", "INCREMENTAL") else {})
                row.update(current_flag=False, end_date=load_time)
                updated_count += 1
        if should_insert:
            target_rows.append(
                {
                    **source_row,
                    "current_flag": True,
                    "start_date": load_time,
                    "end_date": None,
                }
            )
    return updated_count


class LoadResult(NamedTuple):
    status: str
    source_count: int = 0
    destination_count: int = 0
    current_rows: int = 0
    batch_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0


class ReferenceLoader:
    """Load feeds sequentially into an in-memory copy of a snapshot."""

    def __init__(self, snapshot: str):
        self._snapshot = Path(snapshot)
        self.feeds = sorted(
            self.read("feed_header"), key=lambda feed: feed["data_ingestion_id"]
        )
        self._mapping = self.read("feed_mapping")
        self._records = self.read("stage_records")
        self._columns, self.tables = {}, {}
        for path in self._snapshot.glob("raw_*.parquet"):
            table_name = "RAW." + path.stem.removeprefix("raw_").upper()
            self._columns[table_name] = set(pq.read_schema(path).names) - set(
                TRACKING_COLUMNS
            )
            self.tables[table_name] = self.read(path.stem)

    def read(self, table_name: str) -> list[dict]:
        return pq.read_table(self._snapshot / f"{table_name}.parquet").to_pylist()

    def scheduled(self) -> list[dict]:
        return [
            feed
            for feed in self.feeds
            if feed["is_active"] and self.mode(feed) in MODES
        ]

    def named(self, feed_name: str) -> dict:
        return next(
            feed for feed in self.feeds if feed["data_ingestion_name"] == feed_name
        )

    def mode(self, feed: dict) -> str:
        return "FULL" if feed["load_type"] is None else feed["load_type"].upper()

    def records(self, feed: dict) -> list[dict]:
        """Return all records in the feed's files, including headers."""
        return [
            record
            for record in self._records
            if record["stage_name"] == feed["stage_name"]
            and feed["source_path"] is not None
            and record["file_path"].startswith(feed["source_path"])
        ]

    def framed(self, feed: dict, text: str) -> list[str]:
        """Split a file's text into records. The feed must have a valid configuration."""
        dialect = re.fullmatch(_FORMAT_PATTERN, feed["file_format_name"].upper())
        return split_records(
            text, _DELIMITERS[dialect[1]], dialect[2] == "WITH", len(self._mapped(feed))
        )

    def judged(self, feed: dict) -> list[tuple[dict, dict | None]] | None:
        """Pair each data record with its parsed values (None if invalid). Return None for a misconfigured feed."""
        dialect = re.fullmatch(
            _FORMAT_PATTERN, (feed["file_format_name"] or "").upper()
        )
        columns = self._mapped(feed)
        if (
            not dialect
            or not columns
            or None in (feed["stage_name"], feed["source_path"])
        ):
            return None
        delimiter = _DELIMITERS[dialect[1]]
        parsed_records = []
        for record in self.records(feed):
            if record["record_text"] in ("", "\r") or (
                dialect[4] == "1" and record["record_no"] == 1
            ):
                continue
            fields = split(record["record_text"], delimiter, dialect[2] == "WITH") or []
            try:
                pairs = zip(columns.items(), fields, strict=True)
                parsed_records.append(
                    (
                        record,
                        {
                            name: convert_field(text, declared_type)
                            for (name, declared_type), text in pairs
                        },
                    )
                )
            except ValueError:
                parsed_records.append((record, None))
        return parsed_records

    def load(
        self,
        feed: dict,
        load_time: datetime,
        mode: str | None = None,
        arrived: Callable[[datetime], bool] = lambda _: True,
    ) -> LoadResult:
        mode, parsed_records, column_names = (
            mode or self.mode(feed),
            self.judged(feed),
            set(self._mapped(feed)),
        )
        if parsed_records is None or feed["destination_path"] is None:
            return LoadResult("FAILED")
        destination = feed["destination_path"].upper()
        keys = [
            key.strip().lower() for key in (feed["unique_key_columns"] or "").split(",")
        ]
        keys = [] if mode == "APPEND" else keys
        parsed_records = [
            (record, values)
            for record, values in parsed_records
            if arrived(record["modified_at"])
        ]
        valid_records = [
            (record, values) for record, values in parsed_records if values
        ]
        if (
            self._columns.get(destination, column_names) != column_names
            or not column_names.issuperset(keys)
            or (mode == "APPEND" and len(valid_records) < len(parsed_records))
            or (mode in ("INCREMENTAL", "BULK") and not valid_records)
        ):
            return LoadResult("FAILED")

        batch = [values for _, values in sorted(valid_records, key=_recency_sort_key)]
        if keys:
            batch = list(
                {
                    tuple(values[key] for key in keys): values for values in batch
                }.values()
            )
        self._columns[destination] = column_names
        target_rows = self.tables.setdefault(destination, [])
        for row in target_rows:
            if "current_flag" not in row:
                row.update(current_flag=True, start_date=None, end_date=None)
        initial_count = len(target_rows)
        updated_count = merge(target_rows, batch, keys, mode, load_time)
        current_count = sum(row["current_flag"] is True for row in target_rows)
        return LoadResult(
            "SUCCESS",
            len(valid_records),
            len(target_rows),
            current_count,
            len(batch),
            len(target_rows) - initial_count,
            updated_count,
        )

    def _mapped(self, feed: dict) -> dict[str, str]:
        mapping_rows = [
            (
                m["destination_column_order"],
                m["destination_column_name"],
                m["destination_column_datatype"],
            )
            for m in self._mapping
            if m["data_ingestion_id"] == feed["data_ingestion_id"]
        ]
        if any(
            None in row or not re.fullmatch(_TYPE_PATTERN, row[2].upper())
            for row in mapping_rows
        ):
            return {}
        columns = {
            name.lower(): declared_type
            for _, name, declared_type in sorted(mapping_rows)
        }
        return (
            columns
            if len(columns)
            == len({row[0] for row in mapping_rows})
            == len(mapping_rows)
            else {}
        )


def _recency_sort_key(judged: tuple[dict, dict]) -> tuple:
    record, values = judged
    return (
        record["modified_at"],
        record["file_path"],
        [(v is not None, v) for v in values.values()],
    )
