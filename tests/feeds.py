"""Helpers for creating test feeds and source files."""

import gzip
import os
from datetime import datetime, timezone
from pathlib import Path

from feedhouse.functions.declared_types import declare_columns
from feedhouse.operators.tracking import Mode
from feedhouse.sources.feeds import Feed

QUOTED_FORMAT = "S3_CSV_COMMA_WITH_DOUBLE_QUOTES_SKIP_HEADER_0"
GZIP_FORMAT = "S3_CSV_COMMA_WO_DOUBLE_QUOTES_GZIP_SKIP_HEADER_0"
COLUMNS = {"k": "NUMBER(18,0)", "v": "VARCHAR(5)"}
TRACKED_SCHEMA = "k bigint, v string, current_flag boolean, start_date timestamp_ntz, end_date timestamp_ntz"
T0, T1, T2, T3 = (datetime(2020, 1, day) for day in (1, 2, 3, 4))


def make_feed(feed_id: int = 1, mode: Mode = Mode.FULL, **overrides) -> Feed:
    """Build a feed that loads `feed<id>/` from the IN stage into `RAW.T<id>`."""
    defaults = {
        "name": f"feed{feed_id}",
        "stage_name": "IN",
        "source_path": f"feed{feed_id}/",
        "destination_path": f"RAW.T{feed_id}",
        "format_name": QUOTED_FORMAT,
        "keys": ("k",),
        "columns": declare_columns(**COLUMNS),
    }
    return Feed(id=feed_id, mode=mode, **{**defaults, **overrides})


def deliver(
    folder: Path, path: str, text: str, modified_at: datetime = T0, *, cut: bool = False
) -> None:
    """Atomically write a file to a stage directory, gzipped if `path` contains "gz" and truncated if `cut`."""
    temp_file = folder / "upload._COPYING_"
    content = gzip.compress(text.encode()) if "gz" in path else text.encode()
    temp_file.write_bytes(content[:-6] if cut else content)
    os.utime(temp_file, (0, modified_at.replace(tzinfo=timezone.utc).timestamp()))
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    temp_file.rename(folder / path)
