"""Tracked tables: business columns followed by `current_flag`, `start_date` and `end_date`.

`start_date` is when a row was loaded and `end_date` when it was closed. A row is current only if
`current_flag` is true.
"""

from datetime import datetime
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.clock import moment

TRACKING_COLUMNS = ("current_flag", "start_date", "end_date")


class Mode(Enum):
    """How a load updates existing rows that match an incoming row's key.

    All modes insert new keys as current rows, and none deletes rows.
    """

    FULL = "FULL"
    """Overwrite and close every row whose values differ, current or not."""
    INCREMENTAL = "INCREMENTAL"
    """Overwrite and close the current rows whose values differ."""
    BULK = "BULK"
    """Close the current rows, keeping their values."""
    APPEND = "APPEND"
    """Append all incoming rows without key matching, or none if any record is invalid."""
    HISTORY = "SCD2"
    """Close the current rows whose values differ and insert the new version."""


class LoadPeriod(NamedTuple):
    """A half-open load time interval, `[since, until)`. A null `start_date` is treated as oldest.

    FULL and INCREMENTAL loads overwrite rows but keep their `start_date`, so filtering by period
    misses those updates. Use `feedhouse.models.changes` to detect them.
    """

    since: datetime | None = None
    until: datetime | None = None

    def rows_of(self, df: DataFrame) -> DataFrame:
        loaded_at = F.col("start_date")
        if self.since is not None:
            df = df.filter(loaded_at >= moment(self.since))
        if self.until is not None:
            df = df.filter(loaded_at.isNull() | (loaded_at < moment(self.until)))
        return df


ALL_TIME = LoadPeriod()


def get_business_columns(df: DataFrame) -> list[str]:
    """Return all column names except the tracking columns."""
    return [name for name in df.columns if name.lower() not in TRACKING_COLUMNS]


def with_tracking(df: DataFrame) -> DataFrame:
    """Add any missing tracking columns, defaulting `current_flag` to true and the dates to null."""
    existing = {name.lower() for name in df.columns}
    defaults = ("true", "CAST(NULL AS timestamp_ntz)", "CAST(NULL AS timestamp_ntz)")
    missing = [
        f"{default} AS {name}"
        for name, default in zip(TRACKING_COLUMNS, defaults)
        if name not in existing
    ]
    return df.selectExpr("*", *missing) if missing else df


def mark_as_current(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Mark all rows as current, with `start_date` set to `loaded_at` and a null `end_date`."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return df.withColumns(
        {
            "current_flag": F.lit(True),
            "start_date": loaded_at,
            "end_date": null_timestamp,
        }
    )
