"""Helpers for comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from feedhouse.frames import create_local_df
from feedhouse.models.raw_tables import RawTable
from feedhouse.sources.stages import file_uri


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_round_if_float, row)) for row in rows)


def create_raw_df(spark: SparkSession, table: RawTable, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema plus `start_date`. Omitted columns are null."""
    return create_local_df(spark, rows, table.schema.add("start_date", "timestamp_ntz"))


def connect_duckdb(snapshot: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per snapshot table."""
    connection = duckdb.connect()
    for table_path in Path(snapshot).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def get_final_plan(rows: DataFrame) -> str:
    """Collect `rows` and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unreadable(rows: DataFrame) -> Iterator[None]:
    """Temporarily zero out the data files containing `rows` so that reading any of them fails."""
    files = [
        Path(uri.removeprefix("file:"))
        for (uri,) in rows.select(file_uri()).distinct().collect()
    ]
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 6) if isinstance(value, float) else value
