"""The stage archive: staged files stored as a table with one row per record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedhouse.sources.feeds import Feed
from feedhouse.sources.stages import (
    FileArrival,
    Stage,
    file_uri,
    in_files_of,
    stream_reader,
    drop_empty_records,
)
from feedhouse.storage.filesystem import escape_glob

ARCHIVE_SCHEMA = """
    file_path string, stage_name string, modified_at timestamp_ntz, record_no bigint, record_text string
"""


class ArchiveStage(Stage):
    """Stages backed by a single Parquet table at `path` with `ARCHIVE_SCHEMA`.

    The archive has one row per record, including headers, numbered from 1 within each file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self) -> DataFrame:
        """Read the whole archive."""
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(escape_glob(self.path))

    def table_stream(self) -> DataFrame:
        """Read the archive as a stream that picks up newly appended records."""
        return (
            stream_reader(self.spark)
            .schema(ARCHIVE_SCHEMA)
            .parquet(escape_glob(self.path))
        )

    def arrivals(self, feed: Feed | None = None) -> DataFrame:
        files_df = self.table_stream().select(
            "stage_name", "file_path", "modified_at", file_uri().alias("uri")
        )
        return files_df.filter(in_files_of(feed)) if feed else files_df

    def records(
        self, feed: Feed, files: Sequence[FileArrival] | None = None
    ) -> DataFrame:
        paths = map(
            escape_glob, [self.path] if files is None else {file.uri for file in files}
        )
        return _select_data_records(
            self.spark.read.schema(ARCHIVE_SCHEMA).parquet(*paths), feed
        )

    def stream(self, feed: Feed) -> DataFrame:
        return _select_data_records(self.table_stream(), feed)


def _select_data_records(archive_df: DataFrame, feed: Feed) -> DataFrame:
    records_df = drop_empty_records(archive_df.filter(in_files_of(feed)))
    if feed.format.skip_header:
        records_df = records_df.filter("record_no <> 1")
    return records_df.select("file_path", "modified_at", "record_text")
