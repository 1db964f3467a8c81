"""Stages: storage locations for incoming files before they are loaded.

A feed reads the files in its stage whose path starts with its source path. Every stage implementation
returns a feed's data records with `RECORD_SCHEMA`, excluding headers and empty records. A null
`record_text` marks a corrupt or missing file, which may not have been read in full.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedhouse.functions.delimited import is_empty
from feedhouse.sources.feeds import Feed
from feedhouse.storage.filesystem import escape_glob

ARRIVAL_SCHEMA = (
    "stage_name string, file_path string, modified_at timestamp_ntz, uri string"
)
RECORD_SCHEMA = "file_path string, modified_at timestamp_ntz, record_text string"


class UnknownStageError(LookupError):
    """Raised when a feed references a stage with no configured folder."""


class FileArrival(NamedTuple):
    """Metadata for an incoming file, including the `uri` where its records are stored."""

    stage_name: str
    file_path: str
    modified_at: datetime
    uri: str


class Stage(Protocol):
    """Interface for reading a feed's data records."""

    def records(
        self, feed: Feed, files: Sequence[FileArrival] | None = None
    ) -> DataFrame:
        """Read the feed's data records from all its files, or only from the given `files`."""

    def stream(self, feed: Feed) -> DataFrame:
        """Stream data records from the files discovered by `arrivals`, reading each file once."""

    def arrivals(self, feed: Feed | None = None) -> DataFrame:
        """Stream new file arrivals for one feed, or for all feeds, with `ARRIVAL_SCHEMA`."""

    def unannounced(self, feed: Feed | None = None) -> list[FileArrival] | None:
        """List the empty and hidden files that `arrivals` skips, or return None if the stage cannot have any."""
        return None


def drop_empty_records(df: DataFrame) -> DataFrame:
    """Drop records that contain only a line ending."""
    return df.filter(f"record_text IS NULL OR NOT {is_empty('record_text')}")


def raise_unreadable_file_sql(path_column: str) -> str:
    """Return SQL that fails the job with an error naming the corrupt or missing file in `path_column`."""
    return f"raise_error(concat('The file ', {path_column}, ' cannot be read.'))"


def in_files_of(feed: Feed) -> Column:
    """Return a predicate that matches the feed's files by `stage_name` and `file_path` prefix."""
    matches_stage = F.col("stage_name") == feed.stage_name
    return matches_stage & F.col("file_path").startswith(feed.source_path)


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes files older than the default `maxFileAge` of one week."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path`, `modificationTime` and `length` of new files under `folder`."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = stream_reader(spark).option("recursiveFileLookup", True)
    return reader.load(f"{escape_glob(folder)}/", "binaryFile", schema).drop("content")


def file_uri() -> Column:
    """Return the percent-decoded URI of each row's source file."""
    # Escape plus signs first, or url_decode would convert them to spaces.
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
